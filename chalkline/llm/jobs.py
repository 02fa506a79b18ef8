"""Jobs that run each operator on a directory of tables with production settings.

Jobs that rewrite or tokenize text report a per-document digest of the output, which is used to
compare results across runs or systems.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, regexp_replace, sha2, trim

from chalkline.llm.bpe import encode_documents
from chalkline.llm.corpus import read_corpus
from chalkline.llm.jaccard_join import jaccard_groups
from chalkline.llm.line_dedup import dedup_lines
from chalkline.llm.lm_scoring import score_documents, train_language_model
from chalkline.llm.packing import pack_documents
from chalkline.llm.quality import assess_quality
from chalkline.llm.substring_dedup import dedup_substrings
from chalkline.llm.toxicity import classify_documents, train_chain
from chalkline.llm.vocabulary import Vocabulary


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near-duplicates."""
    return jaccard_groups(_read_texts(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", tokenizer_dir)
    return encode_documents(
        _read_texts(spark, data_dir), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and return per-document line counts and a digest of the result."""
    deduped = dedup_lines(_read_texts(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on about six sevenths of the corpus."""
    docs = _read_texts(spark, data_dir)
    held_out = expr("crc32(cast(doc_id AS string)) % 7 <=> 2")
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(int(model.tokens.total)).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the training quality checks, with its quality metrics."""
    return assess_quality(read_corpus(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", tokenizer_dir)
    chunks = pack_documents(_read_texts(spark, data_dir), vocabulary)
    chunk_columns = ["doc_id", "start", "length", crc32("ids").alias("ids_crc32")]
    return chunks.select(*chunk_columns, "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for spam and toxicity with classifiers trained on the labelled subset."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").withColumn(
        "spam", 1 - col("quality")
    )
    scores = classify_documents(docs, train_chain(docs, labels, ["spam", "toxic"]))
    return scores.selectExpr(
        "doc_id", "toxic_score >= 0.5 AS toxic", "toxic_score", "spam_score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the result."""
    deduped = dedup_substrings(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)
