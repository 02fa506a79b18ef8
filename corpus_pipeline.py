"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is materialized as Parquet, so executor loss requires recomputing at most one stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chalkline.llm.corpus import with_doc_keys, read_corpus, restore_columns
from chalkline.llm.jaccard_join import drop_near_duplicates
from chalkline.llm.line_dedup import dedup_lines
from chalkline.llm.packing import pack_documents
from chalkline.llm.quality import drop_low_quality
from chalkline.llm.staging import stage_dataframe
from chalkline.llm.substring_dedup import dedup_substrings
from chalkline.llm.vocabulary import Vocabulary
from chalkline.session import build_session
from chalkline.sources.folders import require_absent
from chalkline.sources.scratch import scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document."""
    return _apply_text_operator(docs, dedup_lines)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return _apply_text_operator(docs, dedup_substrings)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 1,024-token sequences."""
    return pack_documents(docs, Vocabulary.load("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage writes to its own subdirectory of `output`, which defaults to a new scratch path.
    """
    output = output or scratch_folder(spark, "corpus")
    require_absent(spark, output)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = stage_dataframe(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator` to `text` and recompute `n_chars` if present, preserving other columns."""
    input_df = with_doc_keys(docs).select("rest.doc_id", "text", "rest")
    result_df = restore_columns(operator(input_df), docs)
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
