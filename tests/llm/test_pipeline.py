"""Validate each corpus pipeline stage using the previous stage's output as its input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from chalkline.llm.corpus import read_corpus
from chalkline.llm.vocabulary import Vocabulary
from tests.llm import plain
from tests.llm.samples import CONFLICTING_COLUMN_NAMES
from tests.support.tables import bag


@pytest.fixture
def documents(spark, small_dir, odd_table):
    """Return realistic documents plus edge cases with null language, source and length."""
    return read_corpus(spark, small_dir).unionByName(
        odd_table, allowMissingColumns=True
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, documents):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    assert stage_dfs[-1].where(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    assert set(stage_dfs[-1].where("lang IS NULL").first()) >= set(
        CONFLICTING_COLUMN_NAMES
    )

    raw, filtered, line_deduped, doc_deduped, span_deduped = (
        list(bag(df.select("doc_id", "text")).elements())
        for df in [documents, *stage_dfs]
    )
    assert Counter(filtered) < Counter(raw) and len(filtered) > len(raw) / 2
    assert all(len(plain.split_words(text)) >= 20 for _, text in filtered)
    assert (
        Counter(line_deduped)
        == Counter(row[:2] for row in plain.dedup_lines(filtered))
        != Counter(filtered)
    )
    component_ids = {
        component_id for _, _, component_id in plain.jaccard_groups(line_deduped)
    }
    assert (
        Counter(doc_deduped) < Counter(line_deduped)
        and {doc_id for doc_id, _ in doc_deduped} == component_ids
    )
    assert Counter(
        (n, " ".join(plain.split_words(text))) for n, text in span_deduped
    ) == Counter(row[:2] for row in plain.dedup_substrings(doc_deduped))
    tokenizer = Tokenizer.from_str(Vocabulary.load("byte_bpe_50k.json").definition)
    assert bag(pieces_df.where("start = 0").select("doc_id", "doc_tokens")) == Counter(
        (doc_id, len(tokenizer.encode(text).ids) + 1) for doc_id, text in span_deduped
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path, documents):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
