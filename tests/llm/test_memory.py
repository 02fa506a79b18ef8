"""Tests for the operators' memory usage outside the executor JVM heap."""

import tracemalloc

import pyarrow as pa

from chalkline.llm.corpus import map_blocks
from chalkline.llm.vocabulary import Codec, Vocabulary

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_batch_sizes(session):
    """Return the row count of each Arrow batch when 1,000 texts of 10 kB are sent to Python."""
    texts_df = session.range(1_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    sizes_df = map_blocks(
        texts_df, lambda batch: {"n": [len(batch)]}, "n long", sized_by=None
    )
    return [row.n for row in sizes_df.collect()]


def test_arrow_batches_default_to_about_one_megabyte(spark):
    sizes = collect_batch_sizes(spark.newSession())
    assert sum(sizes) == 1_000
    assert max(sizes) <= 110


def test_respects_session_batch_size_override(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert collect_batch_sizes(session) == [1_000]


def test_word_cache_has_low_memory_overhead():
    codec = Codec(Vocabulary.load("byte_bpe_50k.json"))
    n_words = 50_000
    texts = pa.array([" ".join(f"w{number}" for number in range(n_words))])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        codec.encode(texts)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 40 * n_words


def test_token_ids_are_consistent_across_cache_hits_misses_and_evictions(monkeypatch):
    monkeypatch.setattr("chalkline.llm.vocabulary._REMEMBERED_WORDS", 30)
    codec = Codec(Vocabulary.load("byte_bpe_50k.json"))
    for step in range(1, 8):
        texts = [
            " ".join(f"w{step * n} 語{n}" for n in range(12)),
            "",
            f"a {'x' * 300}",
        ]
        expected = [codec.encode_text(text).tobytes() for text in texts]
        assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert codec.encode(pa.array([""])).to_pylist() == [b""]
