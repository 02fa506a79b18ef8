"""Tests for word hashing, the two hash table layouts, lookups and staging."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.arrays import mix64
from chalkline.llm.hash_tables import count_keys
from chalkline.llm.layouts import LogFrequencyFilter, SortedArrays
from chalkline.llm.lookups import LookupRequest, with_lookups
from chalkline.llm.staging import stage_dataframe, stage_and_clean_up
from chalkline.llm.words import Words
from tests.llm import plain

TEXT_FRAGMENTS = [
    "a",
    "b",
    "\x00",
    "é",
    "🎓",
    "\u00a0",
    "\x1f",
    "x" * 7,
    "x" * 57,
    *plain.WHITESPACE,
]


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["before", *texts], pa.string())[1:])
    expected = [plain.split_words(text) for text in texts]
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def counted_keys():
    keys = mix64(np.arange(1, 100_001, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(2, 50_000).astype(float)
    return np.sort(keys[:50_000]), counts, keys[50_000:]


def test_sorted_arrays_return_exact_counts():
    keys, counts, missing_keys = counted_keys()
    packed = SortedArrays().pack(keys, counts)
    assert (SortedArrays().probe(packed, keys) == counts).all()
    assert not SortedArrays().probe(packed, missing_keys).any()


def test_log_frequency_filter_never_underestimates_and_rarely_overestimates():
    keys, counts, missing_keys = counted_keys()
    layout = LogFrequencyFilter()
    packed = layout.pack(keys, counts)
    error = layout.probe(packed, keys) - (1 + np.floor(np.log2(counts)))
    assert error.min() == 0 and (error > 0).mean() < 0.02
    assert (layout.probe(packed, missing_keys) > 0).mean() < 0.02
    assert len(packed) < 3 * len(keys)
    assert layout.typical_count(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


def test_small_log_base_supports_levels_beyond_uint8():
    layout = LogFrequencyFilter(bits_per_event=64, base=1.05)
    counts = np.array([1e9])
    keys = mix64(np.ones(1, np.uint64))
    assert (
        layout.probe(layout.pack(keys, counts), keys)[0]
        == layout.level(counts)[0]
        > 255
    )
    assert LogFrequencyFilter().value_type == np.uint8


def test_preserves_counts_for_keys_differing_only_in_high_bits(session):
    keys = [
        upper << 60 | lower
        for upper in range(16)
        for lower in range(3)
        for _ in range(upper)
    ]
    df = session.createDataFrame([(str(key),) for key in keys], "text string")

    def extract_keys(block):
        return block["text"].cast(pa.uint64()).to_numpy()

    def build_request(block):
        return LookupRequest(
            [extract_keys(block)] * 2, lambda level, n: {"level": level, "n": n}
        )

    tables = [
        count_keys(df, extract_keys, 3, x)
        for x in (LogFrequencyFilter(), SortedArrays())
    ]
    checkpoint_dir = Path(session.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    counts = Counter(keys)
    rows = with_lookups(
        df, tables, build_request, "level long, n double", ["text"]
    ).collect()
    assert sorted((int(row.text), row.n) for row in rows) == [
        (key, counts[key]) for key in keys
    ]
    assert all(row.level >= int(row.n).bit_length() for row in rows)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) <= 1


def test_staging_keeps_only_final_result_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = stage_and_clean_up(
        spark, lambda: stage_dataframe(spark.range(9).repartition(2)).where("id > 5")
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert sorted(row.id for row in result_df.collect()) == [6, 7, 8]
