"""Cross-document substring deduplication using fixed-size anchor blocks.

When a text is split into blocks of `b` words, any `2 * b - 1` consecutive words contain a full
block. Indexing one block per `b` words and probing at every word therefore finds every duplicate
of that length. Extending each hit against every document containing its block would be quadratic
in the number of copies. Instead, both hits and anchors are extended to their surrounding windows.
A single shuffle groups identical windows, and the matches are merged into maximal spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size

from chalkline.llm.arrays import (
    to_list_array,
    mix64,
    offsets_to_row_indices,
    mark_run_starts,
    dilate_mask,
    window_hashes,
)
from chalkline.llm.corpus import (
    DOC_KEY_COLUMNS,
    Columns,
    with_doc_keys,
    map_blocks,
    restore_columns,
)
from chalkline.llm.hash_tables import (
    PARTIAL_SHARD_SCHEMA,
    count_keys,
    compute_partial_counts,
    estimate_shard_count,
    merge_partial_counts,
)
from chalkline.llm.layouts import LogFrequencyFilter
from chalkline.llm.lookups import LookupRequest, broadcast_if_small, with_lookups
from chalkline.llm.staging import stage_and_clean_up
from chalkline.llm.words import Words

# A false positive only costs an extra extension that matches nothing.
_ANCHOR_FILTER = LogFrequencyFilter(bits_per_event=24)

_EXTENSION_SCHEMA = (
    "hash long, check int, doc long, variant long, position int, settled boolean"
)
_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"


def dedup_substrings(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove duplicate passages and add `n_words` (the original count) and `n_removed`.

    A word is removed if it is part of `min_words` consecutive words that also occur in a document
    with a smaller id, even if they are removed there too. Words are compared without
    normalization, using 96-bit window fingerprints. Each passage is removed along with its
    trailing whitespace; all other bytes are preserved.

    Duplicates within a text, or between rows with the same id, are kept. Null ids sort last, and
    null texts become empty strings. All rows and all other columns are preserved.
    """
    spans = broadcast_if_small(
        find_repeated_spans(docs, min_words), 32 * size("spans").cast("long")
    )
    docs_with_spans = with_doc_keys(docs).join(spans, DOC_KEY_COLUMNS, "left")
    added_schema = "text string, n_words long, n_removed long"
    deduped = map_blocks(
        docs_with_spans.select("rest", "text", "spans"),
        _remove_spans,
        added_schema,
        ["rest"],
    )
    return restore_columns(deduped, docs, "n_words", "n_removed")


def find_repeated_spans(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Return `doc`, `variant` and `spans` for each document that `dedup_substrings` would shorten.

    A span is a maximal run of duplicate words, from word `start` (inclusive) to `end` (exclusive).
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    block_words = (min_words + 1) // 2

    def build_spans() -> DataFrame:
        rows = with_doc_keys(docs).drop("rest")
        texts = rows.select("text")
        n_shards = estimate_shard_count(texts, 1 / block_words)
        anchors = count_keys(
            texts, partial(_hash_anchors, block_words), n_shards, _ANCHOR_FILTER
        )
        hits = with_lookups(
            texts,
            [anchors],
            partial(_probe_anchors, block_words, n_shards),
            PARTIAL_SHARD_SCHEMA,
        )
        matched_anchors = merge_partial_counts(hits, n_shards, _ANCHOR_FILTER)
        extend = partial(_extend_hits, block_words, min_words)
        extensions = with_lookups(rows, [matched_anchors], extend, _EXTENSION_SCHEMA)
        rank = F.rank().over(Window.partitionBy("hash", "check").orderBy("doc"))
        duplicates = extensions.withColumn("rank", rank).where("settled OR rank > 1")
        starts = duplicates.groupBy(DOC_KEY_COLUMNS).agg(
            collect_set("position").alias("starts")
        )
        return map_blocks(
            starts,
            partial(_merge_windows, min_words),
            _SPANS_SCHEMA,
            DOC_KEY_COLUMNS,
            sized_by=None,
        )

    return stage_and_clean_up(docs.sparkSession, build_spans)


def _hash_anchors(block_words: int, texts: pa.RecordBatch) -> np.ndarray:
    words = Words(texts["text"])
    is_anchor = words.starts_window(block_words) & (
        words.positions() % block_words == 0
    )
    return window_hashes(words.hashes(), block_words)[is_anchor]


def _probe_anchors(
    block_words: int, n_shards: int, texts: pa.RecordBatch
) -> LookupRequest:
    """Look up every sliding window in the anchor index, ignoring an anchor's match with itself."""
    words = Words(texts["text"])
    is_full_block = words.starts_window(block_words)
    probes = window_hashes(words.hashes(), block_words)[is_full_block]
    self_match_level = (words.positions() % block_words == 0)[is_full_block]

    def count_hits(levels: np.ndarray) -> Columns:
        return compute_partial_counts(
            probes[levels > self_match_level], n_shards, _ANCHOR_FILTER
        )

    return LookupRequest([probes], count_hits)


def _extend_hits(
    block_words: int, min_words: int, rows: pa.RecordBatch
) -> LookupRequest:
    """Extend both sides of each match to every `min_words`-word window containing the block."""
    words = Words(rows["text"])
    hashes = words.hashes()
    block_hashes = window_hashes(hashes, block_words)
    is_full_block = words.starts_window(block_words)

    def build_extensions(levels: np.ndarray) -> Columns:
        is_hit = np.zeros(len(block_hashes), bool)
        is_hit[is_full_block] = levels > 0
        contains_hit = dilate_mask(is_hit[::-1], min_words - block_words + 1)[::-1]
        is_candidate = contains_hit & words.starts_window(min_words)
        windows = window_hashes(hashes, min_words)
        checksums = block_hashes.astype(np.int32)
        doc_ids = rows["doc"].to_numpy()[words.rows]
        is_known_dup = np.zeros(len(block_hashes), bool)
        is_known_dup[is_candidate] = _seen_in_earlier_doc(
            doc_ids[is_candidate], windows[is_candidate], checksums[is_candidate]
        )
        # A run of known duplicates is covered by its first and last windows plus a few in between.
        is_redundant = np.zeros(len(block_hashes), bool)
        is_redundant[1:-1] = is_known_dup[:-2] & is_known_dup[1:-1] & is_known_dup[2:]
        is_redundant[::min_words] = False
        starts = np.flatnonzero(is_candidate & ~is_redundant)
        # Salt known duplicates so that a passage shared by every text does not skew one task.
        salts = np.where(
            is_known_dup[starts], ~mix64(doc_ids[starts].view(np.uint64)), 0
        )
        return {
            "hash": (windows[starts] ^ salts).view(np.int64),
            "check": checksums[starts],
            **{name: rows[name].take(words.rows[starts]) for name in DOC_KEY_COLUMNS},
            "position": words.positions()[starts],
            "settled": is_known_dup[starts],
        }

    return LookupRequest([block_hashes[is_full_block]], build_extensions)


def _seen_in_earlier_doc(
    docs: np.ndarray, windows: np.ndarray, checksums: np.ndarray
) -> np.ndarray:
    """Flag windows that also occur under a smaller id in this batch, without needing a shuffle."""
    order = np.lexsort((docs, windows))
    is_group_start = mark_run_starts(windows[order], checksums[order])
    min_doc_ids = np.empty_like(docs)
    min_doc_ids[order] = docs[order][is_group_start][np.cumsum(is_group_start) - 1]
    return docs > min_doc_ids


def _merge_windows(min_words: int, docs: pa.RecordBatch) -> Columns:
    """Merge overlapping or adjacent duplicate windows into spans."""
    rows = offsets_to_row_indices(docs["starts"].offsets.to_numpy())
    starts = np.sort(rows << 32 | docs["starts"].flatten().to_numpy()).astype(np.int32)
    is_span_start = mark_run_starts(rows) | (np.diff(starts, prepend=0) > min_words)
    ends = starts[np.roll(is_span_start, -1)] + min_words
    spans = pa.StructArray.from_arrays([starts[is_span_start], ends], ["start", "end"])
    offsets = np.searchsorted(rows[is_span_start], np.arange(len(docs) + 1))
    return {"spans": to_list_array(spans, offsets)}


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    texts = []
    n_removed = np.zeros(len(docs), np.int64)
    for row, spans in enumerate(docs["spans"].to_pylist()):
        cursor, text_end = words.text_bounds[row : row + 2]
        word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        segments = []
        for span in spans or []:
            segments.append(words.data[cursor : word_starts[span["start"]]])
            cursor = (
                word_starts[span["end"]] if span["end"] < len(word_starts) else text_end
            )
            n_removed[row] += span["end"] - span["start"]
        texts.append(b"".join([*segments, words.data[cursor:text_end]]))
    return {"text": texts, "n_words": words.counts, "n_removed": n_removed}
