"""Deduplicate lines shared by many documents, such as menus, footers and licence notices.

Only line hashes are sorted. They are range-partitioned by hash and document to avoid skew: a line
found in a third of the corpus is spread over a third of the tasks. The result is one small bitmap
per document, which can be stored and applied to the texts later.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, dense_rank, desc, octet_length

from chalkline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    row_sums,
    offsets_to_row_indices,
    mark_run_starts,
)
from chalkline.llm.corpus import (
    DOC_KEY_COLUMNS,
    Columns,
    with_doc_keys,
    map_blocks,
    map_arrow_partitions,
    restore_columns,
)
from chalkline.llm.lookups import broadcast_if_small
from chalkline.llm.staging import stage_dataframe, stage_and_clean_up

_HASH_COLUMNS = ["hash_high", "hash_low"]
_OCCURRENCE_SCHEMA = (
    "hash_high long, hash_low long, doc long, variant long, position int, n_lines int"
)


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove common lines and add `n_lines` (the original line count) and `n_dropped`.

    Texts are split on line feeds; a null or empty text has a single empty line. Lines are compared
    after trimming ASCII whitespace and lowercasing A to Z. If a normalized line has at least
    `min_chars` code points and appears under at least `min_docs` ids, only the largest id keeps
    it, with all its occurrences. Rows with the same id count as one document, and a null id ranks
    as the largest. Every row is returned with its other columns, even if all its lines are dropped.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return `doc`, `variant` and `keep` for each document that `dedup_lines` drops lines from.

    `keep` is a zlib-compressed bitmap with one bit per line, set if the line is kept.
    """
    if min_docs < 1:
        raise ValueError("min_docs must be at least 1")

    def run_passes() -> DataFrame:
        texts = with_doc_keys(docs).drop("rest")
        # Stage the rows because range partitioning reads them an extra time to sample boundaries.
        lines = stage_dataframe(
            map_blocks(
                texts, partial(_extract_occurrences, min_chars), _OCCURRENCE_SCHEMA
            )
        )
        sort_keys = [*_HASH_COLUMNS, desc("doc")]
        sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "position"
        )
        scan = partial(_scan_range, min_docs)
        flagged = stage_dataframe(
            map_arrow_partitions(
                sorted_lines, scan, f"{_OCCURRENCE_SCHEMA}, dropped boolean"
            )
        )
        dropped = flagged.where("dropped").union(
            _resolve_boundary_occurrences(flagged.where("NOT dropped"), min_docs)
        )
        dropped_by_doc = dropped.groupBy(*DOC_KEY_COLUMNS, "n_lines").agg(
            collect_set("position").alias("lost")
        )
        return map_blocks(
            dropped_by_doc,
            _build_bitmaps,
            "keep binary",
            DOC_KEY_COLUMNS,
            sized_by=None,
        )

    return stage_and_clean_up(docs.sparkSession, run_passes)


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines using `build_keep_bitmaps` output. Documents with no bitmap keep all lines."""
    bitmaps = broadcast_if_small(bitmaps, octet_length("keep"))
    joined = (
        with_doc_keys(docs)
        .join(bitmaps, DOC_KEY_COLUMNS, "left")
        .select("rest", "text", "keep")
    )
    filtered = map_blocks(
        joined, _filter_lines, "text string, n_lines long, n_dropped long", ["rest"]
    )
    return restore_columns(filtered, docs, "n_lines", "n_dropped")


def _split_lines(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    split = pc.split_pattern(block["text"], "\n")
    return split.values, split.offsets.to_numpy()


def _extract_occurrences(min_chars: int, block: pa.RecordBatch) -> Columns:
    lines, offsets = _split_lines(block)
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    eligible_indices = np.flatnonzero(
        pc.utf8_length(normalized).to_numpy() >= min_chars
    )
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            normalized.cast(pa.binary()).take(eligible_indices).to_pylist(),
        )
    )
    hash_halves = np.frombuffer(digests, np.int64)
    row_indices = offsets_to_row_indices(offsets)[eligible_indices]
    return {
        "hash_high": hash_halves[0::2],
        "hash_low": hash_halves[1::2],
        **{name: block[name].take(row_indices) for name in DOC_KEY_COLUMNS},
        "position": eligible_indices - offsets[row_indices],
        "n_lines": np.diff(offsets)[row_indices],
    }


def _scan_range(min_docs: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Stream one sorted range partition and yield its dropped and unresolved occurrences.

    The first and last line hashes may continue in adjacent partitions. Only their first `min_docs`
    documents are ever buffered or left unresolved.
    """

    def with_dropped_flag(rows: pa.RecordBatch, dropped: bool) -> Columns:
        return dict(
            zip(rows.column_names, rows.columns), dropped=np.full(len(rows), dropped)
        )

    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        is_group_start = mark_run_starts(
            *(rows[name].to_numpy() for name in _HASH_COLUMNS)
        )
        group_ids = np.cumsum(is_group_start) - 1
        group_starts = np.flatnonzero(is_group_start)
        doc_ordinals = np.cumsum(
            is_group_start | mark_run_starts(rows["doc"].to_numpy())
        )
        rank = doc_ordinals - doc_ordinals[group_starts][group_ids] + 1
        is_common = (np.maximum.reduceat(rank, group_starts) >= min_docs)[group_ids]
        is_unresolved = ((group_ids == 0) | (group_ids == group_ids[-1])) & (
            rank <= min_docs
        )
        yield with_dropped_flag(
            rows.filter(is_common & (rank > 1) & ~is_unresolved), dropped=True
        )
        buffered = [rows.filter(is_unresolved)]
    for rows in buffered:
        yield with_dropped_flag(rows, dropped=False)


def _resolve_boundary_occurrences(unresolved: DataFrame, min_docs: int) -> DataFrame:
    """Return the occurrences to drop among the few left unresolved at partition boundaries."""
    line_window = Window.partitionBy(_HASH_COLUMNS)
    ranked = unresolved.withColumn(
        "rank", dense_rank().over(line_window.orderBy(desc("doc")))
    )
    counted = ranked.withColumn("n_docs", F.max("rank").over(line_window))
    return counted.where(f"rank > 1 AND n_docs >= {min_docs}").select(
        unresolved.columns
    )


def _build_bitmaps(losses: pa.RecordBatch) -> Columns:
    def encode_bitmap(n_lines: int, dropped_positions: list[int]) -> bytes:
        keep_mask = np.ones(n_lines, bool)
        keep_mask[dropped_positions] = False
        return zlib.compress(np.packbits(keep_mask))

    bitmaps = map(
        encode_bitmap, losses["n_lines"].to_pylist(), losses["lost"].to_pylist()
    )
    return {"keep": list(bitmaps)}


def _filter_lines(block: pa.RecordBatch) -> Columns:
    lines, offsets = _split_lines(block)
    keep_mask = np.ones(len(lines), bool)
    for start, end, bitmap in zip(offsets, offsets[1:], block["keep"].to_pylist()):
        if bitmap is not None:
            bits = np.frombuffer(zlib.decompress(bitmap), np.uint8)
            keep_mask[start:end] = np.unpackbits(bits, count=end - start)
    n_lines = np.diff(offsets)
    n_kept = row_sums(keep_mask, offsets)
    kept_lines = to_list_array(lines.filter(keep_mask), lengths_to_offsets(n_kept))
    text = pc.binary_join(kept_lines, pa.scalar("\n", lines.type))
    return {"text": text, "n_lines": n_lines, "n_dropped": n_lines - n_kept}
