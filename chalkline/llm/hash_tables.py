"""Tables mapping 64-bit hashes to numbers, built with Spark and sharded by hash range.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would take several
times the size of the text. Instead, each task pre-aggregates its keys, which also eliminates hot
keys, and shuffles them as one array per shard.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkline.llm.arrays import to_binary_array, mark_run_starts, from_binary_array
from chalkline.llm.corpus import (
    Columns,
    iter_blocks,
    map_arrow_partitions,
    total_text_bytes,
)
from chalkline.llm.layouts import ShardLayout, SortedArrays
from chalkline.llm.staging import stage_dataframe

# Both settings target about one million keys per shard.
TEXT_BYTES_PER_SHARD = 8 << 20
ENTRIES_PER_SHARD = 1 << 20

PARTIAL_SHARD_SCHEMA = "shard int, keys binary, amounts binary"

_KEYS_PER_MERGE = 1 << 20

Entries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HashTable:
    """Staged rows of `shard` and packed `data`, with table-level statistics."""

    shards: DataFrame
    n_shards: int
    layout: ShardLayout
    n_bytes: int
    n_keys: int
    total: float


def estimate_shard_count(texts: DataFrame, keys_per_word: float = 1) -> int:
    """Estimate the shard count that keeps shards small, given the text size and keys per word."""
    return int(total_text_bytes(texts) * keys_per_word / TEXT_BYTES_PER_SHARD) + 1


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    n_shards: int,
    layout: ShardLayout,
) -> HashTable:
    """Count the occurrences of each key returned by `extract_keys` across all text blocks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key_arrays in batch_by_key_count(
            map(extract_keys, iter_blocks(batches)), len
        ):
            yield compute_partial_counts(np.concatenate(key_arrays), n_shards, layout)

    return merge_partial_counts(
        map_arrow_partitions(texts, count_partition, PARTIAL_SHARD_SCHEMA),
        n_shards,
        layout,
    )


def compute_partial_counts(
    keys: np.ndarray, n_shards: int, layout: ShardLayout
) -> Columns:
    """Count key occurrences and return one `PARTIAL_SHARD_SCHEMA` row per non-empty shard."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    return _to_partial_shards(unique_keys, counts.astype(np.uint32), n_shards, layout)


def merge_partial_counts(
    partials: DataFrame, n_shards: int, layout: ShardLayout
) -> HashTable:
    """Sum the `compute_partial_counts` output of all tasks into one table."""
    return _merge_partial_shards(partials, np.uint32, n_shards, layout)


def build_hash_table(
    df: DataFrame, extract_entries: Callable[[pa.RecordBatch], Entries]
) -> HashTable:
    """Build a sorted-array table from the key and value `extract_entries` returns for each row."""
    n_shards = df.count() // ENTRIES_PER_SHARD + 1
    layout = SortedArrays()

    def shard_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield _to_partial_shards(
                *sum_by_key([extract_entries(batch)]), n_shards, layout
            )

    return _merge_partial_shards(
        map_arrow_partitions(df, shard_partition, PARTIAL_SHARD_SCHEMA),
        np.float64,
        n_shards,
        layout,
    )


def split_keys_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and per-shard offsets of `keys`, which must be in ascending order."""
    shards = ((keys >> 32) * n_shards) >> 32
    starts = np.flatnonzero(mark_run_starts(shards))
    return shards[starts].astype(np.int32), np.append(starts, len(keys))


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple]:
    """Yield `(*key_values, rows)` for each run of rows with equal key columns within a batch."""
    for batch in batches:
        columns = [batch[name].to_numpy() for name in key_columns]
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(*columns)), len(batch)]
        ):
            yield *(int(column[start]) for column in columns), batch[start:end]


def batch_by_key_count(
    chunks: Iterable, get_key_count: Callable[..., int]
) -> Iterator[list]:
    """Buffer chunks into batches with enough keys to be worth sorting together."""
    buffer, n_keys = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_keys += get_key_count(chunk)
        if n_keys >= _KEYS_PER_MERGE:
            yield buffer
            buffer, n_keys = [], 0
    if buffer:
        yield buffer


def sum_by_key(chunks: list[Entries]) -> Entries:
    """Return the distinct keys of all chunks in ascending order, and the sum of values per key."""
    keys, values = map(np.concatenate, zip(*chunks))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(mark_run_starts(keys))
    return keys[starts], np.add.reduceat(values[order], starts, dtype=np.float64)


def _to_partial_shards(
    keys: np.ndarray, values: np.ndarray, n_shards: int, layout: ShardLayout
) -> Columns:
    shards, offsets = split_keys_by_shard(keys, n_shards)
    keys = keys.astype(layout.key_type)
    return {
        "shard": shards,
        "keys": to_binary_array(keys, offsets),
        "amounts": to_binary_array(values, offsets),
    }


def _merge_partial_shards(
    partials: DataFrame, value_type: type, n_shards: int, layout: ShardLayout
) -> HashTable:
    def decode_entries(batch: pa.RecordBatch) -> Entries:
        return (
            from_binary_array(batch["keys"], layout.key_type)[0],
            from_binary_array(batch["amounts"], value_type)[0],
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, groups in groupby(
            iter_consecutive_groups(batches, "shard"), itemgetter(0)
        ):
            chunks = (decode_entries(group) for _, group in groups)
            merged = []
            for chunk_batch in batch_by_key_count(chunks, lambda chunk: len(chunk[0])):
                merged = [sum_by_key(merged + chunk_batch)]
            keys, values = merged[0]
            data = layout.pack(keys, values)
            stats = {
                "n_bytes": [len(data)],
                "n_keys": [len(keys)],
                "total": [values.sum()],
            }
            yield {"shard": [shard], "data": [data], **stats}

    n_partitions = min(
        n_shards, int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = partials.repartitionById(
        n_partitions, col("shard")
    ).sortWithinPartitions("shard")
    schema = "shard int, data binary, n_bytes long, n_keys long, total double"
    shards = stage_dataframe(map_arrow_partitions(partitioned, merge_partition, schema))
    stats = shards.agg(F.sum("n_bytes"), F.sum("n_keys"), F.sum("total")).first()
    return HashTable(
        shards.select("shard", "data"), n_shards, layout, *(x or 0 for x in stats)
    )
