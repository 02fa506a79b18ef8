"""Enrich texts with corpus-level data: n-gram tables and per-document results.

Data whose measured size fits the limit is broadcast to avoid shuffling the texts. Otherwise, each
block of texts sends its distinct n-grams to their shards and receives the values, and per-document
results are attached with a regular join. Both strategies return the same rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, monotonically_increasing_id

from chalkline.llm.arrays import to_binary_array, from_binary_array
from chalkline.llm.corpus import (
    Columns,
    iter_blocks,
    map_blocks,
    map_arrow_partitions,
    build_output_schema,
)
from chalkline.llm.hash_tables import (
    HashTable,
    split_keys_by_shard,
    iter_consecutive_groups,
)
from chalkline.llm.layouts import ShardLayout
from chalkline.llm.staging import stage_dataframe, stage_and_clean_up

# Each Python worker holds its own copy of a broadcast. The limit can be overridden per session.
MAX_BROADCAST_BYTES = 192 << 20
MAX_BROADCAST_SETTING = "spark.chalkline.llm.maxBroadcastBytes"

# Row size in a join's hash table. Building the table holds collected, hashed and serialized copies.
_ROW_BYTES = 100
_JOIN_TABLE_MEMORY_FACTOR = 3

_MESSAGE_SCHEMA = "source int, shard int, block long, data binary"
_ROUTING_KEYS = ["source", "shard"]
# Sentinel for messages with no source or block, which makes them sort first.
_NONE = -1


class LookupRequest(NamedTuple):
    """A block's lookup keys for each table, and a callback that builds output from the values."""

    keys: Sequence[np.ndarray]
    conclude: Callable[..., Columns]


def with_lookups(
    texts: DataFrame,
    tables: Sequence[HashTable],
    inquire: Callable[[pa.RecordBatch], LookupRequest],
    added: str,
    carry: Sequence[str] = (),
    sized_by: str = "text",
) -> DataFrame:
    """Like `map_blocks`, but with table lookups. `inquire` must depend only on its input block."""
    can_broadcast = sum(table.n_bytes for table in tables) <= broadcast_limit(
        texts.sparkSession
    )
    return (_lookup_by_broadcast if can_broadcast else _lookup_by_shuffle)(
        texts, tables, inquire, added, carry, sized_by
    )


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if the staged rows fit, assuming `payload_bytes` plus overhead each."""
    n_bytes = df.agg(F.sum(lit(payload_bytes) + _ROW_BYTES)).first()[0] or 0
    can_broadcast = n_bytes * _JOIN_TABLE_MEMORY_FACTOR <= broadcast_limit(
        df.sparkSession
    )
    return broadcast(df) if can_broadcast else df


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast in this session, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def _probe(layout: ShardLayout, packed: bytes | None, keys: np.ndarray) -> np.ndarray:
    return (
        layout.probe(packed, keys) if packed else np.zeros(len(keys), layout.value_type)
    )


def _lookup_by_broadcast(texts, tables, inquire, added, carry, sized_by) -> DataFrame:
    table_specs = [(table.layout, table.n_shards) for table in tables]
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(
        [dict(table.shards.toLocalIterator()) for table in tables]
    )

    def look_up(source: int, keys: np.ndarray) -> np.ndarray:
        layout, n_shards = table_specs[source]
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        values = np.empty(len(unique_keys), layout.value_type)
        shards, offsets = split_keys_by_shard(unique_keys, n_shards)
        for shard, start, end in zip(shards.tolist(), offsets, offsets[1:]):
            values[start:end] = _probe(
                layout,
                broadcast_tables.value[source].get(shard),
                unique_keys[start:end],
            )
        return values[inverse]

    def process_block(block: pa.RecordBatch) -> Columns:
        keys, build_output = inquire(block)
        return build_output(
            *(look_up(source, table_keys) for source, table_keys in enumerate(keys))
        )

    return map_blocks(texts, process_block, added, carry, sized_by)


def _lookup_by_shuffle(texts, tables, inquire, added, carry, sized_by) -> DataFrame:
    layouts = [x.layout for x in tables]
    shard_counts = [x.n_shards for x in tables]

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, group in iter_consecutive_groups(batches, "block"):
            for source, keys in enumerate(inquire(_deserialize_block(group)).keys):
                unique_keys, _ = np.unique(keys, return_counts=True)
                shards, offsets = split_keys_by_shard(unique_keys, shard_counts[source])
                yield {
                    "source": np.full(len(shards), source),
                    "shard": shards,
                    "block": np.full(len(shards), block_id),
                    "data": to_binary_array(
                        unique_keys.astype(layouts[source].key_type), offsets
                    ),
                }

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_cache = {}
        for source, shard, group in iter_consecutive_groups(
            iter_blocks(batches, "data"), "source", "shard"
        ):
            if group["block"][0].as_py() == _NONE:
                shard_cache = {(source, shard): group["data"][0].as_py()}
                group = group[1:]
            keys, offsets = from_binary_array(group["data"], layouts[source].key_type)
            values = _probe(layouts[source], shard_cache.get((source, shard)), keys)
            yield dict(
                zip(group.column_names, group.columns),
                data=to_binary_array(values, offsets),
            )

    def merge_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, groups in groupby(
            iter_consecutive_groups(batches, "block", "source"), itemgetter(0)
        ):
            block = _deserialize_block(next(groups)[-1])
            chunks_by_table = [[np.zeros(0, layout.value_type)] for layout in layouts]
            for _, source, group in groups:
                chunks_by_table[source].append(
                    from_binary_array(group["data"], layouts[source].value_type)[0]
                )
            keys, build_output = inquire(block)
            inverses = (
                np.unique(table_keys, return_inverse=True)[1] for table_keys in keys
            )
            values = (
                np.concatenate(chunks)[inverse]
                for chunks, inverse in zip(chunks_by_table, inverses)
            )
            yield {**{name: block[name] for name in carry}, **build_output(*values)}

    def run_passes() -> DataFrame:
        blocks = _stage_numbered_blocks(texts, sized_by)
        messages = map_arrow_partitions(blocks, emit_requests, _MESSAGE_SCHEMA)
        for source, table in enumerate(tables):
            messages = messages.union(
                table.shards.select(lit(source), "shard", lit(_NONE), "data")
            )
        messages = messages.repartition(*_ROUTING_KEYS).sortWithinPartitions(
            *_ROUTING_KEYS, "block"
        )
        # Stage the small responses to free the request shuffle files before any text is shuffled.
        responses = stage_dataframe(
            map_arrow_partitions(messages, probe_shards, _MESSAGE_SCHEMA)
        )
        colocated = (
            blocks.union(responses)
            .repartition("block")
            .sortWithinPartitions("block", *_ROUTING_KEYS)
        )
        return map_arrow_partitions(
            colocated, merge_responses, build_output_schema(texts, carry, added)
        )

    return stage_and_clean_up(texts.sparkSession, run_passes)


def _stage_numbered_blocks(texts: DataFrame, sized_by: str) -> DataFrame:
    """Stage one compressed message per block, so task retries see the same blocks and ids."""
    serialized = map_blocks(texts, _serialize_block, "data binary", sized_by=sized_by)
    sentinel_columns = (lit(_NONE).alias(name) for name in _ROUTING_KEYS)
    return stage_dataframe(
        serialized.select(
            *sentinel_columns, monotonically_increasing_id().alias("block"), "data"
        )
    )


def _serialize_block(block: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return {"data": [sink.getvalue().to_pybytes()]}


def _deserialize_block(message: pa.RecordBatch) -> pa.RecordBatch:
    return pa.ipc.open_stream(message["data"][0].as_py()).read_next_batch()
