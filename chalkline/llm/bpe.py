"""Byte-pair encoding and decoding, with long texts encoded in chunks and merged as a tree.

A long text is recursively split at its midpoint, and the leaf chunks are encoded in separate tasks.
Token ids near a chunk boundary may be wrong, so chunks are merged bottom-up, re-encoding a growing
window around each boundary until its ids align exactly with those of both chunks. This does not
rely on whitespace, so it also works for unsegmented text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from chalkline.llm.corpus import (
    Columns,
    iter_blocks,
    map_blocks,
    map_arrow_partitions,
    build_output_schema,
    sanitize_text,
)
from chalkline.llm.vocabulary import TOKEN_ID_DTYPE, Codec, Vocabulary

# Number of characters to re-encode on each side of a chunk boundary on the first attempt.
INITIAL_WINDOW_SIZE = 128
# Consecutive tokens that must match at the same position for two encodings to align. One is enough
# for BPE merges; the rest cover the context used by special tokens and the pre-tokenizer.
MIN_MATCHING_TOKENS = 16


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into `doc_id`, `ids` and `n_tokens`, matching a single-pass encoding.

    Texts longer than `leaf_chars` characters are distributed across tasks; the rest are encoded
    without a shuffle. `with_decoded` adds a `decoded` column with the ids decoded back to text.
    Null or empty text yields no tokens. `doc_id` may be null or duplicated, and other columns are
    ignored.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1")
    added_ddl = "ids binary, decoded string" if with_decoded else "ids binary"

    def build_output(
        encode_fn: Callable, codec: Codec, block: pa.RecordBatch
    ) -> Columns:
        ids = encode_fn(codec, block)["ids"]
        return {"ids": ids, "decoded": codec.decode(ids) if with_decoded else None}

    texts_df = docs_df.select("doc_id", sanitize_text())
    is_long = (octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    short_df = texts_df.where(~is_long)
    long_df = _encode_leaves(texts_df.where(is_long), vocabulary, leaf_chars)
    short_df = _map_with_codec(
        short_df,
        vocabulary,
        partial(build_output, _encode_block),
        added_ddl,
        ["doc_id"],
    )
    long_df = _map_with_codec(
        long_df,
        vocabulary,
        partial(build_output, _merge_leaves),
        added_ddl,
        ["doc_id", "copies"],
    )
    long_df = long_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        short_df.columns
    )
    return short_df.union(long_df).withColumn("n_tokens", token_count(col("ids")))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. Null ids yield an empty string."""

    def decode_block(codec: Codec, block: pa.RecordBatch) -> Columns:
        return {"text": codec.decode(block["ids"])}

    ids_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return _map_with_codec(
        ids_df, vocabulary, decode_block, "text string", ["doc_id"], sized_by="ids"
    )


def token_count(ids: Column) -> Column:
    """Count the token ids packed in a binary value."""
    return (octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def merge_chunks(codec: Codec, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
    """Merge adjacent encoded chunks pairwise in a balanced binary tree."""
    if len(chunks) == 1:
        return chunks[0]
    mid = len(chunks) // 2
    left = merge_chunks(codec, chunks[:mid])
    right = merge_chunks(codec, chunks[mid:])
    width = INITIAL_WINDOW_SIZE
    while (ids := _try_splice(codec, left, right, width)) is None:
        width *= 2
    return EncodedChunk(left.text + right.text, ids)


def _try_splice(
    codec: Codec, left: EncodedChunk, right: EncodedChunk, width: int
) -> np.ndarray | None:
    """Return the spliced ids, or None if `width` characters per side are too few to align them."""
    suffix = left.text[-width:]
    prefix = right.text[:width]
    suffix_ids, prefix_ids, window_ids = map(
        codec.encode_text, (suffix, prefix, suffix + prefix)
    )
    left_splice = _find_splice_point(
        left.ids, suffix_ids, window_ids, suffix == left.text
    )
    right_splice = _find_splice_point(
        right.ids[::-1], prefix_ids[::-1], window_ids[::-1], prefix == right.text
    )
    if (
        left_splice is None
        or right_splice is None
        or left_splice[1] + right_splice[1] > len(window_ids)
    ):
        return None
    boundary_ids = window_ids[left_splice[1] : len(window_ids) - right_splice[1]]
    return np.concatenate(
        [
            left.ids[: left_splice[0]],
            boundary_ids,
            right.ids[len(right.ids) - right_splice[0] :],
        ]
    )


def _find_splice_point(
    chunk_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_chunk: bool,
) -> tuple[int, int] | None:
    """Return how many chunk ids to keep and window ids to skip, or None if they do not align.

    `overlap_ids` encodes the text shared by the chunk and the window. It starts with the window and
    ends with the chunk, so a token that matches both encodings is at the same text position in each.
    """
    if covers_chunk:
        return 0, 0
    suffix_len = _common_prefix_length(overlap_ids[::-1], chunk_ids[::-1])
    if (
        _common_prefix_length(overlap_ids, window_ids) + suffix_len
        < len(overlap_ids) + MIN_MATCHING_TOKENS
    ):
        return None
    return len(chunk_ids) - suffix_len, len(overlap_ids) - suffix_len


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmin(np.append(first[:length] == second[:length], False)))


def _encode_leaves(
    texts_df: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Return each distinct row with its count (`copies`) and the lengths and ids of its `leaves`."""
    key_cols = ["doc_id", "digest"]
    hashed_df = texts_df.withColumn("digest", xxhash64("text"))
    split_df = map_blocks(
        hashed_df,
        partial(_split_into_leaves, leaf_chars),
        "leaves array<string>",
        key_cols,
    )
    leaves_df = split_df.select(*key_cols, posexplode("leaves").alias("leaf", "text"))
    # This shuffle distributes each text's leaves across the cluster and deduplicates rows.
    leaves_df = leaves_df.groupBy(leaves_df.columns).agg(count("*").alias("copies"))
    encoded_df = _map_with_codec(
        leaves_df, vocabulary, _encode_block, "ids binary", leaves_df.columns
    )
    encoding = struct(F.length("text").alias("n_chars"), "ids").alias("code")
    leaf = struct("leaf", "text", encoding)
    grouped_df = encoded_df.groupBy(*key_cols, "copies").agg(
        sort_array(collect_list(leaf)).alias("all")
    )
    text = array_join("all.text", "").alias("text")
    return grouped_df.select("doc_id", "copies", text, col("all.code").alias("leaves"))


def _split_into_leaves(leaf_chars: int, block: pa.RecordBatch) -> Columns:
    def split_text(text: str) -> list[str]:
        mid = len(text) // 2
        return (
            [text]
            if len(text) <= leaf_chars
            else split_text(text[:mid]) + split_text(text[mid:])
        )

    return {"leaves": [split_text(text) for text in block["text"].to_pylist()]}


def _encode_block(codec: Codec, block: pa.RecordBatch) -> Columns:
    return {"ids": codec.encode(block["text"])}


def _merge_leaves(codec: Codec, block: pa.RecordBatch) -> Columns:
    merged_ids = []
    for text, leaves in zip(block["text"].to_pylist(), block["leaves"].to_pylist()):
        chunks, start = [], 0
        for leaf in leaves:
            end = start + leaf["n_chars"]
            chunks.append(
                EncodedChunk(
                    text[start:end], np.frombuffer(leaf["ids"], TOKEN_ID_DTYPE)
                )
            )
            start = end
        merged_ids.append(merge_chunks(codec, chunks).ids.tobytes())
    return {"ids": pa.array(merged_ids, pa.binary())}


def _map_with_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Codec, pa.RecordBatch], Columns],
    added_ddl: str,
    passthrough_cols: Sequence[str],
    sized_by: str = "text",
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = None
        for block in iter_blocks(batches, sized_by):
            codec = codec or Codec(vocabulary)
            yield {
                **{name: block[name] for name in passthrough_cols},
                **func(codec, block),
            }

    return map_arrow_partitions(
        df, process_partition, build_output_schema(df, passthrough_cols, added_ddl)
    )
