"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each document and records its offset within its partition. Prefix sums of
the partition totals make these offsets global, and the second pass splits at every multiple of
the sequence length. Tokens are never shuffled, and only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from chalkline.llm.arrays import lengths_to_offsets
from chalkline.llm.corpus import (
    Columns,
    iter_blocks,
    map_arrow_partitions,
    build_output_schema,
    sanitize_text,
)
from chalkline.llm.staging import stage_dataframe
from chalkline.llm.vocabulary import TOKEN_ID_DTYPE, Codec, Vocabulary


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    Each row has `doc_id`, the segment's `start` and `length` within the document's `doc_tokens`,
    its `sequence_id`, its `offset` in that sequence, and its token `ids`. Every document ends with
    `end_id`, so a null or empty text yields only that token. Rows are packed in read order,
    including duplicates. Document ids may be null, and other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be at least 1")
    tokenized = stage_dataframe(
        _tokenize(docs.select("doc_id", sanitize_text()), vocabulary, end_id)
    )
    with_offsets = tokenized.join(
        broadcast(_compute_partition_offsets(tokenized)), "partition"
    )
    with_offsets = with_offsets.withColumn(
        "first", col("partition_start") + col("local_start")
    )
    last_offset_expr = "(first + doc_tokens - 1)"
    sequence_ids_expr = f"sequence(first div {sequence_tokens}, {last_offset_expr} div {sequence_tokens})"
    return with_offsets.selectExpr(
        "*", f"explode({sequence_ids_expr}) AS sequence_id"
    ).selectExpr(
        "doc_id",
        f"greatest(sequence_id * {sequence_tokens} - first, 0) AS start",
        f"least((sequence_id + 1) * {sequence_tokens} - first, doc_tokens) - start AS length",
        "doc_tokens",
        "sequence_id",
        f"(first + start) % {sequence_tokens} AS offset",
        f"substring(ids, int(start) * {TOKEN_ID_DTYPE.itemsize} + 1, int(length) * {TOKEN_ID_DTYPE.itemsize}) AS ids",
    )


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, `n_tokens` and segment `boundaries`."""
    boundary = struct("offset", "length", "doc_id", "start").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        sequence_tokens * TOKEN_ID_DTYPE.itemsize,
        lit(_token_to_bytes(pad_id)),
    ).alias("ids")
    boundaries = col("pieces.boundary").alias("boundaries")
    return sequences.select("sequence_id", padded, "n_tokens", boundaries)


def _token_to_bytes(token_id: int) -> bytes:
    return np.array([token_id], TOKEN_ID_DTYPE).tobytes()


def _tokenize(texts: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec, next_offset = None, 0
        for block in iter_blocks(batches):
            codec = codec or Codec(vocabulary)
            ids = pc.binary_join_element_wise(
                codec.encode(block["text"]), _token_to_bytes(end_id), b""
            )
            token_counts = pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
            offsets = next_offset + lengths_to_offsets(token_counts)
            next_offset = offsets[-1]
            span_columns = {"doc_tokens": token_counts, "local_start": offsets[:-1]}
            yield {"doc_id": block["doc_id"], "ids": ids, **span_columns}

    schema = build_output_schema(
        texts, ["doc_id"], "ids binary, doc_tokens long, local_start long"
    )
    return map_arrow_partitions(texts, tokenize_partition, schema).withColumn(
        "partition", spark_partition_id()
    )


def _compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return each partition's starting token offset: one small row per task at any corpus size."""
    totals = tokenized.groupBy("partition").agg(F.sum("doc_tokens").alias("n_tokens"))
    totals = totals.toArrow().sort_by("partition")
    offsets = lengths_to_offsets(totals["n_tokens"].to_numpy())[:-1]
    table = pa.table(
        {"partition": totals["partition"].to_numpy(), "partition_start": offsets}
    )
    return tokenized.sparkSession.createDataFrame(table)
