"""Helpers to read documents, assign join keys and process them with NumPy in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.llm.memory import task_memory, use_small_buffers
from chalkline.sources.tables import table_path

# Target bytes of text for a task to process at a time. A longer text starts a new block.
BLOCK_BYTES = 2 << 20

# Key columns for joining results back to their input rows. See `with_doc_keys`.
DOC_KEY_COLUMNS = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1

Columns = Mapping[str, Sequence]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `conversations` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def with_doc_keys(docs_df: DataFrame) -> DataFrame:
    """Project each row to the keys `doc` and `variant`, its `text` and a `rest` struct.

    `doc` is the id, with null mapped to the maximum value. `variant` is a hash that distinguishes
    texts with the same id. All other input columns are nested in `rest` to avoid name collisions
    with an operator's intermediate columns.
    """
    return docs_df.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64(sanitize_text()).alias("variant"),
        sanitize_text(),
        struct(
            *(quote_column_name(name) for name in docs_df.columns if name != "text")
        ).alias("rest"),
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Restore the columns of `original_df` after `with_doc_keys` and append `added_cols`.

    Added columns replace any original columns of the same name.
    """
    passthrough_cols = (
        name for name in original_df.columns if name.lower() not in added_cols
    )
    return df.select(
        *(
            name if name == "text" else f"rest.{quote_column_name(name)}"
            for name in passthrough_cols
        ),
        *added_cols,
    )


def quote_column_name(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def iter_blocks(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks of about `BLOCK_BYTES`, measured on the `sized_by` column."""
    for batch in batches:
        lengths = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        block_ids = np.cumsum(lengths, dtype=np.int64) // BLOCK_BYTES
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema of the `passthrough_cols` from `df`, followed by the fields in `added_ddl`."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `func`, which yields the columns of `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
        return values if isinstance(values, pa.Array) else pa.array(values, dtype)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with task_memory():
            for columns in func(filter(len, batches)):
                yield pa.record_batch(
                    {
                        field.name: to_arrow_array(columns[field.name], field.type)
                        for field in arrow_schema
                    }
                )

    use_small_buffers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added_ddl: str,
    passthrough_cols: Sequence[str] = (),
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply `func` to each block, or to each whole batch if `sized_by` is None.

    `func` returns the columns declared in `added_ddl`. If `passthrough_cols` are given, it must
    preserve the number and order of rows.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, sized_by) if sized_by else batches:
            yield {**{name: block[name] for name in passthrough_cols}, **func(block)}

    return map_arrow_partitions(
        df, process_partition, build_output_schema(df, passthrough_cols, added_ddl)
    )
