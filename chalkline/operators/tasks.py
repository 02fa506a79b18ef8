"""Helpers for running sequential logic on groups that Spark has already split to a bounded size."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chalkline.operators.partitions import copartition


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def apply_cogrouped(
    df: DataFrame,
    context_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    extra_columns_ddl: str,
) -> DataFrame:
    """Cogroup `df` and `context_df` by `keys` and apply `func` to each pair of groups.

    `func` must return the columns of `df`, followed by those declared in `extra_columns_ddl`.
    """
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    sides = (side.toDF(*side.columns) for side in (df, context_df))
    left, right = (side.groupBy(*keys) for side in copartition(*sides, keys))
    schema = StructType(
        [*df.schema.toNullable(), *StructType.fromDDL(extra_columns_ddl)]
    )
    return left.cogroup(right).applyInArrow(func, schema)


def iter_row_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over rows of `columns` as Python tuples. Only string columns may contain nulls."""
    return zip(*(array.tolist() for array in to_numpy_arrays(table, *columns)))


def to_numpy_arrays(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Convert `columns` to NumPy arrays. Only string columns may contain nulls."""
    return [table[name].to_numpy() for name in columns]
