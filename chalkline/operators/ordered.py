"""Skew-tolerant row numbers, lag and lead for groups that may be too large for one task.

A window function sends an entire group to one task. To avoid this, hot groups are first
range-partitioned into blocks of consecutive rows. The window runs within each block, and a small
summary table with one row per hot group and block carries state across block boundaries. Without
hot groups, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from chalkline.sources.scratch import materialize

HOT_GROUP_ROWS = 50_000

# Block ID for rows in hot groups; null for all other rows.
_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"
_HOT_GROUP_SAMPLE_ROWS = 200


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    fraction = min(1.0, _HOT_GROUP_SAMPLE_ROWS / HOT_GROUP_ROWS)
    sample_counts_df = df.select(keys).sample(fraction, seed=0).groupBy(keys).count()
    return sample_counts_df.where(f"count > {HOT_GROUP_ROWS * fraction}").select(keys)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys`, where `order` defines a total order within each group."""

    blocked: DataFrame
    keys: list[str]
    order: list[str]
    has_hot_groups: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Estimate group sizes and split hot groups into blocks.

        Sizes are sampled from `df`, or from `sized_by`, a cheaper source with the same key
        distribution. The estimate affects only the partitioning, never the result.
        """
        keys, order = list(keys), list(order)
        hot_keys_df = _find_hot_keys(df if sized_by is None else sized_by, keys)
        unsplit_df = df.withColumn(_BLOCK_COLUMN, lit(None).cast("int"))
        if hot_keys_df.isEmpty():
            return cls(unsplit_df, keys, order, has_hot_groups=False)
        hot_keys_df = materialize(hot_keys_df)
        partitioned_df = df.join(hot_keys_df, keys, "semi").repartitionByRange(
            *keys, *order
        )
        # Range boundaries are sampled, so materialize the block IDs to keep them stable.
        hot_df = materialize(
            partitioned_df.withColumn(_BLOCK_COLUMN, spark_partition_id())
        )
        blocked_df = (
            unsplit_df.join(hot_keys_df, keys, "anti")
            .unionByName(hot_df)
            .select(unsplit_df.columns)
        )
        return cls(blocked_df, keys, order, has_hot_groups=True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal block ID."""
        return self.blocked.drop(_BLOCK_COLUMN)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a function that filters rows or adds columns, preserving block assignments."""
        return replace(self, blocked=func(self.blocked))

    def where(self, condition: str) -> Self:
        """Filter rows, so that later window operations treat the remaining rows as adjacent."""
        return self.transform(lambda df: df.where(condition))

    def with_row_number(self, output_col: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_count(output_col, lit(True))

    def with_running_count(self, output_col: str, condition: Column) -> Self:
        """Add a per-group running count of rows matching `condition`, including the current row."""
        running_window = self._within_block().rowsBetween(Window.unboundedPreceding, 0)
        running_count = count_if(condition).over(running_window)
        if not self.has_hot_groups:
            return self.transform(lambda df: df.withColumn(output_col, running_count))
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._carrying(
            count_if(condition), F.sum(_CARRY_COLUMN).over(preceding_blocks)
        )
        total = running_count + coalesce(_CARRY_COLUMN, lit(0))
        return replace(
            self, blocked=df.withColumn(output_col, total).drop(_CARRY_COLUMN)
        )

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add `value` from the previous row in the group (lag), or null for the first row."""
        return self._with_neighbour(output_col, value, lag, max_by)

    def with_next(self, output_col: str, value: Column) -> Self:
        """Add `value` from the next row in the group (lead), or null for the last row."""
        return self._with_neighbour(output_col, value, lead, min_by)

    def _with_neighbour(
        self, output_col: str, value: Column, shift: Callable, boundary_agg: Callable
    ) -> Self:
        if not self.has_hot_groups:
            neighbour = shift(value).over(self._within_block())
            return self.transform(lambda df: df.withColumn(output_col, neighbour))
        # Wrap in a struct to distinguish a null value from a missing neighbouring row.
        wrapped = struct(value.alias("value"))
        df = self._carrying(
            boundary_agg(wrapped, struct(self.order)),
            shift(_CARRY_COLUMN).over(self._across_blocks()),
        )
        neighbour = coalesce(shift(wrapped).over(self._within_block()), _CARRY_COLUMN)[
            "value"
        ]
        return replace(
            self, blocked=df.withColumn(output_col, neighbour).drop(_CARRY_COLUMN)
        )

    def _within_block(self) -> WindowSpec:
        partition_keys = (
            [*self.keys, _BLOCK_COLUMN] if self.has_hot_groups else self.keys
        )
        return Window.partitionBy(partition_keys).orderBy(self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(self.keys).orderBy(_BLOCK_COLUMN)

    def _carrying(self, block_agg: Column, carry_expr: Column) -> DataFrame:
        """Aggregate each hot block, evaluate `carry_expr` across blocks and join it to the rows."""
        block_keys = [*self.keys, _BLOCK_COLUMN]
        hot_df = self.blocked.where(col(_BLOCK_COLUMN).isNotNull())
        summaries_df = hot_df.groupBy(block_keys).agg(block_agg.alias(_CARRY_COLUMN))
        carry_df = materialize(summaries_df.withColumn(_CARRY_COLUMN, carry_expr))
        return self.blocked.join(carry_df, block_keys, "left").select(
            *self.blocked.columns, _CARRY_COLUMN
        )
