"""Per-group summaries of a metric: min/max, means, percentages and top N.

Ties are broken by the smallest label and integer division truncates toward zero, so results are
independent of row order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from chalkline.functions.text import ColumnOrName, as_column


def label_of_min(label: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate to the smallest label with the minimum value. Values must not be null."""
    return F.min(struct(as_column(value), as_column(label).alias("label")))["label"]


def label_of_max(label: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate to the smallest label with the maximum value. Values must not be null."""
    return label_of_min(label, -as_column(value))


def extremes(value_col: str, label_col: str) -> list[Column]:
    """Return the aggregate expressions `min_value`, `min_label`, `max_value` and `max_label`."""
    return [
        F.min(value_col).alias("min_value"),
        label_of_min(label_col, value_col).alias("min_label"),
        F.max(value_col).alias("max_value"),
        label_of_max(label_col, value_col).alias("max_label"),
    ]


def deduplicate_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str, label_col: str
) -> DataFrame:
    """Deduplicate by group and metric value, keeping the smallest label."""
    return df.groupBy(*keys, value_col).agg(F.min(label_col).alias(label_col))


def group_extremes(
    df: DataFrame, keys: Sequence[str], value_col: str, label_col: str
) -> DataFrame:
    """Return each group's minimum and maximum values with their labels."""
    return df.groupBy(*keys).agg(*extremes(value_col, label_col))


def _truncated_mean(value_col: str) -> Column:
    return expr(f"sum({value_col}) div count({value_col}) AS avg_value")


def group_distinct_mean(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the integer-truncated mean of each group's distinct values: 4, 1, 1, 1 gives 2."""
    return (
        df.select(*keys, value_col)
        .distinct()
        .groupBy(*keys)
        .agg(_truncated_mean(value_col))
    )


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    label_col: str,
    distinct_mean: bool = True,
) -> DataFrame:
    """Compute `group_extremes` and the integer mean of distinct or all values in one pass."""
    if distinct_mean:
        df = deduplicate_by_value(df, keys, value_col, label_col)
    return df.groupBy(*keys).agg(
        *extremes(value_col, label_col), _truncated_mean(value_col)
    )


def percent_of_group(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `pct`, each count `n` as a truncated percentage of its group's total.

    Intended for histograms, where one row per bucket keeps the window partitions small.
    """
    totals_df = histogram_df.withColumn(
        "group_n", F.sum("n").over(Window.partitionBy(*keys))
    )
    return totals_df.withColumn("pct", expr("n * 100 div group_n")).drop("group_n")


def order_by_group_metric(
    df: DataFrame, keys: Sequence[str], value_col: str, label_col: str
) -> DataFrame:
    """Sort by group keys, then by numeric metric value, then by label."""
    return df.orderBy(*keys, value_col, label_col)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle, so no
    single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {limit}")
