"""Exact order statistics from value counts.

Pre-aggregating reduces each group to its distinct values, so only those need to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from chalkline.functions.sizes import SIZE_BUCKETS


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count `n` per group and value."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("n"))


def _with_ranks(counts_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    window = Window.partitionBy(*keys)
    running_window = window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts_df.withColumns(
        {"n_up_to": F.sum("n").over(running_window), "n_all": F.sum("n").over(window)}
    )


def percentiles(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's size `n` and its nearest-rank percentiles as `p<percent>` columns."""
    percentile_exprs = (
        expr(
            f"min({value_col}) FILTER (WHERE n_up_to * 100 >= n_all * {percent}) AS p{percent}"
        )
        for percent in percents
    )
    return (
        _with_ranks(counts_df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *percentile_exprs)
    )


def with_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's median, averaging the two middle values when the count is even."""
    window = Window.partitionBy(*keys)
    lower = F.min(expr(f"if(n_up_to * 2 >= n_all, double({value_col}), NULL)")).over(
        window
    )
    upper = F.min(expr(f"if(n_up_to * 2 > n_all, double({value_col}), NULL)")).over(
        window
    )
    ranked_df = _with_ranks(counts_df, keys, value_col)
    return ranked_df.withColumn(output_col, (lower + upper) / 2).drop(
        "n_up_to", "n_all"
    )


def count_by_size_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count `n` per group and `size_bucket`, with 0 for empty buckets."""
    map_entries = (
        f"'{label}', count_if(size_bucket = '{label}')" for label in SIZE_BUCKETS
    )
    counts_df = df.groupBy(*keys).agg(expr(f"map({', '.join(map_entries)}) AS buckets"))
    return counts_df.selectExpr(*keys, "explode(buckets) AS (size_bucket, n)")
