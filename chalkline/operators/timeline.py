"""Interval overlap calculations for weekly times, using a sweep line instead of a self-join.

Each window runs over distinct weekly times. The number of possible times therefore bounds the
window partition size, even for a skewed room that hosts a third of all classes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, when

from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS, explode_weekdays
from chalkline.operators.partitions import partition_for_expansion


def overlap_condition(left_prefix: str, right_prefix: str) -> str:
    """Return a SQL predicate for whether two weekly times overlap, given their column prefixes."""
    return (
        f"({left_prefix}day_mask & {right_prefix}day_mask) > 0"
        f" AND {left_prefix}start_minute < {right_prefix}end_minute"
        f" AND {right_prefix}start_minute < {left_prefix}end_minute"
    )


def _build_sweep_events(
    times_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return start (`step` 1) and end (`step` -1) events by day and `minute`, and their window.

    Ends sort before starts, so back-to-back classes never count as overlapping.
    """
    days_df = explode_weekdays(partition_for_expansion(times_df, keys))
    events_df = days_df.selectExpr("*", "explode(array(1, -1)) AS step").selectExpr(
        "*", "if(step = 1, start_minute, end_minute) AS minute"
    )
    return events_df, Window.partitionBy(*keys, "day_no").orderBy("minute", "step")


def _running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def compute_load_curve(
    df: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Sum each weight over the concurrently active rows throughout each group's week.

    Returns one row per interval between consecutive events, with `day_no`, `minute`, `until`
    (exclusive) and one column per weight.
    """
    weight_sums = (F.sum(weight).alias(name) for name, weight in weights.items())
    events_df, window = _build_sweep_events(
        df.groupBy(*keys, *WEEKLY_TIME_COLUMNS).agg(*weight_sums), keys
    )
    intervals_df = events_df.select(
        *keys,
        "day_no",
        "minute",
        lead("minute").over(window).alias("until"),
        *(_running_sum(expr(f"step * {name}"), window).alias(name) for name in weights),
    )
    return intervals_df.where("until > minute")


def count_overlaps(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Count overlapping rows per group, weekly time and `day_no`, as `n_overlapping`.

    The count is the rows that start before the interval ends, minus those that end by its start.
    It includes the interval's own rows, and each row counts `weight` times.
    """
    times_df = df.groupBy(*keys, *WEEKLY_TIME_COLUMNS).agg(
        F.sum(lit(weight)).alias("count")
    )
    events_df, window = _build_sweep_events(times_df, keys)
    n_started = _running_sum(expr("if(step = 1, count, 0)"), window)
    n_ended = _running_sum(expr("if(step = 1, 0, count)"), window)
    terms_df = events_df.withColumn(
        "term", when(col("step") == 1, -n_ended).otherwise(n_started)
    )
    return terms_df.groupBy(*keys, *WEEKLY_TIME_COLUMNS, "day_no").agg(
        F.sum("term").alias("n_overlapping")
    )


def same_day_preceding_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window of preceding rows in the same group and day, as in `with_covered_until`."""
    return (
        Window.partitionBy(*keys, "day_no")
        .orderBy("start_minute", "end_minute", "day_mask")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_covered_until(times_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode distinct weekly times into one row per `day_no` and add `covered_until`.

    `covered_until` is the latest end among preceding rows in the same group and day, or null for
    the first row. Starting after it indicates a gap; starting before it indicates an overlap.
    """
    days_df = explode_weekdays(partition_for_expansion(times_df, keys))
    return days_df.withColumn(
        "covered_until", F.max("end_minute").over(same_day_preceding_window(keys))
    )
