"""How full rooms are: mean enrollment as a percentage of the most that a room has held."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from chalkline.functions.places import has_room
from chalkline.functions.text import parse_int
from chalkline.operators.cleaning import CleaningRules, clean, cleaning_outcome
from chalkline.operators.derive import with_hall_room
from chalkline.operators.summaries import group_summary
from chalkline.plans.reports.rules import UTILIZATION_RULES
from chalkline.sources.scratch import materialize

# A room needs this many classes before its utilization is reported.
MIN_SUPPORT = 10

UtilizationBasis = Literal["enrolled", "capacity"]


def room_totals(
    classes: DataFrame, *periods: str, basis: UtilizationBasis = "enrolled"
) -> DataFrame:
    """Per room, and per any `periods` columns: `total` enrollment, `n_rows` and `peak`.

    The peak is the largest value of the `basis` column, and at least 1.
    """
    return (
        with_hall_room(classes)
        .groupBy(*periods, "hall", "room")
        .agg(
            F.sum("enrolled").alias("total"),
            count("*").alias("n_rows"),
            greatest(F.max(basis), lit(1)).cast("bigint").alias("peak"),
        )
    )


def room_enrollment_stats(
    schedule: DataFrame,
    *periods: str,
    rules: CleaningRules = UTILIZATION_RULES,
    basis: UtilizationBasis = "enrolled",
) -> DataFrame:
    """The `room_totals` of the lines that the hall report keeps."""
    return room_totals(clean(schedule, rules), *periods, basis=basis)


def filter_min_support(stats: DataFrame, min_rows: int = MIN_SUPPORT) -> DataFrame:
    """Drop rooms with too few classes for their mean to say anything."""
    return stats.where(col("n_rows") >= min_rows)


def room_utilization(stats: DataFrame) -> DataFrame:
    """Add `utilization`: mean enrollment as a truncated percentage of the peak."""
    return stats.withColumn(
        "utilization",
        expr(
            "CAST(total AS decimal(20)) * 100 div (CAST(peak AS decimal(10)) * n_rows)"
        ),
    )


def summarize_halls(
    stats: DataFrame, min_rows: int = MIN_SUPPORT, distinct_mean: bool = True
) -> DataFrame:
    """The hall report from `room_enrollment_stats`."""
    rooms = room_utilization(filter_min_support(stats, min_rows))
    summary = group_summary(rooms, ["hall"], "utilization", "room", distinct_mean)
    return summary.toDF(
        "hall", "min_util", "min_room", "max_util", "max_room", "avg_util"
    )


def utilization_by_hall(
    schedule: DataFrame,
    *,
    rules: CleaningRules = UTILIZATION_RULES,
    basis: UtilizationBasis = "enrolled",
    min_rows: int = MIN_SUPPORT,
    distinct_mean: bool = True,
) -> DataFrame:
    """The least and the most utilized room of each hall.

    `basis="capacity"` measures against the largest stated capacity instead of the observed
    peak, and `distinct_mean=False` averages over rooms instead of distinct percentages.
    """
    stats = room_enrollment_stats(schedule, rules=rules, basis=basis)
    return summarize_halls(stats, min_rows, distinct_mean)


def utilization_with_log(
    lines: DataFrame,
    *,
    rules: CleaningRules = UTILIZATION_RULES,
    basis: UtilizationBasis = "enrolled",
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Both `utilization_by_hall` and `malformed_rows`, from a single pass over the split lines."""
    fate = when(cleaning_outcome(rules) == "kept", "kept").otherwise(
        malformed_reason(rules)
    )
    # As part of a generator, the rules are applied once and not again for each use.
    judged = lines.withColumn("reason", explode(array(fate))).dropna(subset="reason")
    is_broken = col("reason") != "kept"
    # Each broken line is a group of its own, so its repeats are neither merged nor a hot key.
    own_group = {"value": col("line"), "serial": monotonically_increasing_id()}
    keys = {name: when(is_broken, key) for name, key in own_group.items()}
    typed = judged.withColumns(
        keys | {name: parse_int(name) for name in rules.integers}
    )
    totals = materialize(room_totals(typed, "reason", *keys, basis=basis))
    log = totals.where(is_broken).select("value", "reason")
    return summarize_halls(totals.where(~is_broken), **options), log


def malformed_reason(rules: CleaningRules = UTILIZATION_RULES) -> Column:
    """Why the hall report loses a split line as broken, or null if it does not.

    Lines that it passes over on purpose (too long, a placeholder, no room) are not broken. A
    line that ends before the course name counts as cut off, whatever its room.
    """
    fewest, most = rules.field_counts
    in_scope = (col("n_fields") <= most) & ~rules.placeholders.found()
    reason = when(col("n_fields") < fewest, "missing_field")
    for name in rules.integers:
        reason = reason.when(parse_int(name).isNull(), "bad_number")
    return when(in_scope & (isnull("course_name") | has_room("location")), reason)


def malformed_rows(
    lines: DataFrame, rules: CleaningRules = UTILIZATION_RULES
) -> DataFrame:
    """The split lines that have a `malformed_reason`, as `value` and `reason`."""
    broken = lines.select(
        col("line").alias("value"), malformed_reason(rules).alias("reason")
    )
    return broken.where("reason IS NOT NULL")
