"""Room and time slot usage reports, measured in weekly meetings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from chalkline.functions.week import day_letters
from chalkline.operators.cleaning import CleaningRules, clean
from chalkline.operators.derive import explode_days, project_meetings, with_season
from chalkline.operators.summaries import group_summary
from chalkline.plans.reports.rules import ROOM_USAGE_RULES, SLOT_USAGE_RULES


def distinct_meetings(
    schedule: DataFrame, rules: CleaningRules = ROOM_USAGE_RULES
) -> DataFrame:
    """Deduplicate meetings. Day codes are not normalized, so `MTW` and `M-W` stay distinct."""
    return project_meetings(clean(schedule, rules)).distinct()


def with_strict_flag(meetings: DataFrame) -> DataFrame:
    """Add `is_strict`: whether a room report meeting also passes the time slot report's rules."""
    return meetings.withColumn("is_strict", ~SLOT_USAGE_RULES.placeholders.found())


def room_day_counts(meetings: DataFrame) -> DataFrame:
    """Count `meetings` per semester, day letter and location."""
    by_room_day = explode_days(meetings).groupBy("semester", "day", "location")
    return by_room_day.agg(count("*").alias("meetings"))


def _slot_counts(meetings: DataFrame, period_column: str) -> DataFrame:
    weekly_count = F.sum(length(day_letters("days"))).alias("meetings")
    return (
        meetings.groupBy(period_column, "time_slot")
        .agg(weekly_count)
        .where("meetings > 0")
    )


def semester_slot_counts(meetings: DataFrame) -> DataFrame:
    """Count weekly `meetings` per semester and time slot. A class on `MWF` counts three times."""
    return _slot_counts(meetings, "semester")


def season_slot_totals(meetings: DataFrame) -> DataFrame:
    """Count weekly `meetings` per season and non-empty time slot across all years."""
    return _slot_counts(with_season(meetings.where("time_slot <> ''")), "season")


def summarize_room_days(counts: DataFrame, distinct_mean: bool = True) -> DataFrame:
    """Build the room usage report from the output of `room_day_counts`."""
    summary = group_summary(
        counts, ["semester", "day"], "meetings", "location", distinct_mean
    )
    return summary.toDF(
        "semester",
        "day",
        "min_meetings",
        "min_room",
        "max_meetings",
        "max_room",
        "avg_meetings",
    )


def summarize_season_slots(totals: DataFrame, distinct_mean: bool = True) -> DataFrame:
    """Build the time slot report from the output of `season_slot_totals`."""
    summary = group_summary(totals, ["season"], "meetings", "time_slot", distinct_mean)
    return summary.toDF(
        "season", "min_meetings", "min_slot", "max_meetings", "max_slot", "avg_meetings"
    )


def room_usage_by_semester_day(
    schedule: DataFrame,
    *,
    rules: CleaningRules = ROOM_USAGE_RULES,
    distinct_mean: bool = True
) -> DataFrame:
    """Return the least and most used room per semester and day. Unused rooms are omitted.

    The average is over the distinct counts; `distinct_mean=False` averages over rooms instead.
    """
    return summarize_room_days(
        room_day_counts(distinct_meetings(schedule, rules)), distinct_mean
    )


def slot_usage_by_season(
    schedule: DataFrame,
    *,
    rules: CleaningRules = SLOT_USAGE_RULES,
    distinct_mean: bool = True
) -> DataFrame:
    """Return the least and most used time slot per season. Slots are compared as strings.

    The average is over the distinct counts; `distinct_mean=False` averages over slots instead.
    """
    totals = season_slot_totals(distinct_meetings(schedule, rules))
    return summarize_season_slots(totals, distinct_mean)
