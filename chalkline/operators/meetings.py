"""Transformations that derive meetings and bookings from published sections.

A section is *scheduled* if it specifies where and when it meets. Scheduled sections with the same
semester, location, days, time slot and course name (cross-listings or duplicates) form one
*meeting*. A *booking* is a meeting's room reservation on one weekday.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from chalkline.functions.places import has_room
from chalkline.functions.sizes import clamp_nonnegative
from chalkline.functions.text import ColumnOrName, has_placeholder
from chalkline.functions.week import (
    WEEKDAY_LETTERS,
    has_weekdays,
    is_timed,
    slot_end,
    slot_start,
    weekday_mask,
)
from chalkline.operators.cleaning import (
    Placeholders,
    filter_assigned_room,
    filter_sentinels,
)
from chalkline.operators.derive import MEETING_KEYS

# Prefixes that mark a section's location or time as unassigned.
SECTION_PLACEHOLDERS = Placeholders(
    location=("UNK", "ARR", "R25"), timing=("UNK", "ARR")
)

# Columns that define a weekly time. Their cardinality is bounded by the days and minutes in a
# week, so aggregating to one row per weekly time caps a group's size regardless of input size.
WEEKLY_TIME_COLUMNS = ["day_mask", "start_minute", "end_minute"]
ROOM_SEMESTER_KEYS = ["semester", "location"]


def is_valid_room(location: ColumnOrName) -> Column:
    """Return whether the location includes a room and is not a placeholder. Never null."""
    return has_room(location) & ~has_placeholder(
        location, SECTION_PLACEHOLDERS.location
    )


def filter_scheduled(sections_df: DataFrame) -> DataFrame:
    """Keep sections with non-null meeting keys, an assigned room and no placeholders."""
    complete_df = sections_df.dropna(subset=MEETING_KEYS)
    return filter_assigned_room(filter_sentinels(complete_df, SECTION_PLACEHOLDERS))


def aggregate_meetings(sections_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sections to one row per meeting, with its `headcount` and any `extra_aggs`."""
    headcount = F.sum(clamp_nonnegative("enrolled")).alias("headcount")
    return (
        filter_scheduled(sections_df).groupBy(MEETING_KEYS).agg(headcount, *extra_aggs)
    )


def has_weekly_time() -> Column:
    """Return whether `days` and `time_slot` form a valid weekly time."""
    return has_weekdays("days") & is_timed("time_slot")


def with_weekly_time(df: DataFrame) -> DataFrame:
    """Add the `WEEKLY_TIME_COLUMNS` and drop rows without a valid weekly time."""
    return df.where(has_weekly_time()).withColumns(
        {
            "day_mask": weekday_mask("days"),
            "start_minute": slot_start("time_slot"),
            "end_minute": slot_end("time_slot"),
        }
    )


def timed_meetings_in_rooms(sections_df: DataFrame, rooms_df: DataFrame) -> DataFrame:
    """Inner join meetings with a weekly time to the room inventory, adding `campus` and `seats`."""
    inventory_df = rooms_df.select("location", "campus", "seats")
    # No broadcast hint, because the inventory grows. Spark splits skewed rooms in the shuffle.
    return with_weekly_time(aggregate_meetings(sections_df)).join(
        inventory_df, "location"
    )


def explode_weekdays(df: DataFrame) -> DataFrame:
    """Explode `day_mask` into one row per day, with `day_no` from 0 (Monday) to 6 (Sunday)."""
    days_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(WEEKDAY_LETTERS) - 1})) AS day_no"
    )
    return days_df.where("bit_get(day_mask, day_no) = 1")


def _merge_days(sections_df: DataFrame, *extra_keys: str) -> DataFrame:
    timed_df = with_weekly_time(filter_scheduled(sections_df))
    slot_groups = timed_df.groupBy(
        *ROOM_SEMESTER_KEYS, "start_minute", "end_minute", *extra_keys
    )
    return slot_groups.agg(bit_or("day_mask").alias("day_mask"))


def weekly_bookings(sections_df: DataFrame) -> DataFrame:
    """Return bookings as one row per semester, room, slot and course name, with a day bitmask."""
    return _merge_days(sections_df, "course_name")


def busy_times(sections_df: DataFrame) -> DataFrame:
    """Return each room's booked times, deduplicated across courses and sections."""
    return _merge_days(sections_df)
