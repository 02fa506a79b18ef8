"""Room usage across the full inventory, including rooms with no bookings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    col,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lag,
    lit,
    size,
    struct,
)

from chalkline.functions.week import WEEKDAY_LETTERS
from chalkline.operators.calendar import all_semesters, with_calendar
from chalkline.operators.meetings import (
    ROOM_SEMESTER_KEYS,
    filter_scheduled,
    weekly_bookings,
)
from chalkline.operators.summaries import extremes, top_n_per_group


def busiest_rooms(
    sections: DataFrame, rooms: DataFrame, semesters: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` most booked rooms per campus and year, with their share of bookings."""
    group_keys = ["campus", "calendar_year"]
    booking_counts = (
        with_calendar(weekly_bookings(sections), semesters)
        .groupBy("location", "calendar_year")
        .agg(F.sum(bit_count("day_mask")).alias("n_bookings"))
        .join(rooms.select("location", "campus"), "location")
    )
    top_rooms = top_n_per_group(
        booking_counts, group_keys, [desc("n_bookings"), "location"], top_n
    )
    totals = booking_counts.groupBy(group_keys).agg(F.sum("n_bookings").alias("n_all"))
    return top_rooms.join(totals, group_keys).selectExpr(
        *group_keys, "place", "location", "n_bookings", "n_bookings / n_all AS share"
    )


def idle_room_spells(
    sections: DataFrame, rooms: DataFrame, semesters: DataFrame, min_semesters: int = 2
) -> DataFrame:
    """Find runs of at least `min_semesters` consecutive semesters in which a room has no class."""
    calendar = all_semesters(semesters)
    used_semesters = (
        filter_scheduled(sections)
        .select("location", array_position(calendar, col("semester")).alias("position"))
        .where("position > 0")
        .distinct()
        .join(rooms, "location", "semi")
    )
    # Idle periods are gaps between uses. A sentinel just past the calendar closes the last gap.
    sentinels = rooms.select("location", (size(calendar) + 1).alias("position"))
    previous_position = lag("position", default=0).over(
        Window.partitionBy("location").orderBy("position")
    )
    idle_periods = (
        used_semesters.unionByName(sentinels)
        .withColumn("n_semesters", col("position") - previous_position - 1)
        .where(col("n_semesters") >= max(min_semesters, 1))
    )
    return idle_periods.select(
        "location",
        element_at(calendar, expr("int(position - n_semesters)")).alias(
            "first_semester"
        ),
        element_at(calendar, expr("int(position - 1)")).alias("last_semester"),
        "n_semesters",
    )


def room_usage_with_idle_rooms(
    sections: DataFrame, rooms: DataFrame, semesters: DataFrame
) -> DataFrame:
    """Summarize bookings per room by campus, semester and weekday, counting idle rooms as 0."""
    day_counts = (
        expr(f"sum(bit_get(day_mask, {bit})) AS {day}")
        for bit, day in enumerate(WEEKDAY_LETTERS)
    )
    booking_counts = (
        weekly_bookings(sections).groupBy(ROOM_SEMESTER_KEYS).agg(*day_counts)
    )
    # Keep weekdays as columns and unpivot last, so there is only one row per room to sort.
    day_summaries = [
        struct(
            lit(day).alias("weekday"),
            expr("count(*) AS n_rooms"),
            expr(f"count_if({day} = 0) AS idle_rooms"),
            *extremes(day, "location"),
            expr(f"avg({day}) AS mean_bookings"),
        )
        for day in WEEKDAY_LETTERS
    ]
    summary = (
        rooms.select(
            "campus", "location", explode(all_semesters(semesters)).alias("semester")
        )
        .join(booking_counts, ROOM_SEMESTER_KEYS, "left")
        .fillna(0)
        .groupBy("campus", "semester")
        .agg(array(day_summaries).alias("week"))
        .select("campus", "semester", inline("week"))
    )
    return summary.withColumnsRenamed(
        {
            "min_value": "min_bookings",
            "min_label": "min_room",
            "max_value": "max_bookings",
            "max_label": "max_room",
        }
    )
