"""Time-based room usage: double bookings, booked minutes, free windows and peak usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, least, lit

from chalkline.functions.week import (
    CLOSING_MINUTE,
    MINUTES_PER_DAY,
    OPEN_DAYS,
    OPEN_MINUTES_PER_WEEK,
    OPENING_MINUTE,
    format_time_slot,
    weekday_letter,
)
from chalkline.operators.calendar import all_semesters
from chalkline.operators.derive import with_hall_room
from chalkline.operators.meetings import (
    ROOM_SEMESTER_KEYS,
    WEEKLY_TIME_COLUMNS,
    busy_times,
    explode_weekdays,
    weekly_bookings,
)
from chalkline.operators.partitions import partition_for_expansion
from chalkline.operators.summaries import label_of_max
from chalkline.operators.timeline import (
    same_day_preceding_window,
    compute_load_curve,
    count_overlaps,
    with_covered_until,
)

SHORTEST_CLASS_MINUTES = 50


def double_bookings(sections: DataFrame) -> DataFrame:
    """Find bookings that overlap others in the same room, with the number of conflicts for each."""
    bookings = weekly_bookings(sections)
    conflicts = count_overlaps(bookings, ROOM_SEMESTER_KEYS).where("n_overlapping > 1")
    return bookings.join(conflicts, [*ROOM_SEMESTER_KEYS, *WEEKLY_TIME_COLUMNS]).select(
        *ROOM_SEMESTER_KEYS,
        weekday_letter("day_no").alias("weekday"),
        format_time_slot("start_minute", "end_minute").alias("time_slot"),
        "course_name",
        expr("n_overlapping - 1 AS n_clashes"),
    )


def room_booked_time(sections: DataFrame) -> DataFrame:
    """Compute booked and double-booked minutes and share of opening hours per room and semester."""
    slot_counts = (
        weekly_bookings(sections)
        .groupBy(*ROOM_SEMESTER_KEYS, *WEEKLY_TIME_COLUMNS)
        .count()
    )
    # An interval's minutes after `covered_until` are newly booked; those before it are overlap.
    overlap_end = expr(
        "if(count > 1, end_minute, least(end_minute, coalesce(covered_until, 0)))"
    )
    intervals = (
        with_covered_until(slot_counts, ROOM_SEMESTER_KEYS)
        .withColumn("new_from", greatest("start_minute", "covered_until"))
        .withColumn("shared_end", overlap_end)
        .withColumn(
            "shared_until",
            F.max("shared_end").over(same_day_preceding_window(ROOM_SEMESTER_KEYS)),
        )
    )
    overlap_minutes = "greatest(shared_end - greatest(start_minute, shared_until), 0)"
    open_minutes = f"greatest(least(end_minute, {CLOSING_MINUTE}) - greatest(new_from, {OPENING_MINUTE}), 0)"
    return intervals.groupBy(ROOM_SEMESTER_KEYS).agg(
        expr("sum(count) AS n_bookings"),
        expr("sum(greatest(end_minute - new_from, 0)) AS booked_minutes"),
        expr(f"sum({overlap_minutes}) AS clash_minutes"),
        expr(
            f"sum(if(day_no < {OPEN_DAYS}, {open_minutes}, 0))"
            f" / {OPEN_MINUTES_PER_WEEK} AS open_share"
        ),
    )


def free_room_windows(
    sections: DataFrame,
    rooms: DataFrame,
    semesters: DataFrame,
    min_minutes: int = SHORTEST_CLASS_MINUTES,
) -> DataFrame:
    """Find gaps of at least `min_minutes` within opening hours for every room and semester."""
    # Add a sentinel booking at closing time to end the last gap of each open day.
    sentinels = rooms.select(
        explode(all_semesters(semesters)).alias("semester"),
        "location",
        lit((1 << OPEN_DAYS) - 1).alias("day_mask"),
        lit(CLOSING_MINUTE).alias("start_minute"),
        lit(MINUTES_PER_DAY).alias("end_minute"),
    )
    busy_intervals = busy_times(sections.join(semesters, "semester", "semi")).join(
        rooms, "location", "semi"
    )
    intervals = with_covered_until(
        sentinels.unionByName(busy_intervals), ROOM_SEMESTER_KEYS
    )
    gaps = intervals.where(f"day_no < {OPEN_DAYS}").select(
        *ROOM_SEMESTER_KEYS,
        weekday_letter("day_no").alias("weekday"),
        greatest("covered_until", lit(OPENING_MINUTE)).alias("start_minute"),
        least("start_minute", lit(CLOSING_MINUTE)).alias("end_minute"),
    )
    return gaps.where(col("end_minute") - col("start_minute") >= max(min_minutes, 1))


def peak_rooms_in_use(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find peak concurrent room usage and when it first occurs, per campus, semester and weekday."""
    busy_intervals = busy_times(sections).join(
        rooms.select("location", "campus"), "location"
    )
    # Trim overlap with earlier bookings so that a double-booked room is counted only once.
    disjoint_intervals = (
        with_covered_until(busy_intervals, ROOM_SEMESTER_KEYS)
        .selectExpr(
            "campus",
            "semester",
            "shiftleft(1, day_no) AS day_mask",
            "greatest(start_minute, covered_until) AS start_minute",
            "end_minute",
        )
        .where("start_minute < end_minute")
    )
    peaks = (
        compute_load_curve(
            disjoint_intervals, ["campus", "semester"], {"in_use": lit(1)}
        )
        .groupBy("campus", "semester", weekday_letter("day_no").alias("weekday"))
        .agg(
            F.max("in_use").alias("peak_rooms"),
            label_of_max("minute", "in_use").alias("peak_minute"),
        )
    )
    return peaks.join(
        rooms.groupBy("campus").agg(count("*").alias("n_rooms")), "campus"
    )


def hourly_occupancy(sections: DataFrame) -> DataFrame:
    """Count bookings, rooms and class minutes per semester, hall, weekday and hour of day."""
    slot_counts = (
        weekly_bookings(sections)
        .groupBy(*ROOM_SEMESTER_KEYS, *WEEKLY_TIME_COLUMNS)
        .count()
    )
    room_keys = ["semester", "hall", "room"]
    partitioned_slots = partition_for_expansion(
        with_hall_room(slot_counts).drop("location"), room_keys
    )
    hourly_slots = explode_weekdays(partitioned_slots).selectExpr(
        "*",
        "explode(sequence(int(start_minute / 60), int((end_minute - 1) / 60))) AS clock_hour",
    )
    minutes_in_hour = "least(end_minute, clock_hour * 60 + 60) - greatest(start_minute, clock_hour * 60)"
    room_hours = hourly_slots.groupBy(*room_keys, "day_no", "clock_hour").agg(
        expr("sum(count) AS n_bookings"),
        expr(f"sum(count * ({minutes_in_hour})) AS class_minutes"),
    )
    weekday = weekday_letter("day_no").alias("weekday")
    return room_hours.groupBy("semester", "hall", weekday, "clock_hour").agg(
        F.sum("n_bookings").alias("n_bookings"),
        count("*").alias("n_rooms"),
        F.sum("class_minutes").alias("class_minutes"),
    )
