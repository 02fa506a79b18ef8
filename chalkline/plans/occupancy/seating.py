"""Compare class sizes with room sizes. Cross-listed sections share a room, so they are combined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, percentile_approx

from chalkline.functions.places import extract_hall
from chalkline.functions.sizes import SIZE_BUCKETS, size_bucket
from chalkline.functions.week import (
    CLOSING_MINUTE,
    OPEN_DAYS,
    OPEN_MINUTES_PER_WEEK,
    OPENING_MINUTE,
)
from chalkline.operators.calendar import all_semesters
from chalkline.operators.derive import MEETING_KEYS
from chalkline.operators.meetings import (
    ROOM_SEMESTER_KEYS,
    aggregate_meetings,
    filter_scheduled,
    timed_meetings_in_rooms,
    with_weekly_time,
)
from chalkline.operators.summaries import extremes
from chalkline.operators.timeline import compute_load_curve
from chalkline.plans.reports.utilization import (
    filter_min_support,
    room_totals,
    room_utilization,
)

MIN_SIZES = list(SIZE_BUCKETS.values())


def _with_seats(df: DataFrame, rooms: DataFrame) -> DataFrame:
    return df.join(
        rooms.where("seats > 0").select("location", "campus", "seats"), "location"
    )


def overfull_meetings(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find meetings with more students than seats; set `only_combined` if each section fits alone."""
    meetings = _with_seats(
        aggregate_meetings(sections, F.max("enrolled").alias("largest")), rooms
    )
    return meetings.where("headcount > seats").selectExpr(
        *MEETING_KEYS, "headcount", "seats", "largest <= seats AS only_combined"
    )


def room_fit_matrix(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Count meetings, empty seats and missing seats per campus, class size and room size."""
    return (
        _with_seats(aggregate_meetings(sections.where("enrolled > 0")), rooms)
        .groupBy(
            "campus",
            size_bucket("headcount").alias("class_bucket"),
            size_bucket("seats").alias("room_bucket"),
        )
        .agg(
            expr("count(*) AS n_meetings"),
            expr("sum(greatest(seats - headcount, 0)) AS empty_seats"),
            expr("sum(greatest(headcount - seats, 0)) AS missing_seats"),
        )
    )


def capacity_utilization_by_hall(sections: DataFrame) -> DataFrame:
    """Return each hall's least and most utilized rooms and mean utilization, by stated capacity."""
    valid_sections = filter_scheduled(sections).where("enrolled > 0 AND capacity > 0")
    room_stats = room_utilization(
        filter_min_support(room_totals(valid_sections, basis="capacity"))
    )
    return (
        room_stats.groupBy("hall")
        .agg(count("*"), *extremes("utilization", "room"), avg("utilization"))
        .toDF(
            "hall",
            "n_rooms",
            "min_util",
            "min_room",
            "max_util",
            "max_room",
            "mean_util",
        )
    )


def seat_hour_utilization(
    sections: DataFrame, rooms: DataFrame, semesters: DataFrame
) -> DataFrame:
    """Compute seat-hour utilization per campus, room type and semester.

    Only opening hours count (Monday to Friday, 08:00 to 22:00). `hours_per_room` is the mean
    weekly hours in use across all rooms, including idle ones, and `seat_fill` is the share of
    seats occupied during those hours. `utilization` is student hours divided by available seat
    hours. Headcounts of concurrent classes in a room are summed and capped at its seat count.
    """
    group_keys = ["campus", "room_type", "semester"]
    rooms_with_seats = rooms.where("seats > 0")
    room_semesters = rooms_with_seats.select(
        "*", explode(all_semesters(semesters)).alias("semester")
    )
    classes = with_weekly_time(
        aggregate_meetings(sections.join(semesters, "semester", "semi"))
    )
    open_minutes = (
        f"bigint(least(until, {CLOSING_MINUTE}) - greatest(minute, {OPENING_MINUTE}))"
    )
    occupied_intervals = (
        compute_load_curve(
            classes,
            ROOM_SEMESTER_KEYS,
            {"n_classes": lit(1), "headcount": col("headcount")},
        )
        .withColumn("minutes", expr(open_minutes))
        .where(f"n_classes > 0 AND minutes > 0 AND day_no < {OPEN_DAYS}")
        .join(rooms_with_seats, "location")
    )
    totals = (
        room_semesters.unionByName(occupied_intervals, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            expr("count_if(minutes IS NULL) AS n_rooms"),
            expr("sum(if(minutes IS NULL, seats, 0)) AS n_seats"),
            expr("coalesce(sum(minutes), 0) AS room_minutes"),
            expr("sum(minutes * seats) AS seat_minutes"),
            expr(
                "coalesce(sum(minutes * least(headcount, seats)), 0) AS student_minutes"
            ),
        )
    )
    return totals.selectExpr(
        *group_keys,
        "n_rooms",
        "n_seats",
        "room_minutes / 60 / n_rooms AS hours_per_room",
        "student_minutes / seat_minutes AS seat_fill",
        f"student_minutes / n_seats / {OPEN_MINUTES_PER_WEEK} AS utilization",
    )


def approx_fill_quantiles(
    sections: DataFrame, rooms: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of the seat fill ratio per campus."""
    fill_ratio = col("enrolled") / col("seats")
    quantiles = percentile_approx(fill_ratio, [0.1, 0.5, 0.9], int(1 / rank_error))
    return (
        _with_seats(sections.where("enrolled >= 0"), rooms)
        .groupBy("campus")
        .agg(count("*").alias("n_sections"), quantiles.alias("q"))
        .selectExpr("campus", "n_sections", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )


def _aggregate_by_min_size(
    df: DataFrame, keys: Sequence[str], agg_template: str, output_column: str
) -> DataFrame:
    """Aggregate per group and `min_size`, substituting each size for `{size}` in `agg_template`."""
    entries = (f"{size}, {agg_template.format(size=size)}" for size in MIN_SIZES)
    aggregated = df.groupBy(*keys).agg(expr(f"map({', '.join(entries)}) AS by_size"))
    return aggregated.selectExpr(
        *keys, f"explode(by_size) AS (min_size, {output_column})"
    )


def peak_demand(classes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count peak concurrent timed classes with `headcount >= min_size`, per group and size."""
    weights = {f"from_{size}": expr(f"int(headcount >= {size})") for size in MIN_SIZES}
    load_curve = compute_load_curve(classes, keys, weights)
    return _aggregate_by_min_size(load_curve, keys, "max(from_{size})", "peak_demand")


def room_supply(rooms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rooms with at least `min_size` seats, per group and size."""
    return _aggregate_by_min_size(rooms, keys, "count_if(seats >= {size})", "supply")


def size_demand_vs_supply(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compare peak concurrent classes with room supply per hall, semester and `min_size`."""
    classes = timed_meetings_in_rooms(sections, rooms).withColumn(
        "hall", extract_hall("location")
    )
    demand = peak_demand(classes, ["campus", "hall", "semester"])
    supply = room_supply(
        rooms.withColumn("hall", extract_hall("location")), ["campus", "hall"]
    )
    return demand.join(supply, ["campus", "hall", "min_size"]).selectExpr(
        *demand.columns, "supply", "greatest(peak_demand - supply, 0) AS shortfall"
    )
