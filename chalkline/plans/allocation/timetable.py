"""Rebuild the timetable of every campus and semester, changing as little as possible.

1. Assign every class and request a start time that keeps the campus within its target peak load.
2. Keep a class in its room if it fits and does not conflict with a higher-priority class.
3. Allocate the remaining entries across all rooms on their campus, following `_ALLOCATION_ROUNDS`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from chalkline.functions.week import slot_end, format_time_slot, slot_start
from chalkline.operators.availability import CAMPUS_SEMESTER_KEYS, RoomAvailabilityIndex
from chalkline.operators.meetings import (
    ROOM_SEMESTER_KEYS,
    WEEKLY_TIME_COLUMNS,
    timed_meetings_in_rooms,
    with_weekly_time,
)
from chalkline.operators.summaries import top_n_per_group
from chalkline.operators.timeline import compute_load_curve, overlap_condition
from chalkline.plans.allocation.levelling import with_planned_start
from chalkline.plans.allocation.requests import REQUEST_ORDER, filter_valid_requests
from chalkline.sources.scratch import materialize

# Classes have a null request time and nulls sort first, so classes (largest first) precede requests.
_PRIORITY_ORDER = [
    *REQUEST_ORDER,
    "minus_students",
    "location",
    "days",
    "time_slot",
    "course_name",
]

# Entry IDs follow priority order, so the search does not need the string tie-breaker columns.
_ENTRY_ORDER = ["entry"]
_SEARCH_COLUMNS = [
    "entry",
    *CAMPUS_SEMESTER_KEYS,
    "is_request",
    "location",
    "seats",
    "seats_needed",
    *WEEKLY_TIME_COLUMNS,
]

# SQL expressions per round: (entry filter, seats needed, whether any start in opening hours is allowed).
# A class that fits no room at any time falls back to its original capacity before requests are served.
_ALLOCATION_ROUNDS = [
    ("NOT is_request", "seats_needed", "false"),
    ("NOT is_request", "seats_needed", "true"),
    (
        "true",
        "if(is_request, seats_needed, least(seats_needed, seats))",
        "NOT is_request",
    ),
    ("is_request", "seats_needed", "true"),
]


def optimize_timetable(
    sections: DataFrame, rooms: DataFrame, requests: DataFrame, peak_share: float = 0.9
) -> DataFrame:
    """Assign a room and time to every timed class in a listed room and to every valid request.

    The target number of concurrent classes is `peak_share` of the published peak. Weekdays
    and duration never change. The `outcome` is `kept`, `new_room`, `new_time`, `as_requested`
    or `unplaced`. A class that cannot be fully seated keeps its original capacity and reports
    `missing_seats`. The result is conflict-free, and no room on the campus is available for an
    unplaced entry at any start, but it is not guaranteed to be optimal.
    """
    rooms = rooms.selectExpr("campus", "location", "greatest(seats, 0) AS seats")
    entries = materialize(_build_entries(sections, rooms, requests))
    planned = with_planned_start(
        entries.select(*_SEARCH_COLUMNS, "minus_students"), _ENTRY_ORDER, peak_share
    )
    planned = materialize(planned)
    assignment_cols = ["entry", *CAMPUS_SEMESTER_KEYS, "location", *WEEKLY_TIME_COLUMNS]
    assignments = [
        materialize(_select_classes_keeping_room(planned).select(assignment_cols))
    ]
    availability = RoomAvailabilityIndex.of(rooms, assignments[0]).materialized()
    pending = planned.drop("minus_students")
    for entry_filter, seats_expr, any_time_expr in _ALLOCATION_ROUNDS:
        pending = materialize(pending.join(assignments[-1], "entry", "anti"))
        constraints = {
            "seats_needed": expr(seats_expr),
            "any_time": expr(any_time_expr),
        }
        round_entries = pending.where(entry_filter).withColumns(constraints)
        if not round_entries.isEmpty():
            round_entries = _with_start_time(
                round_entries, "if(any_time, start_minute, planned_start)"
            )
            allocations = availability.allocate(round_entries, _ENTRY_ORDER)
            assignments.append(
                allocations.withColumn("location", allocations.granted_location).select(
                    assignment_cols
                )
            )
            availability = availability.with_bookings(assignments[-1])
    return _build_timetable(entries, reduce(DataFrame.union, assignments), rooms)


def timetable_scorecard(timetable: DataFrame, rooms: DataFrame) -> DataFrame:
    """Summarize an optimized timetable's moves, seating and peak load per campus and semester.

    Peak load is the maximum number of concurrent classes. `peak_before` covers the published
    schedule, while `peak_after` covers the new one, including served requests.
    """
    is_class = "request_id IS NULL"
    # Materialize so the counts and peaks do not each recompute the joins that build the timetable.
    timetable = materialize(timetable.drop("course_name", "new_location"))
    capacities = rooms.selectExpr("location", "greatest(seats, 0) AS seats")
    counts = (
        timetable.join(capacities, "location", "left")
        .groupBy(CAMPUS_SEMESTER_KEYS)
        .agg(
            expr(f"count_if({is_class}) AS n_classes"),
            expr(f"count_if({is_class} AND outcome = 'new_room') AS n_new_room"),
            expr(f"count_if({is_class} AND outcome = 'new_time') AS n_new_time"),
            expr(f"count_if({is_class} AND outcome = 'unplaced') AS n_unplaced"),
            expr("count_if(students > seats) AS unseated_before"),
            expr(f"count_if({is_class} AND missing_seats > 0) AS unseated_after"),
            expr("count(request_id) AS n_requests"),
            expr(f"count_if(NOT {is_class} AND outcome <> 'unplaced') AS n_served"),
        )
    )
    unpivot_expr = f"stack(2, 0, if({is_class}, time_slot, NULL), 1, new_time_slot) AS (is_new, time_slot)"
    time_slots = with_weekly_time(
        timetable.selectExpr(*CAMPUS_SEMESTER_KEYS, "days", unpivot_expr)
    )
    loads = {"peak_before": 1 - col("is_new"), "peak_after": col("is_new")}
    peaks = (
        compute_load_curve(time_slots, CAMPUS_SEMESTER_KEYS, loads)
        .groupBy(CAMPUS_SEMESTER_KEYS)
        .agg(*(F.max(name).alias(name) for name in loads))
    )
    return counts.join(peaks, CAMPUS_SEMESTER_KEYS, "left").fillna(0)


def _build_entries(
    sections: DataFrame, rooms: DataFrame, requests: DataFrame
) -> DataFrame:
    """Union classes and requests into a common schema.

    Once materialized, the `entry` IDs follow priority order within each campus and semester.
    """
    max_capacity = rooms.groupBy("campus").agg(F.max("seats").alias("largest"))
    classes = (
        timed_meetings_in_rooms(sections, rooms)
        .join(materialize(max_capacity), "campus")
        .withColumnRenamed("headcount", "students")
        # A class too large for every room gains nothing by moving, so it only needs its current seats.
        .withColumn("seats_needed", expr("if(students > largest, seats, students)"))
    )
    valid_requests = filter_valid_requests(requests).withColumn(
        "students", col("seats_needed")
    )
    entries = classes.unionByName(valid_requests, allowMissingColumns=True)
    order_by = [*CAMPUS_SEMESTER_KEYS, *_PRIORITY_ORDER]
    sorted_entries = (
        entries.withColumn("minus_students", -col("students"))
        .select(*order_by, "seats", "seats_needed")
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    return with_weekly_time(sorted_entries).selectExpr(
        "*",
        "monotonically_increasing_id() AS entry",
        "request_id IS NOT NULL AS is_request",
    )


def _with_start_time(entries: DataFrame, start_expr: str) -> DataFrame:
    new_end = expr(f"{start_expr} + end_minute - start_minute")
    return entries.withColumns(
        {"start_minute": expr(start_expr), "end_minute": new_end}
    )


def _select_classes_keeping_room(planned: DataFrame) -> DataFrame:
    """Select the classes that keep their room, prioritizing unchanged times, then larger classes.

    Only one class per room and weekly time needs to be considered, so the list collected for
    each room is bounded by the number of possible weekly times.
    """
    eligible = planned.where("NOT is_request AND seats >= greatest(seats_needed, 1)")
    eligible = eligible.withColumn("is_moved", expr("planned_start <> start_minute"))
    eligible = _with_start_time(eligible, "planned_start")
    candidates = top_n_per_group(
        eligible,
        [*ROOM_SEMESTER_KEYS, *WEEKLY_TIME_COLUMNS],
        ["is_moved", *_ENTRY_ORDER],
        1,
    )
    claim = struct("is_moved", "minus_students", *WEEKLY_TIME_COLUMNS, "entry")
    sorted_claims = sort_array(collect_list(claim)).alias("claims")
    room_claims = candidates.groupBy(*CAMPUS_SEMESTER_KEYS, "location").agg(
        sorted_claims
    )
    merge_expr = f"if(exists(kept, a -> {overlap_condition('a.', 'b.')}), kept, concat(kept, array(b)))"
    non_overlapping_expr = (
        f"aggregate(claims, slice(claims, 1, 0), (kept, b) -> {merge_expr})"
    )
    return room_claims.selectExpr(
        *CAMPUS_SEMESTER_KEYS, "location", f"inline({non_overlapping_expr})"
    )


def _build_timetable(
    entries: DataFrame, assignments: DataFrame, rooms: DataFrame
) -> DataFrame:
    assigned_rooms = assignments.join(rooms.drop("campus"), "location").selectExpr(
        "entry",
        "location AS new_location",
        "seats AS new_seats",
        "start_minute AS new_start",
    )
    new_end = col("new_start") + slot_end("time_slot") - slot_start("time_slot")
    timetable = entries.join(assigned_rooms, "entry", "left").withColumns(
        {
            "students": -col("minus_students"),
            "new_time_slot": format_time_slot("new_start", new_end),
        }
    )
    outcome = (
        when(isnull("new_location"), "unplaced")
        .when(expr("new_time_slot <> time_slot"), "new_time")
        .when(col("is_request"), "as_requested")
        .when(expr("new_location <> location"), "new_room")
        .otherwise("kept")
    )
    return timetable.select(
        *CAMPUS_SEMESTER_KEYS,
        "request_id",
        "course_name",
        "days",
        "students",
        "location",
        "time_slot",
        "new_location",
        "new_time_slot",
        expr("greatest(students - coalesce(new_seats, 0), 0) AS missing_seats"),
        outcome.alias("outcome"),
    )
