"""Evaluate room requests against the published schedule.

A room fits a request if it is on the requested campus, has enough seats, and is free at the
requested time on all requested weekdays. The best-fit room is the one with the fewest seats,
with ties broken by location in ascending order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from chalkline.functions.week import (
    CLOSING_MINUTE,
    CANDIDATE_START_MINUTES,
    format_time_slot,
)
from chalkline.operators.availability import REQUEST_KEYS, RoomAvailabilityIndex
from chalkline.operators.meetings import (
    has_weekly_time,
    filter_scheduled,
    with_weekly_time,
)
from chalkline.operators.summaries import top_n_per_group
from chalkline.sources.scratch import materialize

REQUEST_ORDER = ["requested_micros", "request_id"]


def build_published_bookings(
    sections: DataFrame, rooms: DataFrame
) -> RoomAvailabilityIndex:
    """Build a room availability index from the published sections."""
    return RoomAvailabilityIndex.of(rooms, with_weekly_time(filter_scheduled(sections)))


def _is_valid_request() -> Column:
    is_complete = expr(
        "semester IS NOT NULL AND campus IS NOT NULL AND seats_needed > 0"
    )
    return is_complete & has_weekly_time()


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests that have a semester, a campus, a weekly time and a positive seat count."""
    valid_requests = with_weekly_time(requests.where(_is_valid_request()))
    # Epoch microseconds pass through Arrow regardless of the session time zone.
    return valid_requests.withColumn("requested_micros", unix_micros("requested_at"))


def _request_status(location_col: str, success_status: str) -> Column:
    status = when(isnotnull(location_col), success_status).when(
        _is_valid_request(), "no_room"
    )
    return status.otherwise("invalid").alias("status")


def find_candidate_rooms(
    requests: DataFrame, availability: RoomAvailabilityIndex, max_candidates: int = 3
) -> DataFrame:
    """Return the best-fit rooms for each request. Requests are evaluated independently."""
    valid_requests = filter_valid_requests(requests)
    candidates = materialize(
        top_n_per_group(
            availability.offers(valid_requests, max_candidates),
            REQUEST_KEYS,
            ["room_no"],
            max_candidates,
        )
    )
    return valid_requests.join(candidates, REQUEST_KEYS).selectExpr(
        "request_id",
        "place AS choice",
        "location",
        "seats - seats_needed AS spare_seats",
    )


def check_room_availability(
    requests: DataFrame, availability: RoomAvailabilityIndex
) -> DataFrame:
    """Return each request's `status`, number of fitting rooms and best-fit room."""
    valid_requests = filter_valid_requests(requests)
    matches = valid_requests.join(
        availability.answers(valid_requests), REQUEST_KEYS
    ).select("request_id", "n_free", "best_location")
    return requests.join(matches, "request_id", "left").select(
        "request_id",
        _request_status("best_location", "available"),
        coalesce("n_free", lit(0)).alias("n_free"),
        "best_location",
    )


def find_alternative_times(
    requests: DataFrame, availability: RoomAvailabilityIndex
) -> DataFrame:
    """Find the nearest available time on the same days for each valid request that no room fits.

    `shift_minutes` is negative for an earlier time, and ties go to the earlier time. Requests
    with no feasible alternative are omitted.
    """
    availability = availability.materialized()
    valid_requests = filter_valid_requests(requests)
    shifted = materialize(
        valid_requests.join(availability.answers(valid_requests), REQUEST_KEYS, "anti")
        .select(
            "request_id",
            *REQUEST_KEYS,
            explode(lit(list(CANDIDATE_START_MINUTES))).alias("new_start")
        )
        .withColumn("shift_minutes", expr("new_start - start_minute"))
        .withColumn("start_minute", col("new_start"))
        .withColumn("end_minute", expr("end_minute + shift_minutes"))
        .where(col("end_minute") <= CLOSING_MINUTE)
    )
    feasible = shifted.join(availability.answers(shifted), REQUEST_KEYS)
    nearest = top_n_per_group(
        feasible, ["request_id"], [F.abs("shift_minutes"), "shift_minutes"], 1
    )
    return nearest.select(
        "request_id",
        format_time_slot("start_minute", "end_minute").alias("time_slot"),
        "shift_minutes",
        col("best_location").alias("location"),
    )


def _allocate_requests(
    requests: DataFrame, availability: RoomAvailabilityIndex
) -> DataFrame:
    allocations = availability.allocate(
        filter_valid_requests(requests).select(*REQUEST_KEYS, *REQUEST_ORDER),
        REQUEST_ORDER,
    )
    return allocations.selectExpr("request_id", "granted_location AS location")


def assign_rooms(requests: DataFrame, availability: RoomAvailabilityIndex) -> DataFrame:
    """Assign best-fit rooms to requests, first come, first served, without booking conflicts."""
    return requests.join(
        _allocate_requests(requests, availability), "request_id", "left"
    ).select("request_id", _request_status("location", "granted"), "location")


def get_refusal_reasons(
    requests: DataFrame, availability: RoomAvailabilityIndex
) -> DataFrame:
    """Return the valid requests that `assign_rooms` refuses, each with a `reason`.

    The reason is `too_large` if no room on the campus has enough seats, `fully_booked` if the
    published schedule leaves no fitting room, or `too_late` if earlier requests took them all.
    """
    availability = availability.materialized()
    valid_requests = filter_valid_requests(requests)
    refused = materialize(
        valid_requests.join(
            _allocate_requests(requests, availability), "request_id", "anti"
        )
    )
    max_capacity = availability.rooms.groupBy("campus").agg(
        F.max("seats").alias("largest")
    )
    reason = (
        when(isnotnull("n_free"), "too_late")
        .when(col("seats_needed") <= col("largest"), "fully_booked")
        .otherwise("too_large")
    )
    return (
        refused.join(availability.answers(refused), REQUEST_KEYS, "left")
        .join(max_capacity, "campus", "left")
        .select(
            "request_id",
            "campus",
            "semester",
            "dept",
            "seats_needed",
            reason.alias("reason"),
        )
    )
