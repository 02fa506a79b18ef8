"""Entry points for room allocation jobs that read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.availability import RoomAvailabilityIndex
from chalkline.plans.allocation import (
    closures,
    groups,
    packing,
    requests,
    swaps,
    timetable,
)
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import read_table, read_tables


def _load_requests_and_bookings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RoomAvailabilityIndex]:
    availability = requests.build_published_bookings(
        *read_tables(spark, data_dir, "sections", "rooms")
    )
    return read_table(spark, data_dir, "room_requests"), availability


def room_request_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three free candidate rooms per request, best fit first."""
    return requests.find_candidate_rooms(*_load_requests_and_bookings(spark, data_dir))


def request_alternative_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alternative time and room for requests that no room fits at the requested time."""
    return requests.find_alternative_times(
        *_load_requests_and_bookings(spark, data_dir)
    )


def assign_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign rooms in request order and write the results to a new directory."""
    return materialize(
        requests.assign_rooms(*_load_requests_and_bookings(spark, data_dir)), output
    )


def request_refusal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify refused requests by cause: room capacity, published bookings or earlier requests."""
    return requests.get_refusal_reasons(*_load_requests_and_bookings(spark, data_dir))


def room_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classes that could not be relocated if a room were closed for a semester."""
    return closures.room_closure_impact(
        *read_tables(spark, data_dir, "sections", "rooms")
    )


def pack_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repack meetings into numbered rooms per size bucket to show how many rooms a campus needs."""
    return packing.pack_rooms(*read_tables(spark, data_dir, "sections", "rooms"))


def optimize_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conflict-free timetable that seats classes, serves requests and reduces peak load."""
    tables = read_tables(spark, data_dir, "sections", "rooms", "room_requests")
    return timetable.optimize_timetable(*tables)


def timetable_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the optimized timetable with the published one to show where it is worth adopting."""
    optimized = optimize_timetable(spark, data_dir)
    return timetable.timetable_scorecard(
        optimized, read_table(spark, data_dir, "rooms")
    )


def room_swap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of room reassignments that accommodate over-capacity classes."""
    return swaps.room_swap_chains(*read_tables(spark, data_dir, "sections", "rooms"))


def room_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rooms into pools that can be rescheduled without affecting courses in other pools."""
    return groups.room_pools(*read_tables(spark, data_dir, "sections", "rooms"))


def cross_listing_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group course numbers that are directly or transitively cross-listed."""
    return groups.cross_listing_families(read_table(spark, data_dir, "sections"))
