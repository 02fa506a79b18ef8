"""Job entry points that run the occupancy analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.occupancy import inventory, seating, time_use
from chalkline.sources.tables import read_table, read_tables


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes that overlap another class in the same room."""
    return time_use.double_bookings(read_table(spark, data_dir, "sections"))


def room_booked_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly booked and double-booked minutes per room and semester."""
    return time_use.room_booked_time(read_table(spark, data_dir, "sections"))


def free_room_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each room's weekly schedule that are long enough for another class."""
    tables = read_tables(spark, data_dir, "sections", "rooms", "semesters")
    return time_use.free_room_windows(*tables)


def peak_rooms_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campus's peak concurrent room usage with its total room count."""
    return time_use.peak_rooms_in_use(
        *read_tables(spark, data_dir, "sections", "rooms")
    )


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy metrics for a weekday-by-hour heat map of each hall."""
    return time_use.hourly_occupancy(read_table(spark, data_dir, "sections"))


def busiest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most booked rooms per campus and year."""
    return inventory.busiest_rooms(
        *read_tables(spark, data_dir, "sections", "rooms", "semesters")
    )


def idle_room_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms with no classes for two or more consecutive semesters."""
    tables = read_tables(spark, data_dir, "sections", "rooms", "semesters")
    return inventory.idle_room_spells(*tables)


def room_usage_with_idle_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily room usage per campus across the full inventory, including unused rooms."""
    tables = read_tables(spark, data_dir, "sections", "rooms", "semesters")
    return inventory.room_usage_with_idle_rooms(*tables)


def overfull_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meetings whose headcount exceeds the room's seat count."""
    return seating.overfull_meetings(*read_tables(spark, data_dir, "sections", "rooms"))


def room_fit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class size and room size per campus to show mismatched room assignments."""
    return seating.room_fit_matrix(*read_tables(spark, data_dir, "sections", "rooms"))


def capacity_utilization_by_hall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hall utilization report using capacity instead of the largest observed class."""
    return seating.capacity_utilization_by_hall(read_table(spark, data_dir, "sections"))


def seat_hour_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seat-hour utilization per campus, room type and semester."""
    tables = read_tables(spark, data_dir, "sections", "rooms", "semesters")
    return seating.seat_hour_utilization(*tables)


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the seat fill ratio per campus."""
    return seating.approx_fill_quantiles(
        *read_tables(spark, data_dir, "sections", "rooms")
    )


def size_demand_vs_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hall's peak demand with its room supply, by minimum size."""
    return seating.size_demand_vs_supply(
        *read_tables(spark, data_dir, "sections", "rooms")
    )
