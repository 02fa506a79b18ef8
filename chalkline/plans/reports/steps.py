"""Standalone jobs for each report step, for tracing a metric back to its input lines."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators import cleaning, derive, summaries
from chalkline.plans.reports import sizes, usage, utilization
from chalkline.plans.reports.rules import (
    ROOM_USAGE_RULES,
    UTILIZATION_RULES,
    YEAR_SIZE_RULES,
)
from chalkline.sources import exports
from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE, read_export
from chalkline.sources.tables import table_path

_SEMESTER_DAY_KEYS = ["semester", "day"]


def _load_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = cleaning.cast_valid_integers(read_export(spark, data_dir), ["enrolled"])
    return lines.select("line_id", "enrolled")


def _load_distinct_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.distinct_meetings(read_export(spark, data_dir))


def _load_room_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.room_day_counts(_load_distinct_meetings(spark, data_dir))


def scan_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine-field export into named columns without validation."""
    return exports.scan_schedule(spark, table_path(data_dir, SCHEDULE.table))


def scan_dept_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eleven-field export into named columns without validation."""
    return exports.scan_dept_schedule(spark, table_path(data_dir, DEPT_SCHEDULE.table))


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines whose field count is valid for the usage reports."""
    lines = read_export(spark, data_dir).select("line_id", "n_fields")
    return cleaning.filter_field_count(lines, *ROOM_USAGE_RULES.field_counts)


def filter_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that contain any of the room usage report's placeholder values."""
    lines = read_export(spark, data_dir).select(
        "line_id", "location", "days", "time_slot"
    )
    return cleaning.filter_sentinels(lines, ROOM_USAGE_RULES.placeholders)


def filter_assigned_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines whose location includes a room."""
    return cleaning.filter_assigned_room(
        read_export(spark, data_dir).select("line_id", "location")
    )


def cast_valid_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast enrollment and capacity to integers, dropping lines where either is invalid."""
    lines = read_export(spark, data_dir).select("line_id", "enrolled", "capacity")
    return cleaning.cast_valid_integers(lines, ["enrolled", "capacity"])


def filter_nonnegative_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines with non-negative enrollment, as the size reports require."""
    return cleaning.filter_nonnegative_enrollment(_load_enrollments(spark, data_dir))


def filter_nonzero_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines with nonzero enrollment, as the hall report requires."""
    return cleaning.filter_nonzero_enrollment(_load_enrollments(spark, data_dir))


def project_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the meeting columns of the room usage report's input, before deduplication."""
    return derive.project_meetings(
        cleaning.clean(read_export(spark, data_dir), ROOM_USAGE_RULES)
    )


def with_hall_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hall and room from each input line of the hall report."""
    lines = cleaning.clean(read_export(spark, data_dir), UTILIZATION_RULES)
    return derive.with_hall_room(lines.select("line_id", "location"))


def with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the season from each line's semester."""
    return derive.with_season(
        read_export(spark, data_dir).select("line_id", "semester")
    )


def with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each line's semester, dropping lines without one."""
    return derive.with_year(read_export(spark, data_dir).select("line_id", "semester"))


def with_size_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a size bucket to each input line of the yearly size report."""
    lines = cleaning.clean(read_export(spark, data_dir), YEAR_SIZE_RULES)
    return derive.with_size_bucket(lines.select("line_id", "enrolled"))


def explode_day_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode meetings with a day list into one row per day."""
    return derive.explode_day_list(_load_distinct_meetings(spark, data_dir))


def explode_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode meetings with a day range into one row per day."""
    return derive.explode_day_range(_load_distinct_meetings(spark, data_dir))


def room_enrollment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's enrollment total, count and peak, before the minimum support filter."""
    return utilization.room_enrollment_stats(read_export(spark, data_dir))


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment statistics for rooms with enough classes for the hall report."""
    return utilization.filter_min_support(room_enrollment_stats(spark, data_dir))


def with_zero_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each room's metrics to four characters, as in the text reports."""
    rooms = utilization.room_utilization(room_enrollment_stats(spark, data_dir))
    return derive.with_zero_padded(rooms, ["total", "n_rows", "peak", "utilization"], 4)


def one_label_per_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one room per semester, day and meeting count."""
    counts = _load_room_day_counts(spark, data_dir)
    return summaries.deduplicate_by_value(
        counts, _SEMESTER_DAY_KEYS, "meetings", "location"
    )


def group_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum meeting counts per semester and day, with their rooms."""
    counts = _load_room_day_counts(spark, data_dir)
    return summaries.group_extremes(counts, _SEMESTER_DAY_KEYS, "meetings", "location")


def group_distinct_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the distinct meeting counts per semester and day."""
    return summaries.group_distinct_mean(
        _load_room_day_counts(spark, data_dir), _SEMESTER_DAY_KEYS, "meetings"
    )


def percent_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's count and percentage of classes per size bucket."""
    histogram = sizes.year_size_histogram(read_export(spark, data_dir))
    return summaries.percent_of_group(histogram, ["year"])


def order_by_group_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the yearly size shares in report order: by year, then by ascending percentage."""
    shares = sizes.size_share_by_year(read_export(spark, data_dir))
    return summaries.order_by_group_metric(shares, ["year"], "pct", "size_bucket")
