"""Job entry points that run the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.audit import coverage, deliveries, records
from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE, read_export
from chalkline.sources.tables import read_table, read_tables


def _read_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_export(spark, data_dir, layout) for layout in (SCHEDULE, DEPT_SCHEDULE)
    ]


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each cleaning rule drops from each report."""
    return coverage.cleaning_funnel(*_read_exports(spark, data_dir))


def report_coverage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of the nine-field export by the combination of reports that include them."""
    return coverage.report_coverage_overlap(read_export(spark, data_dir))


def day_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day code as parsed correctly, misread or lost by the reports."""
    return coverage.day_code_audit(read_export(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and most frequent value of each export field."""
    return deliveries.field_profile(read_export(spark, data_dir))


def approx_distinct_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct meetings, rooms and courses per semester in a single pass."""
    return deliveries.approx_distinct_meetings(read_export(spark, data_dir))


def frequent_room_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (room, time slot) pairs that account for at least 0.1% of all lines."""
    return deliveries.frequent_room_slots(read_export(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two exports and return the classes that do not match."""
    return deliveries.export_reconciliation(*_read_exports(spark, data_dir))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that duplicate an earlier file under a new name."""
    return deliveries.repeated_deliveries(read_table(spark, data_dir, SCHEDULE.table))


def cross_listed_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meetings listed under multiple course numbers, with their combined headcount."""
    return records.cross_listed_meetings(read_table(spark, data_dir, "sections"))


def near_duplicate_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate meetings caused by typos in the course name."""
    return records.near_duplicate_meetings(read_table(spark, data_dir, "sections"))


def unlisted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations missing from the room inventory and suggest corrections."""
    return records.unlisted_locations(
        *read_tables(spark, data_dir, "sections", "rooms")
    )


def capacity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms whose seat count in the inventory looks stale."""
    return records.capacity_mismatches(
        *read_tables(spark, data_dir, "sections", "rooms")
    )


def enrollment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollment outliers within each course, which are likely data entry errors."""
    return records.enrollment_outliers(read_table(spark, data_dir, "sections"))
