"""Job entry points that read a data directory and write reports and their intermediate tables.

`output` must not already exist. If it is omitted, the job writes to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.summaries import percent_of_group
from chalkline.plans.reports import publish, sizes, usage, utilization
from chalkline.plans.reports.rules import SLOT_USAGE_RULES
from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE, read_export
from chalkline.sources.scratch import materialize, scratch_folder
from chalkline.sources.tables import table_path


def _run_report_job(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    input_path = table_path(data_dir, publish.REPORTS[name].rules.layout.table)
    return publish.run_report(
        spark, name, input_path, output or _scratch_report_path(spark, name)
    )


def _scratch_report_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_folder(spark, 'report')}/{name}"


def room_usage_by_semester_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of the least and most used rooms per semester and day."""
    return _run_report_job(spark, "room_usage_by_semester_day", data_dir, output)


def slot_usage_by_season(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of the least and most used time slots per season."""
    return _run_report_job(spark, "slot_usage_by_season", data_dir, output)


def utilization_by_hall(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of each hall's least and most utilized rooms, and log malformed lines."""
    return _run_report_job(spark, "utilization_by_hall", data_dir, output)


def size_share_by_dept(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of the class size distribution per department."""
    return _run_report_job(spark, "size_share_by_dept", data_dir, output)


def size_share_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of the class size distribution per year."""
    return _run_report_job(spark, "size_share_by_year", data_dir, output)


def run_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all five text reports in one run and return their numbered lines."""
    input_paths = (
        table_path(data_dir, layout.table) for layout in (SCHEDULE, DEPT_SCHEDULE)
    )
    return publish.run_all_reports(
        spark, *input_paths, output or scratch_folder(spark, "reports")
    )


def write_report_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the room usage report and return its numbered lines."""
    output = output or _scratch_report_path(spark, "room_usage_by_semester_day")
    room_usage_by_semester_day(spark, data_dir, output)
    return publish.read_reports(spark, output).drop("report")


def distinct_meetings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate repeated and cross-listed lines to one row per class meeting."""
    meetings = usage.distinct_meetings(read_export(spark, data_dir))
    return materialize(usage.with_strict_flag(meetings), output)


def room_day_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count meetings per room, semester and day for the room usage report."""
    meetings = usage.distinct_meetings(read_export(spark, data_dir))
    return materialize(usage.room_day_counts(meetings), output)


def semester_slot_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count weekly meetings per semester and time slot."""
    meetings = usage.distinct_meetings(read_export(spark, data_dir), SLOT_USAGE_RULES)
    return materialize(usage.semester_slot_counts(meetings), output)


def season_slot_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count weekly meetings per season and time slot for the slot usage report."""
    meetings = usage.distinct_meetings(read_export(spark, data_dir), SLOT_USAGE_RULES)
    return materialize(usage.season_slot_totals(meetings), output)


def room_utilization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-room utilization for the hall report, excluding rooms with too few classes."""
    stats = utilization.room_enrollment_stats(read_export(spark, data_dir))
    return materialize(
        utilization.room_utilization(utilization.filter_min_support(stats)), output
    )


def malformed_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that are truncated or contain an invalid number, with a reason for each."""
    return materialize(utilization.malformed_rows(read_export(spark, data_dir)), output)


def dept_size_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count classes per department and size bucket, adding percentages and keeping tied buckets."""
    histogram = sizes.dept_size_histogram(read_export(spark, data_dir, DEPT_SCHEDULE))
    return materialize(percent_of_group(histogram, ["dept"]), output)


def year_size_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count classes per year and size bucket for the yearly size report."""
    return materialize(sizes.year_size_histogram(read_export(spark, data_dir)), output)
