"""Streaming jobs that process all available input in `data_dir` and return their output table.

Rerun a job with the same `output` to process only new files. If `output` is omitted, the job
starts from the beginning in a scratch directory. If `every` is set to a trigger interval, the job
polls for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.allocation.requests import build_published_bookings
from chalkline.sources.scratch import scratch_folder
from chalkline.sources.tables import read_tables, stream_table
from chalkline.streaming import edits, exports, requests


def stream_line_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each line of both exports exactly once into a table with a common schema."""
    output = output or scratch_folder(spark, "stream")
    schedule_lines_df = stream_table(spark, data_dir, "schedule_lines")
    dept_lines_df = stream_table(spark, data_dir, "dept_schedule_lines")
    exports.start_line_ingest_stream(
        schedule_lines_df, dept_lines_df, output, every
    ).awaitTermination()
    return exports.read_accepted_lines(spark, output)


def stream_room_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the room usage report from incoming schedule files."""
    output = output or scratch_folder(spark, "stream")
    lines_df = stream_table(spark, data_dir, "schedule_lines")
    exports.start_room_usage_stream(lines_df, output, every).awaitTermination()
    return exports.room_usage_table(spark, output).read()


def stream_size_share_by_dept(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update class size counts and percentages per department from incoming files."""
    output = output or scratch_folder(spark, "stream")
    lines_df = stream_table(spark, data_dir, "dept_schedule_lines")
    exports.start_dept_sizes_stream(lines_df, output, every).awaitTermination()
    return exports.dept_sizes_table(spark, output).read()


def stream_section_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest state of each section in the change feed."""
    output = output or scratch_folder(spark, "stream")
    changes_df = stream_table(spark, data_dir, "section_changes")
    edits.start_section_state_stream(changes_df, output, every).awaitTermination()
    return edits.section_state_table(spark, output).read()


def stream_change_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count total and late-arriving changes per day and operation."""
    output = output or scratch_folder(spark, "stream")
    changes_df = stream_table(spark, data_dir, "section_changes")
    edits.start_change_activity_stream(changes_df, output, every).awaitTermination()
    return edits.change_activity_table(spark, output).read()


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the start, end and peak excess enrollment of each section's over-capacity periods."""
    output = output or scratch_folder(spark, "stream")
    changes_df = stream_table(spark, data_dir, "section_changes")
    edits.start_capacity_alerts_stream(changes_df, output, every).awaitTermination()
    return edits.capacity_alerts_table(spark, output).read()


def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count available rooms and find the best fit for each incoming room request."""
    output = output or scratch_folder(spark, "stream")
    availability_index = build_published_bookings(
        *read_tables(spark, data_dir, "sections", "rooms")
    )
    requests_df = stream_table(spark, data_dir, "room_requests")
    requests.start_room_availability_stream(
        requests_df, availability_index, output, every
    ).awaitTermination()
    return requests.room_availability_table(spark, output).read()
