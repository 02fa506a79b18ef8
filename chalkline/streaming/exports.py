"""Streaming queries over incoming export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from chalkline.functions.text import parse_int
from chalkline.operators.cleaning import CleaningRules, clean
from chalkline.operators.derive import project_meetings, with_size_bucket
from chalkline.operators.histograms import count_by_size_bucket
from chalkline.operators.summaries import percent_of_group
from chalkline.plans.reports.rules import DEPT_SIZE_RULES, ROOM_USAGE_RULES
from chalkline.plans.reports.usage import room_day_counts, summarize_room_days
from chalkline.sources.exports import with_fields
from chalkline.sources.scratch import materialize
from chalkline.sources.stored import KeyedTable
from chalkline.streaming.running import (
    configure_writer,
    deduplicate_stream,
    start_foreach_batch,
)

_TEXT_COLUMNS = [
    "semester",
    "dept",
    "location",
    "days",
    "time_slot",
    "course_num",
    "course_name",
]
_NUMERIC_COLUMNS = ["enrolled", "capacity"]


def _to_common_schema(lines_df: DataFrame, rules: CleaningRules) -> DataFrame:
    is_valid = col("n_fields").between(*rules.field_counts)
    field_exprs = {
        name: col(name) for name in _TEXT_COLUMNS if name in rules.layout.fields
    }
    field_exprs |= {name: parse_int(name) for name in _NUMERIC_COLUMNS}
    return with_fields(lines_df, rules.layout).select(
        when(is_valid, "accepted").otherwise("quarantined").alias("status"),
        lit(rules.layout.table).alias("layout"),
        "line_id",
        *(when(is_valid, expr).alias(name) for name, expr in field_exprs.items()),
        *(when(~is_valid, col(name)).alias(name) for name in ("source_file", "line")),
    )


def start_line_ingest_stream(
    schedule_lines_df: DataFrame,
    dept_lines_df: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append both exports to one table, quarantining lines with an invalid field count.

    Accepted and quarantined lines are partitions of one file sink, so each micro-batch commits
    to both atomically.
    """
    lines_df = _to_common_schema(dept_lines_df, DEPT_SIZE_RULES).unionByName(
        _to_common_schema(schedule_lines_df, ROOM_USAGE_RULES), allowMissingColumns=True
    )
    writer = configure_writer(lines_df, output, every)
    return writer.start(f"{output}/lines", "parquet", partitionBy="status")


def _read_ingested_lines(spark: SparkSession, output: str, status: str) -> DataFrame:
    string_fields = (
        f"{name} string"
        for name in ("status", "layout", *_TEXT_COLUMNS, "source_file", "line")
    )
    schema = ", ".join(
        [
            "line_id bigint",
            *string_fields,
            *(f"{name} int" for name in _NUMERIC_COLUMNS),
        ]
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{output}/lines")
        .where(col("status") == status)
    )


def read_accepted_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the accepted lines written so far by `start_line_ingest_stream`."""
    return _read_ingested_lines(spark, output, "accepted").select(
        "layout", "line_id", *_TEXT_COLUMNS, *_NUMERIC_COLUMNS
    )


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined lines written so far by `start_line_ingest_stream`."""
    quarantined_df = _read_ingested_lines(spark, output, "quarantined")
    return quarantined_df.select("layout", "line_id", "source_file", "line")


def room_usage_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the room usage report table written by `start_room_usage_stream`."""
    schema = (
        "semester string, day string, min_meetings bigint, min_room string, "
        "max_meetings bigint, max_room string, avg_meetings bigint"
    )
    return KeyedTable(spark, f"{output}/report", schema, key=("semester", "day"))


def start_room_usage_stream(
    lines_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Add deduplicated meetings to room counts and recompute the report for affected semesters."""
    report_table = room_usage_table(lines_df.sparkSession, output)
    counts_table = KeyedTable(
        lines_df.sparkSession,
        f"{output}/room_days",
        "semester string, day string, location string, meetings bigint",
        key=("semester", "day", "location"),
        bucket_by=["semester"],
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_df = materialize(room_day_counts(batch_df))
        counts_table.accumulate(counts_df, label, {"meetings": F.sum})
        report_table.upsert(
            summarize_room_days(counts_table.read(near=counts_df)), label
        )

    cleaned_df = clean(with_fields(lines_df, ROOM_USAGE_RULES.layout), ROOM_USAGE_RULES)
    return start_foreach_batch(
        deduplicate_stream(project_meetings(cleaned_df)), output, every, process_batch
    )


def dept_sizes_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the class size distribution table written by `start_dept_sizes_stream`."""
    schema = "dept string, size_bucket string, n bigint, pct bigint"
    return KeyedTable(spark, f"{output}/sizes", schema, key=("dept", "size_bucket"))


def start_dept_sizes_stream(
    dept_lines_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert class counts and percentages by size bucket for the departments in each micro-batch.

    Each department's buckets share one state row, so computing percentages needs no table lookup.
    """
    table = dept_sizes_table(dept_lines_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(percent_of_group(batch_df, ["dept"]), label)

    cleaned_df = clean(
        with_fields(dept_lines_df, DEPT_SIZE_RULES.layout), DEPT_SIZE_RULES
    )
    histogram_df = count_by_size_bucket(with_size_bucket(cleaned_df), ["dept"]).where(
        "n > 0"
    )
    return start_foreach_batch(histogram_df, output, every, process_batch)
