"""Run reports on schedule exports and write the results as sorted text files."""

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.cleaning import CleaningRules
from chalkline.operators.ordered import OrderedGroups
from chalkline.plans.reports import rules, sizes, usage, utilization
from chalkline.plans.reports.shared import SharedExports
from chalkline.sources import folders
from chalkline.sources.exports import read_lines, with_fields
from chalkline.sources.report_text import (
    TextLayout,
    read_report_text,
    write_report_text,
)
from chalkline.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSpec:
    """A report's query plan, cleaning rules and output layout."""

    plan: Callable[..., DataFrame]
    rules: CleaningRules
    text: TextLayout
    logs_malformed: bool = False


# The five reports, each with its output format and sort order.
REPORTS = {
    "room_usage_by_semester_day": ReportSpec(
        usage.room_usage_by_semester_day,
        rules.ROOM_USAGE_RULES,
        TextLayout(
            "{semester}~{day}\t"
            "{min_meetings:4}~{min_room}~{max_meetings:4}~{max_room}~{avg_meetings:4}",
            order=("semester", "day"),
        ),
    ),
    "slot_usage_by_season": ReportSpec(
        usage.slot_usage_by_season,
        rules.SLOT_USAGE_RULES,
        TextLayout(
            "{season}\t{min_meetings:4}~{min_slot}~{max_meetings:4}~{max_slot}~{avg_meetings:4}",
            order=("season",),
        ),
    ),
    "utilization_by_hall": ReportSpec(
        utilization.utilization_by_hall,
        rules.UTILIZATION_RULES,
        TextLayout(
            "{hall}\t{min_util:4}_{min_room}_{max_util:4}_{max_room}_{avg_util:4}",
            order=("hall",),
        ),
        logs_malformed=True,
    ),
    "size_share_by_dept": ReportSpec(
        sizes.size_share_by_dept,
        rules.DEPT_SIZE_RULES,
        TextLayout(
            "{dept}~{pct:3}\t{size_bucket}", order=("dept", "pct", "size_bucket")
        ),
    ),
    "size_share_by_year": ReportSpec(
        sizes.size_share_by_year,
        rules.YEAR_SIZE_RULES,
        TextLayout(
            "{year}~{size_bucket}\t{pct:3}", order=("year", "pct", "size_bucket")
        ),
    ),
}


def malformed_log_path(output_path: str) -> str:
    """Return the path of the Parquet log of malformed input lines, next to the report output."""
    return f"{output_path.rstrip('/')}.malformed"


def run_report(
    spark: SparkSession, name: str, input_path: str, output_path: str, **options
) -> DataFrame:
    """Write one report to a folder that must not exist yet, and return its typed rows.

    `options` are passed to the report's plan. Malformed input lines never fail the run.
    """
    spec = REPORTS[name]
    options = {"rules": spec.rules, **options}
    folders.require_absent(spark, output_path)
    if spec.logs_malformed:
        folders.require_absent(spark, malformed_log_path(output_path))
    lines = with_fields(read_lines(spark, input_path), options["rules"].layout)
    if spec.logs_malformed:
        report_df, malformed_df = utilization.utilization_with_log(lines, **options)
        malformed_df.write.mode("errorifexists").parquet(
            malformed_log_path(output_path)
        )
    else:
        report_df = spec.plan(lines, **options)
    report_df = materialize(report_df)
    write_report_text(report_df, output_path, spec.text)
    return report_df


def run_all_reports(
    spark: SparkSession,
    schedule_path: str,
    dept_schedule_path: str,
    output: str,
    resume: bool = False,
) -> DataFrame:
    """Write each report to `<output>/<name>` and return the written lines.

    Each input is read once. A new run fails if `output` exists. With `resume`, completed reports
    are skipped and the others are rerun. One failure does not stop the remaining reports; all
    failures are raised in an `ExceptionGroup` at the end.
    """
    if not resume:
        folders.require_absent(spark, output)
    # Run concurrently so that one report's small final stages do not leave the cluster idle.
    with scratch_scope(spark), ThreadPoolExecutor(len(REPORTS)) as pool:
        exports = SharedExports(spark, schedule_path, dept_schedule_path)
        futures = {}
        for name in REPORTS:
            write_report = inheritable_thread_target(spark)(_write_report_if_incomplete)
            futures[name] = pool.submit(write_report, spark, name, exports, output)
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"failed reports: {', '.join(failures)}", list(failures.values())
        )
    return read_reports(spark, *(f"{output}/{name}" for name in REPORTS))


def _write_report_if_incomplete(
    spark: SparkSession, name: str, exports: SharedExports, output: str
) -> None:
    """Write a report unless it is complete, first renaming any partial output to preserve it."""
    report_path = f"{output}/{name}"
    if folders.is_write_complete(spark, report_path):
        logger.info("keeping finished report %s", name)
        return
    for path in (report_path, malformed_log_path(report_path)):
        if folders.exists(spark, path):
            folders.rename(spark, path, f"{path}.unfinished-{uuid.uuid4().hex[:8]}")
    if REPORTS[name].logs_malformed:
        exports.malformed_rows().write.mode("errorifexists").parquet(
            malformed_log_path(report_path)
        )
    write_report_text(exports.report(name), report_path, REPORTS[name].text)


def read_reports(spark: SparkSession, *paths: str) -> DataFrame:
    """Read report folders into `report`, `line_no` (1-based) and `line` columns."""
    lines = OrderedGroups.of(read_report_text(spark, *paths), ["report"], ["place"])
    return lines.with_row_number("line_no").rows.select("report", "line_no", "line")
