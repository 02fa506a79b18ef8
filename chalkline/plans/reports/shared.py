"""Intermediate tables shared by a run's reports, so each export is read and parsed only once."""

from collections.abc import Callable
from concurrent.futures import Future
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from chalkline.functions.text import parse_int
from chalkline.operators.derive import MEETING_KEYS
from chalkline.plans.reports import sizes, usage, utilization
from chalkline.sources.exports import (
    SCHEDULE,
    read_lines,
    scan_dept_schedule,
    with_fields,
)
from chalkline.sources.scratch import materialize, scratch_folder


class SharedExports:
    """Thread-safe builder of the five reports from shared intermediate tables.

    Four reports share a projection of the nine-field export, and two of those also share its
    deduplicated meetings.
    """

    def __init__(
        self, spark: SparkSession, schedule_path: str, dept_schedule_path: str
    ):
        self._classes = _lazy_materialize(
            spark, lambda: _project_report_columns(read_lines(spark, schedule_path))
        )
        get_meetings = _lazy_materialize(
            spark,
            lambda: usage.with_strict_flag(usage.distinct_meetings(self._classes())),
        )
        self._plans = {
            "room_usage_by_semester_day": lambda: usage.summarize_room_days(
                usage.room_day_counts(get_meetings())
            ),
            "slot_usage_by_season": lambda: usage.summarize_season_slots(
                usage.season_slot_totals(get_meetings().where("is_strict"))
            ),
            "utilization_by_hall": lambda: utilization.utilization_by_hall(
                self._classes()
            ),
            "size_share_by_year": lambda: sizes.size_share_by_year(self._classes()),
            "size_share_by_dept": lambda: sizes.size_share_by_dept(
                scan_dept_schedule(spark, dept_schedule_path)
            ),
        }

    def report(self, name: str) -> DataFrame:
        """Return the typed rows of the named report."""
        return self._plans[name]()

    def malformed_rows(self) -> DataFrame:
        """Return the malformed lines logged by the hall report."""
        return self._classes().where("reason IS NOT NULL").select("value", "reason")


def _project_report_columns(lines: DataFrame) -> DataFrame:
    """Select the columns the reports use, keeping the raw text only for malformed lines."""
    parsed = with_fields(lines, SCHEDULE).withColumn(
        "reason", utilization.malformed_reason()
    )
    int_columns = (parse_int(name).alias(name) for name in ("enrolled", "capacity"))
    malformed_line = when(isnotnull("reason"), col("line")).alias("value")
    return parsed.select(
        "n_fields", *MEETING_KEYS, *int_columns, malformed_line, "reason"
    )


def _lazy_materialize(
    spark: SparkSession, plan: Callable[[], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a getter that materializes `plan` on first use while concurrent callers block."""
    path = scratch_folder(spark, "table")
    lock = Lock()
    future = Future()

    def get_table() -> DataFrame:
        with lock:
            if not future.done():
                try:
                    future.set_result(materialize(plan(), path))
                except Exception as exc:
                    future.set_exception(exc)
        return future.result()

    return get_table
