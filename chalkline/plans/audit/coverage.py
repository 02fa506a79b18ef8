"""Audits of how each report's cleaning rules filter the export lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from chalkline.functions.week import day_letters, has_weekdays, weekday_mask
from chalkline.operators.cleaning import CleaningRules, cleaning_outcome
from chalkline.plans.reports import rules
from chalkline.plans.reports.publish import REPORTS
from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE, ExportLayout

_COVERAGE_FLAGS: Mapping[str, CleaningRules] = {
    "in_rooms": rules.ROOM_USAGE_RULES,
    "in_slots": rules.SLOT_USAGE_RULES,
    "in_halls": rules.UTILIZATION_RULES,
    "in_years": rules.YEAR_SIZE_RULES,
}


def _label_cleaning_outcomes(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    outcomes = [
        struct(
            lit(name).alias("report"), cleaning_outcome(report.rules).alias("outcome")
        )
        for name, report in REPORTS.items()
        if report.rules.layout == layout
    ]
    return lines.select(inline(array(outcomes)))


def cleaning_funnel(schedule: DataFrame, dept_schedule: DataFrame) -> DataFrame:
    """Count lines per report and outcome: `kept`, or the first rule that drops the line."""
    outcomes = _label_cleaning_outcomes(schedule, SCHEDULE).union(
        _label_cleaning_outcomes(dept_schedule, DEPT_SCHEDULE)
    )
    return outcomes.groupBy("report", "outcome").agg(count("*").alias("n_lines"))


def report_coverage_overlap(schedule: DataFrame) -> DataFrame:
    """Count lines per combination of reports that keep them, with the first as an example."""
    flags = [
        (cleaning_outcome(report_rules) == "kept").alias(flag)
        for flag, report_rules in _COVERAGE_FLAGS.items()
    ]
    return schedule.groupBy(flags).agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def day_code_audit(schedule: DataFrame) -> DataFrame:
    """Validate the day letters that the reports extract from each distinct day code.

    The `verdict` is `lost` if no letters are extracted, `misread` if they do not exactly match
    the code's weekdays (`TBA`, `MM`), and `ok` otherwise.
    """
    day_codes = (
        schedule.where(col("n_fields").between(*rules.ROOM_USAGE_RULES.field_counts))
        .groupBy("days")
        .agg(count("*").alias("n_lines"))
        .withColumn("day_letters", day_letters("days"))
    )
    n_letters = length("day_letters")
    is_valid = has_weekdays("days") & (bit_count(weekday_mask("days")) == n_letters)
    verdict = when(n_letters == 0, "lost").when(is_valid, "ok").otherwise("misread")
    return day_codes.withColumn("verdict", verdict)
