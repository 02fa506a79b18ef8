"""Data quality checks on the raw export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
)

from chalkline.functions.text import has_placeholder, parse_int
from chalkline.operators.cleaning import cast_valid_integers, clean, filter_field_count
from chalkline.operators.derive import MEETING_KEYS
from chalkline.operators.histograms import value_counts
from chalkline.operators.meetings import SECTION_PLACEHOLDERS
from chalkline.operators.summaries import label_of_max, label_of_min
from chalkline.plans.reports.rules import ROOM_USAGE_RULES, SLOT_USAGE_RULES
from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE, ExportLayout
from chalkline.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
FINGERPRINT_ATTEMPTS = 4

_CLASS_KEYS = ["semester", "location", "days", "time_slot", "course_num"]


def field_profile(lines: DataFrame, layout: ExportLayout = SCHEDULE) -> DataFrame:
    """Profile each field: null, empty, placeholder, integer and distinct counts, max length, mode.

    Values are pre-aggregated, so each check runs once per distinct value instead of once per line.
    """
    values = lines.select(posexplode(array(*layout.fields)).alias("position", "value"))
    # Add a zero count per field so that every field has a row even when the input is empty.
    zero_counts = lines.sparkSession.range(
        len(layout.fields), numPartitions=1
    ).selectExpr("int(id) AS position", "string(NULL) AS value", "0L AS n")
    value = col("value")

    def line_count_if(condition):
        return when(condition, col("n")).otherwise(0)

    is_placeholder = has_placeholder(value, SECTION_PLACEHOLDERS.location)
    profile = (
        value_counts(values, ["position"], "value")
        .union(zero_counts)
        .groupBy("position")
        .agg(
            F.sum(line_count_if(value.isNull())).alias("n_missing"),
            F.sum(line_count_if(value == "")).alias("n_empty"),
            F.sum(line_count_if(is_placeholder)).alias("n_placeholder"),
            F.sum(line_count_if(parse_int(value).isNotNull())).alias("n_integer"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            label_of_max(value, line_count_if(value.isNotNull())).alias("top_value"),
            F.max(line_count_if(value.isNotNull())).alias("top_count"),
        )
    )
    field = get(lit(list(layout.fields)), "position").alias("field")
    return profile.select(field, "*").drop("position")


def approx_distinct_meetings(schedule: DataFrame) -> DataFrame:
    """Count lines and estimate distinct meetings, rooms and courses, per semester and overall.

    The grand total row has a null semester. Only the HLL sketches are shuffled, never the lines.
    """
    sketch_columns = {
        "n_meetings": MEETING_KEYS,
        "n_locations": ["location"],
        "n_courses": ["course_num"],
    }
    semester_sketches = materialize(
        clean(schedule, ROOM_USAGE_RULES)
        .groupBy("semester")
        .agg(
            count("*").alias("n_lines"),
            *(
                hll_sketch_agg(xxhash64(*columns), SKETCH_PRECISION).alias(name)
                for name, columns in sketch_columns.items()
            ),
        )
    )
    grand_total = semester_sketches.agg(
        expr("coalesce(sum(n_lines), 0) AS n_lines"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    return semester_sketches.unionByName(
        grand_total, allowMissingColumns=True
    ).withColumns({name: hll_sketch_estimate(name) for name in sketch_columns})


def frequent_room_slots(schedule: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Return exact counts of (location, time slot) pairs in at least 1/`support_divisor` of lines."""
    pair_counts = (
        clean(schedule, SLOT_USAGE_RULES)
        .groupBy("location", "time_slot")
        .agg(count("*").alias("n_lines"))
    )
    total_lines = pair_counts.agg(F.sum("n_lines")).scalar()
    return pair_counts.where(col("n_lines") * support_divisor >= total_lines)


def export_reconciliation(schedule: DataFrame, dept_schedule: DataFrame) -> DataFrame:
    """Return classes that appear in only one export or whose enrollment differs between the two."""

    def select_enrollments(
        lines: DataFrame, layout: ExportLayout, output_col: str
    ) -> DataFrame:
        well_formed = filter_field_count(lines, 0, len(layout.fields))
        parsed = cast_valid_integers(well_formed, ["enrolled"])
        return parsed.select(*_CLASS_KEYS, col("enrolled").alias(output_col))

    enrollments = select_enrollments(
        schedule, SCHEDULE, "schedule_enrolled"
    ).unionByName(
        select_enrollments(dept_schedule, DEPT_SCHEDULE, "dept_enrolled"),
        allowMissingColumns=True,
    )
    status = (
        when(isnull("dept_enrolled"), "schedule_only")
        .when(isnull("schedule_enrolled"), "dept_only")
        .otherwise("enrolled_differs")
    )
    return (
        enrollments.groupBy(_CLASS_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("schedule_enrolled", "dept_enrolled")
            )
        )
        .where("schedule_enrolled IS DISTINCT FROM dept_enrolled")
        .withColumn("status", status)
    )


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    """Return files that exactly duplicate an earlier file, ignoring line order.

    Files are matched by a fingerprint (the sum of their line hashes), which avoids shuffling the
    lines. Matches are then verified line by line to rule out hash collisions.
    """
    for seed in range(FINGERPRINT_ATTEMPTS):
        matches = materialize(_match_files_by_fingerprint(lines, seed))
        if _find_line_count_mismatches(lines, matches).isEmpty():
            duplicates = matches.where("source_file <> original_file")
            return duplicates.select("source_file", "original_file", "n_lines")
    raise RuntimeError(
        f"different files shared a fingerprint {FINGERPRINT_ATTEMPTS} times"
    )


def _match_files_by_fingerprint(lines: DataFrame, seed: int) -> DataFrame:
    """Return files that share a fingerprint, with their group's earliest file and file count."""
    fingerprints = materialize(
        lines.groupBy("source_file").agg(
            expr("count(*) AS n_lines"),
            expr(f"sum(CAST(xxhash64({seed}, line) AS decimal(20))) AS fingerprint"),
            expr("min(delivered_at) AS arrived_at"),
        )
    )
    file_groups = fingerprints.groupBy("n_lines", "fingerprint").agg(
        label_of_min("source_file", "arrived_at").alias("original_file"),
        count("*").alias("n_files"),
    )
    matches = fingerprints.join(
        materialize(file_groups.where("n_files > 1")), ["n_lines", "fingerprint"]
    )
    return matches.withColumn("file_id", monotonically_increasing_id())


def _find_line_count_mismatches(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Return lines whose occurrence count differs between files with the same fingerprint."""
    group_keys = ["original_file", "n_files"]
    # Grouping by the join key would keep all the lines of a file in a single task.
    per_file_counts = value_counts(
        lines.join(matches, "source_file"), [*group_keys, "file_id"], "line"
    )
    return (
        per_file_counts.groupBy(*group_keys, "line", "n")
        .count()
        .where("count <> n_files")
    )
