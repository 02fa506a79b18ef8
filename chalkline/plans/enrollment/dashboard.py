"""Dashboard extracts that stay small regardless of the size of the schedule."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from chalkline.operators.calendar import with_calendar
from chalkline.operators.cleaning import clean
from chalkline.operators.derive import with_size_bucket, with_year
from chalkline.operators.meetings import filter_scheduled
from chalkline.operators.summaries import top_n_per_group
from chalkline.plans.reports.rules import YEAR_SIZE_RULES
from chalkline.sources.scratch import materialize
from chalkline.sources.stored import UnkeyedTable

_DIMENSIONS = ["calendar_year", "season", "dept"]


def cube_table(spark: SparkSession, path: str) -> UnkeyedTable:
    """Return the cube table. Readers see the previous extract until a new one is fully written."""
    schema = (
        "rollup_level int, calendar_year int, season string, dept string, n_sections bigint, "
        "n_locations bigint, total_enrolled bigint, mean_enrolled double"
    )
    return UnkeyedTable(spark, path, schema)


def dashboard_cube(sections: DataFrame, semesters: DataFrame) -> DataFrame:
    """Aggregate sections, rooms and enrollment into a cube over year, season and department.

    `rollup_level` is a bitmask of the rolled-up dimensions (year = 4, season = 2, department = 1),
    which distinguishes a subtotal from a null department.
    """
    location_totals = (
        with_calendar(filter_scheduled(sections), semesters)
        .groupBy(*_DIMENSIONS, "location")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(enrolled >= 0) AS n_sized"),
            expr("sum(greatest(enrolled, 0)) AS enrolled"),
        )
    )
    cube = location_totals.cube(*_DIMENSIONS).agg(
        expr("int(grouping_id()) AS rollup_level"),
        expr("sum(n) AS n_sections"),
        expr("count(DISTINCT location) AS n_locations"),
        expr("sum(enrolled) AS total_enrolled"),
        expr("try_divide(sum(enrolled), sum(n_sized)) AS mean_enrolled"),
    )
    return cube.select("rollup_level", *cube.drop("rollup_level").columns)


def dashboard_sample(
    schedule: DataFrame, rows_per_year: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample classes uniformly within each year, weighted to represent the year's population.

    The lines with the lowest `line_id` hashes are selected, so the sample is independent of
    row order and deterministic across reruns.
    """
    classes = materialize(
        with_year(clean(schedule, YEAR_SIZE_RULES)).select(
            "line_id", "year", "enrolled"
        )
    )
    year_counts = materialize(classes.groupBy("year").agg(count("*").alias("n_kept")))
    hashed = classes.join(year_counts, "year").withColumn(
        "lot", xxhash64(lit(seed), "line_id")
    )
    # Prefilter to low hashes before ranking. The probability of keeping too few is below 1e-30.
    candidates = hashed.where(
        col("lot") / 2.0**64 + 0.5 <= (2 * rows_per_year + 100) / col("n_kept")
    )
    sampled = top_n_per_group(candidates, ["year"], ["lot", "line_id"], rows_per_year)
    weight = col("n_kept") / count("*").over(Window.partitionBy("year"))
    return with_size_bucket(sampled).select(
        *classes.columns, "size_bucket", weight.alias("weight")
    )
