"""Job entry points that run enrollment analyses and dashboard extracts on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.enrollment import dashboard, footprint, trends
from chalkline.sources.exports import read_export
from chalkline.sources.scratch import materialize, scratch_folder
from chalkline.sources.tables import read_table, read_tables


def dept_enrollment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year enrollment growth per department and season."""
    return trends.dept_enrollment_growth(
        *read_tables(spark, data_dir, "sections", "semesters")
    )


def class_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and 90th percentile of class size per department and year."""
    return trends.class_size_quantiles(
        *read_tables(spark, data_dir, "sections", "semesters")
    )


def size_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each department's class size distribution."""
    return trends.size_share_shift(
        *read_tables(spark, data_dir, "sections", "semesters")
    )


def course_enrollment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's enrollment trend and project next year's class size."""
    return trends.course_enrollment_trend(
        *read_tables(spark, data_dir, "sections", "semesters")
    )


def course_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continued, returning and dropped courses per department and year."""
    return trends.course_turnover(
        *read_tables(spark, data_dir, "sections", "semesters")
    )


def dept_hall_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each hall's sections by department and each department's sections by hall."""
    return footprint.dept_hall_share(read_table(spark, data_dir, "sections"))


def prime_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each department's meetings in the five busiest time slots."""
    return footprint.prime_time_share(read_table(spark, data_dir, "sections"))


def dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish class counts and sizes with all subtotals, replacing the previous extract."""
    table = dashboard.cube_table(spark, output or scratch_folder(spark, "cube"))
    table.replace(
        dashboard.dashboard_cube(*read_tables(spark, data_dir, "sections", "semesters"))
    )
    return table.read()


def dashboard_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a weighted sample of 1,000 classes per year to a new directory."""
    return materialize(dashboard.dashboard_sample(read_export(spark, data_dir)), output)
