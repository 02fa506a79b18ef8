"""Year-over-year trends in enrollment, courses and class sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, explode, expr

from chalkline.functions.sizes import size_bucket
from chalkline.operators.calendar import all_years, with_calendar
from chalkline.operators.histograms import (
    count_by_size_bucket,
    percentiles,
    value_counts,
)
from chalkline.operators.meetings import filter_scheduled

_DEPT_YEAR_KEYS = ["dept", "calendar_year"]


def _valid_sections_with_calendar(
    sections: DataFrame, semesters: DataFrame
) -> DataFrame:
    return with_calendar(
        sections.where("dept IS NOT NULL AND enrolled >= 0"), semesters
    )


def _previous_year_value(value_col: str, keys: Sequence[str]) -> Column:
    """Return the previous calendar year's value, or null if that year has no row."""
    year_window = Window.partitionBy(*keys).orderBy("calendar_year")
    return F.max(value_col).over(year_window.rangeBetween(-1, -1))


def dept_enrollment_growth(sections: DataFrame, semesters: DataFrame) -> DataFrame:
    """Aggregate sections, courses and enrollment per department and season, with yearly growth."""
    return (
        _valid_sections_with_calendar(sections, semesters)
        .groupBy("dept", "season", "calendar_year")
        .agg(
            count("*").alias("n_sections"),
            count_distinct("course_num").alias("n_courses"),
            F.sum("enrolled").alias("total_enrolled"),
        )
        .withColumn(
            "prior_enrolled", _previous_year_value("total_enrolled", ["dept", "season"])
        )
        .withColumn(
            "growth",
            expr("try_divide(total_enrolled - prior_enrolled, prior_enrolled)"),
        )
    )


def class_size_quantiles(
    sections: DataFrame,
    semesters: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90),
) -> DataFrame:
    """Compute exact class size percentiles per department and year, without interpolation."""
    counts = value_counts(
        _valid_sections_with_calendar(filter_scheduled(sections), semesters),
        _DEPT_YEAR_KEYS,
        "enrolled",
    )
    quantiles = percentiles(counts, _DEPT_YEAR_KEYS, "enrolled", percents)
    return quantiles.withColumnRenamed("n", "n_sections")


def size_share_shift(sections: DataFrame, semesters: DataFrame) -> DataFrame:
    """Compute all seven size buckets' shares per department and year, and their yearly change."""
    valid_sections = _valid_sections_with_calendar(
        filter_scheduled(sections), semesters
    )
    return (
        count_by_size_bucket(
            valid_sections.withColumn("size_bucket", size_bucket("enrolled")),
            _DEPT_YEAR_KEYS,
        )
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy(_DEPT_YEAR_KEYS))
        )
        .withColumn(
            "share_change",
            col("share") - _previous_year_value("share", ["dept", "size_bucket"]),
        )
    )


def course_enrollment_trend(
    sections: DataFrame, semesters: DataFrame, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares line to each course's class sizes and extrapolate one year ahead.

    The regression sums are exact integers, so a constant-size course has a slope of exactly 0.
    """
    observations = with_calendar(
        sections.where("course_num IS NOT NULL AND enrolled > 0"), semesters
    )
    yearly_totals = observations.groupBy(
        "course_num", col("calendar_year").alias("x")
    ).agg(count("*").alias("n"), F.sum("enrolled").alias("y"))
    regression_sums = yearly_totals.groupBy("course_num").agg(
        expr("count(*) AS n_years"),
        expr("max(x) AS last_year"),
        expr("sum(n) AS n"),
        expr("sum(y) AS y"),
        expr("sum(CAST(n AS decimal(20)) * x) AS x"),
        expr("sum(CAST(n AS decimal(20)) * x * x) AS xx"),
        expr("sum(CAST(y AS decimal(20)) * x) AS xy"),
    )
    return regression_sums.where(col("n_years") >= max(min_years, 2)).selectExpr(
        "course_num",
        "n AS n_sections",
        "last_year",
        "double(n * xy - x * y) / double(n * xx - x * x) AS slope",
        "(y + slope * double(n * (last_year + 1) - x)) / n AS next_size",
    )


def course_turnover(sections: DataFrame, semesters: DataFrame) -> DataFrame:
    """Count new, continued, returning and dropped courses per department for every calendar year."""
    courses = (
        with_calendar(sections.dropna(subset=["dept", "course_num"]), semesters)
        .groupBy("dept", "course_num")
        .agg(collect_set("calendar_year").alias("years"))
    )
    course_years = courses.withColumn(
        "calendar_year", explode(all_years(semesters))
    ).selectExpr(
        *_DEPT_YEAR_KEYS,
        "array_min(years) = calendar_year AS is_first",
        "array_contains(years, calendar_year) AS this_year",
        "array_contains(years, calendar_year - 1) AS last_year",
    )
    return course_years.groupBy(_DEPT_YEAR_KEYS).agg(
        expr("count_if(is_first) AS n_new"),
        expr("count_if(this_year AND last_year) AS n_continued"),
        expr("count_if(this_year AND NOT last_year AND NOT is_first) AS n_returned"),
        expr("count_if(last_year AND NOT this_year) AS n_dropped"),
    )
