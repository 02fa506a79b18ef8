"""Class size distributions by department and by year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from chalkline.functions.sizes import LARGEST_BUCKET
from chalkline.operators.cleaning import CleaningRules, clean
from chalkline.operators.derive import with_size_bucket, with_year
from chalkline.operators.summaries import deduplicate_by_value, percent_of_group
from chalkline.plans.reports.rules import DEPT_SIZE_RULES, YEAR_SIZE_RULES


def _size_histogram(classes: DataFrame, group_key: str, zero_bucket: str) -> DataFrame:
    by_bucket = with_size_bucket(classes, zero_bucket).groupBy(group_key, "size_bucket")
    return by_bucket.agg(count("*").alias("n"))


def dept_size_histogram(
    dept_schedule: DataFrame,
    *,
    rules: CleaningRules = DEPT_SIZE_RULES,
    zero_bucket: str = LARGEST_BUCKET,
) -> DataFrame:
    """Count classes per department and size bucket as `n`. Empty buckets are omitted."""
    return _size_histogram(clean(dept_schedule, rules), "dept", zero_bucket)


def year_size_histogram(
    schedule: DataFrame,
    *,
    rules: CleaningRules = YEAR_SIZE_RULES,
    zero_bucket: str = LARGEST_BUCKET,
) -> DataFrame:
    """Count classes per year and size bucket as `n`. Empty buckets are omitted."""
    return _size_histogram(with_year(clean(schedule, rules)), "year", zero_bucket)


def size_share_by_dept(
    dept_schedule: DataFrame,
    *,
    rules: CleaningRules = DEPT_SIZE_RULES,
    zero_bucket: str = LARGEST_BUCKET,
    keep_ties: bool = False,
) -> DataFrame:
    """Compute each department's percentage of classes per size bucket.

    When buckets tie on percentage, only the smallest is kept, unless `keep_ties` is set.
    `zero_bucket="000-019"` puts zero-enrollment classes in the smallest bucket.
    """
    histogram = dept_size_histogram(dept_schedule, rules=rules, zero_bucket=zero_bucket)
    shares = percent_of_group(histogram, ["dept"]).select("dept", "pct", "size_bucket")
    return (
        shares
        if keep_ties
        else deduplicate_by_value(shares, ["dept"], "pct", "size_bucket")
    )


def size_share_by_year(
    schedule: DataFrame,
    *,
    rules: CleaningRules = YEAR_SIZE_RULES,
    zero_bucket: str = LARGEST_BUCKET,
) -> DataFrame:
    """Compute each year's percentage of classes per size bucket, keeping ties.

    `zero_bucket="000-019"` puts zero-enrollment classes in the smallest bucket.
    """
    histogram = year_size_histogram(schedule, rules=rules, zero_bucket=zero_bucket)
    return percent_of_group(histogram, ["year"]).select("year", "size_bucket", "pct")
