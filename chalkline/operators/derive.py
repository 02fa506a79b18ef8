"""Transformations that derive columns or rows from schedule fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chalkline.functions.dates import season, year
from chalkline.functions.places import extract_hall, extract_room
from chalkline.functions.sizes import LARGEST_BUCKET, size_bucket
from chalkline.functions.text import zero_pad
from chalkline.functions.week import day_letters, is_day_range

# Natural key of a meeting: rows that match on these columns describe the same meeting.
MEETING_KEYS = ["semester", "location", "days", "time_slot", "course_name"]


def project_meetings(df: DataFrame) -> DataFrame:
    """Select the columns that identify a meeting."""
    return df.select(MEETING_KEYS)


def with_hall_room(df: DataFrame) -> DataFrame:
    """Add `hall` and `room` columns parsed from the location."""
    return df.withColumns(
        {"hall": extract_hall("location"), "room": extract_room("location")}
    )


def with_season(df: DataFrame) -> DataFrame:
    """Add a `season` column parsed from the semester."""
    return df.withColumn("season", season("semester"))


def with_year(df: DataFrame) -> DataFrame:
    """Add a `year` string column parsed from the semester, and drop rows where it is null."""
    return df.withColumn("year", year("semester")).where("year IS NOT NULL")


def with_size_bucket(df: DataFrame, zero_bucket: str = LARGEST_BUCKET) -> DataFrame:
    """Add a `size_bucket` column based on enrollment.

    Zero enrollment defaults to the open-ended bucket, because the size reports count it there.
    """
    return df.withColumn("size_bucket", size_bucket("enrolled", zero_bucket))


def with_zero_padded(df: DataFrame, columns: Sequence[str], width: int) -> DataFrame:
    """Convert integer columns to strings, zero-padded to at least `width` characters."""
    return df.withColumns({name: zero_pad(name, width) for name in columns})


def explode_days(df: DataFrame) -> DataFrame:
    """Explode day lists and ranges into one row per `day` letter in a single pass."""
    expanded_df = df.withColumn("day", day_letters("days"))
    return expanded_df.withColumn("day", expr("explode(split(nullif(day, ''), ''))"))


def explode_day_list(df: DataFrame) -> DataFrame:
    """Explode lists like `MWF` into one row per character, without validating or deduplicating."""
    return explode_days(df.where(~is_day_range("days")))


def explode_day_range(df: DataFrame) -> DataFrame:
    """Explode ranges like `M-F` into days, dropping reversed, truncated or unknown ranges."""
    return explode_days(df.where(is_day_range("days")))
