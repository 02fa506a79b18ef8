"""Column expressions for semesters (`<season> <year>`) and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

from chalkline.functions.text import ColumnOrName, first_token, second_token

SECONDS_PER_DAY = 86_400


def season(semester: ColumnOrName) -> Column:
    """Extract the season, or an empty string if the semester starts with a space."""
    return first_token(semester)


def year(semester: ColumnOrName) -> Column:
    """Extract the year as an unvalidated string, or null if it is missing."""
    return second_token(semester)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
