"""Helpers for the academic calendar, the only input that does not grow with the university."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import lit

# Sanity limit that allows several centuries of semesters. A larger table indicates bad input.
MAX_SEMESTERS = 5_000


def with_calendar(df: DataFrame, semesters: DataFrame) -> DataFrame:
    """Add `season` and `calendar_year`, dropping rows whose semester is not in the calendar."""
    return df.join(semesters.select("semester", "season", "calendar_year"), "semester")


def _collect_semesters(semesters: DataFrame) -> list[Row]:
    rows = semesters.orderBy("starts_on", "semester").take(MAX_SEMESTERS + 1)
    if len(rows) > MAX_SEMESTERS:
        raise ValueError(f"the calendar lists more than {MAX_SEMESTERS} semesters")
    return rows


def all_semesters(semesters: DataFrame) -> Column:
    """Return an array literal of all semesters, oldest first. Explode it to cover the calendar."""
    return lit([row.semester for row in _collect_semesters(semesters)]).cast(
        "array<string>"
    )


def all_years(semesters: DataFrame) -> Column:
    """Return an array literal of the distinct calendar years, oldest first."""
    return lit(
        sorted({row.calendar_year for row in _collect_semesters(semesters)})
    ).cast("array<int>")


def all_seasons(semesters: DataFrame) -> list[str]:
    """Return the distinct seasons in alphabetical order."""
    return sorted({row.season for row in _collect_semesters(semesters)})
