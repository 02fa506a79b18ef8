"""Data quality filters that select the valid schedule rows for a report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from chalkline.functions.dates import year
from chalkline.functions.places import has_room
from chalkline.functions.text import has_placeholder, parse_int
from chalkline.sources.exports import ExportLayout


@dataclass(frozen=True)
class Placeholders:
    """Prefixes that identify placeholder values in the location, days and time slot columns."""

    location: tuple[str, ...]
    timing: tuple[str, ...]

    def found(self) -> Column:
        """Return whether the row has a placeholder. Never null: null fields do not match."""
        any_placeholder = (
            has_placeholder("location", self.location)
            | has_placeholder("days", self.timing)
            | has_placeholder("time_slot", self.timing)
        )
        return any_placeholder.eqNullSafe(True)


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for a report. A room, days and a time slot are always required."""

    layout: ExportLayout
    placeholders: Placeholders
    texts: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    allow_zero: bool = True
    allow_negative: bool = True
    needs_year: bool = False

    @property
    def required(self) -> list[str]:
        """The names of the required fields."""
        return ["location", "days", "time_slot", *self.texts, *self.integers]

    @property
    def field_counts(self) -> tuple[int, int]:
        """The minimum field count covering all required fields, and the layout's maximum."""
        fields = self.layout.fields
        return 1 + max(map(fields.index, self.required)), len(fields)


def filter_field_count(df: DataFrame, min_fields: int, max_fields: int) -> DataFrame:
    """Drop lines that are truncated or have extra fields caused by a stray comma."""
    return df.where(col("n_fields").between(min_fields, max_fields))


def filter_sentinels(df: DataFrame, placeholders: Placeholders) -> DataFrame:
    """Drop rows with a placeholder for their location, days or time slot."""
    return df.where(~placeholders.found())


def filter_assigned_room(df: DataFrame) -> DataFrame:
    """Drop rows whose location does not include a room."""
    return df.where(has_room("location"))


def cast_valid_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to integers and drop rows where any of `columns` is null or invalid."""
    dtypes = dict(df.dtypes)
    parsed_columns = {
        name: parse_int(name) for name in columns if dtypes[name] == "string"
    }
    return df.withColumns(parsed_columns).dropna(subset=list(columns))


def filter_nonnegative_enrollment(df: DataFrame) -> DataFrame:
    """Drop rows with negative enrollment, keeping those with zero enrollment."""
    return df.where("enrolled >= 0")


def filter_nonzero_enrollment(df: DataFrame) -> DataFrame:
    """Drop rows with zero enrollment, keeping those with negative enrollment."""
    return df.where("enrolled <> 0")


def clean(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows that pass all rules, with their integer fields parsed.

    `df` contains split lines or any table with the same column names, such as `sections`. If it
    has no `n_fields` column, nulls are treated as missing fields.
    """
    if "n_fields" in df.columns:
        df = filter_field_count(df, *rules.field_counts)
    else:
        df = df.dropna(subset=rules.required)
    df = filter_assigned_room(filter_sentinels(df, rules.placeholders))
    if rules.integers:
        df = cast_valid_integers(df, rules.integers)
    if not rules.allow_zero:
        df = filter_nonzero_enrollment(df)
    if not rules.allow_negative:
        df = filter_nonnegative_enrollment(df)
    if rules.needs_year:
        df = df.where(year("semester").isNotNull())
    return df


def cleaning_outcome(rules: CleaningRules) -> Column:
    """Return the first `clean` rule that a split line fails, or `kept` if it passes them all."""
    outcome = (
        when(~col("n_fields").between(*rules.field_counts), "field_count")
        .when(rules.placeholders.found(), "placeholder")
        .when(~has_room("location"), "no_room")
    )
    for name in rules.integers:
        outcome = outcome.when(parse_int(name).isNull(), "bad_number")
    if not rules.allow_zero:
        outcome = outcome.when(parse_int("enrolled") == 0, "enrollment")
    if not rules.allow_negative:
        outcome = outcome.when(parse_int("enrolled") < 0, "enrollment")
    if rules.needs_year:
        outcome = outcome.when(year("semester").isNull(), "no_year")
    return outcome.otherwise("kept")
