"""Column expressions for day codes (`MWF`, `M-F`) and time slots (`09:30-10:50`).

Day codes are parsed in two ways. Lenient parsing yields *day letters* for the usage reports,
which count characters without validating them. Strict parsing yields *weekdays*, used wherever
classes are placed on a weekly calendar. Weekdays are encoded as a bitmask with Monday in the
lowest bit, so each class stays in one row until a step needs to explode it by day.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    instr,
    length,
    lit,
    substring,
    when,
)

from chalkline.functions.text import ColumnOrName, as_column

# Single-letter day codes, Monday to Sunday.
WEEKDAY_LETTERS = "MTWRFSU"
MINUTES_PER_DAY = 24 * 60

# Opening hours: 08:00 to 22:00 (exclusive), Monday to Friday.
OPENING_MINUTE = 8 * 60
CLOSING_MINUTE = 22 * 60
OPEN_DAYS = 5
OPEN_MINUTES_PER_WEEK = OPEN_DAYS * (CLOSING_MINUTE - OPENING_MINUTE)
# Rescheduled slots start on the hour or half hour, within opening hours.
CANDIDATE_START_MINUTES = range(OPENING_MINUTE, CLOSING_MINUTE, 30)

_DAY_RANGE_PATTERN = "|".join(
    f"{start_day}-[{WEEKDAY_LETTERS[index:]}]"
    for index, start_day in enumerate(WEEKDAY_LETTERS)
)
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def is_day_range(days: ColumnOrName) -> Column:
    """Check whether the day code is a range, indicated by a hyphen in any position."""
    return as_column(days).contains("-")


def _day_range_bounds(days: ColumnOrName) -> tuple[Column, Column]:
    """Return the 1-based weekday positions of the first and third characters (0 if not found)."""
    letters = lit(WEEKDAY_LETTERS)
    return instr(letters, substring(days, 1, 1)), instr(letters, substring(days, 3, 1))


def day_letters(days: ColumnOrName) -> Column:
    """Expand a day range into letters (empty if malformed). Day lists are returned unchanged."""
    first, last = _day_range_bounds(days)
    is_valid_range = (length(days) >= 3) & first.between(1, last)
    return (
        when(~is_day_range(days), as_column(days))
        .when(is_valid_range, lit(WEEKDAY_LETTERS).substr(first, last - first + 1))
        .otherwise("")
    )


def has_weekdays(days: ColumnOrName) -> Column:
    """Check whether the day code is a list of weekday letters or an ascending day range."""
    return as_column(days).rlike(rf"^(?:[{WEEKDAY_LETTERS}]+|{_DAY_RANGE_PATTERN})\z")


def weekday_mask(days: ColumnOrName) -> Column:
    """Encode the weekdays as a bitmask. Only valid for codes that pass `has_weekdays`."""
    day_code = as_column(days)
    first, last = _day_range_bounds(day_code)
    range_mask = (F.pow(2, last) - F.pow(2, first - 1)).cast("int")
    day_bits = (
        when(day_code.contains(day), 1 << bit).otherwise(0)
        for bit, day in enumerate(WEEKDAY_LETTERS)
    )
    return when(is_day_range(day_code), range_mask).otherwise(
        reduce(operator.add, day_bits)
    )


def weekday_letter(day_index: ColumnOrName) -> Column:
    """Return the letter for a weekday index, where Monday is 0."""
    return substring(lit(WEEKDAY_LETTERS), as_column(day_index) + 1, 1)


def is_timed(time_slot: ColumnOrName) -> Column:
    """Check whether the slot matches `HH:MM-HH:MM` exactly and starts before it ends."""
    slot = as_column(time_slot)
    return slot.rlike(rf"^{_TIME_PATTERN}-{_TIME_PATTERN}\z") & (
        slot.substr(1, 5) < slot.substr(7, 5)
    )


def _parse_minute_of_day(time_slot: ColumnOrName, position: int) -> Column:
    hours = substring(time_slot, position, 2).try_cast("int")
    minutes = substring(time_slot, position + 3, 2).try_cast("int")
    # Keep the result non-nullable, or every join on it would re-parse the slot for a null check.
    return coalesce(hours * 60 + minutes, lit(0))


def slot_start(time_slot: ColumnOrName) -> Column:
    """Return the inclusive start of a valid time slot, in minutes since midnight."""
    return _parse_minute_of_day(time_slot, 1)


def slot_end(time_slot: ColumnOrName) -> Column:
    """Return the exclusive end of a valid time slot, in minutes since midnight."""
    return _parse_minute_of_day(time_slot, 7)


def format_time_slot(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format start and end minutes of the day as `HH:MM-HH:MM`, or null if `start` is null."""
    start, end = as_column(start), as_column(end)
    parts = (floor(start / 60), start % 60, floor(end / 60), end % 60)
    return when(start.isNotNull(), format_string("%02d:%02d-%02d:%02d", *parts))
