"""Column expressions for free-text schedule fields."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
    trim,
    when,
)

ColumnOrName = Column | str

# Padding characters: U+0000 through U+0020 (control characters and the space).
PADDING_PATTERN = r"[\x00-\x20]*+"
_NON_PADDING_PATTERN = r"[^\x00-\x20]"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_padding(text: ColumnOrName) -> Column:
    """Strip leading and trailing padding. Spark's built-in trim only removes spaces."""
    return regexp_extract(
        text, f"(?s){_NON_PADDING_PATTERN}(?:.*{_NON_PADDING_PATTERN})?", 0
    )


def first_token(text: ColumnOrName) -> Column:
    """Return the substring before the first space."""
    return substring_index(text, " ", 1)


def second_token(text: ColumnOrName) -> Column:
    """Return the second space-delimited token, or null if the right-trimmed text has no space."""
    token = substring_index(substring_index(text, " ", 2), " ", -1)
    return when(rtrim(text).contains(" "), token)


def has_placeholder(text: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Check whether the text starts with any of the prefixes, ignoring padding and case."""
    if not prefixes:
        return lit(False)
    return as_column(text).rlike(
        f"^{PADDING_PATTERN}(?i:{'|'.join(map(re.escape, prefixes))})"
    )


def parse_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null if invalid."""
    text_col = as_column(text)
    return when(text_col.rlike(r"^[+-]?[0-9]+\z"), text_col.try_cast("int"))


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Zero-pad a number to at least `width` characters, including the sign. Never truncates."""
    return format_string(f"%0{width}d", number)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_course_name(name: ColumnOrName) -> Column:
    """Lowercase ASCII letters, collapse runs of spaces and tabs, and trim the result."""
    return trim(regexp_replace(ascii_lower(name), r"[ \t]+", " "))
