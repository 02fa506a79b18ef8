"""Column expressions for locations (`<hall> <room>`)."""

from pyspark.sql import Column

from chalkline.functions.text import (
    PADDING_PATTERN,
    ColumnOrName,
    first_token,
    second_token,
    trim_padding,
)

# Placeholder room for classes whose location is still to be arranged.
UNASSIGNED_ROOM = "ARR"


def extract_hall(location: ColumnOrName) -> Column:
    """Extract the hall, or an empty string if the location starts with a space."""
    return trim_padding(first_token(location))


def extract_room(location: ColumnOrName) -> Column:
    """Extract the room, ignoring any trailing tokens."""
    return trim_padding(second_token(location))


def has_room(location: ColumnOrName) -> Column:
    """Check whether the location has an assigned room. Never returns null."""
    is_unassigned = second_token(location).rlike(
        rf"^{PADDING_PATTERN}(?i:{UNASSIGNED_ROOM})?{PADDING_PATTERN}\z"
    )
    return is_unassigned.eqNullSafe(False)
