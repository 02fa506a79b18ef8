"""Cleaning rules for each report's input.

The rules look alike but differ in detail, and the published figures depend on the differences:
`Unknown` is filtered out by the prefix UNK but not by UNKW, and only the size reports keep R25
locations.
"""

from chalkline.operators.cleaning import CleaningRules, Placeholders
from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE

ROOM_USAGE_RULES = CleaningRules(
    SCHEDULE,
    Placeholders(location=("UNKW", "ARR", "R25"), timing=("UNKW", "ARR")),
    texts=("semester", "course_name"),
)
SLOT_USAGE_RULES = CleaningRules(
    SCHEDULE,
    Placeholders(location=("UNK", "ARR", "R25"), timing=("UNK", "ARR")),
    texts=("semester", "course_name"),
)
UTILIZATION_RULES = CleaningRules(
    SCHEDULE,
    Placeholders(location=("UNK", "ARR", "R25"), timing=("UNKW", "ARR")),
    integers=("enrolled", "capacity"),
    allow_zero=False,
)
DEPT_SIZE_RULES = CleaningRules(
    DEPT_SCHEDULE,
    Placeholders(location=("UNK", "ARR"), timing=("UNK", "ARR")),
    texts=("dept",),
    integers=("enrolled",),
    allow_negative=False,
)
YEAR_SIZE_RULES = CleaningRules(
    SCHEDULE,
    Placeholders(location=("UNK", "ARR"), timing=("UNK", "ARR")),
    integers=("enrolled",),
    allow_negative=False,
    needs_year=True,
)
