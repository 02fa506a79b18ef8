"""Pure-Python reference implementation of the schedule logic, for brute-force result checks."""

import re
from collections import defaultdict
from functools import cache

from chalkline.operators.derive import MEETING_KEYS

_DAY_LETTERS = "MTWRFSU"
_TRIM_CHARS = "".join(map(chr, range(33)))


def fields(text, separator=","):
    parts = text.split(separator)
    while parts and not parts[-1]:
        parts.pop()
    return parts


def integer(text):
    is_int32 = re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def split_location(location):
    """Return [hall, room], or None if the location has no room."""
    parts = [part.strip(_TRIM_CHARS) for part in fields(location, " ")[:2]]
    return parts if len(parts) == 2 and parts[1].upper() not in ("", "ARR") else None


def has_placeholder(text, *prefixes):
    return text.strip(_TRIM_CHARS).upper().startswith(prefixes)


def expand_day_range(days):
    if "-" not in days:
        return days
    if len(days) < 3 or not {days[0], days[2]} <= set(_DAY_LETTERS):
        return ""
    return _DAY_LETTERS[_DAY_LETTERS.index(days[0]) : _DAY_LETTERS.index(days[2]) + 1]


def parse_weekdays(days):
    is_valid = re.fullmatch(
        f"[{_DAY_LETTERS}]+|[{_DAY_LETTERS}]-[{_DAY_LETTERS}]", days or ""
    )
    return set(expand_day_range(days)) if is_valid else set()


def parse_time_slot(time_slot):
    time_pattern = "([01][0-9]|2[0-3]):([0-5][0-9])"
    if not (match := re.fullmatch(f"{time_pattern}-{time_pattern}", time_slot or "")):
        return range(0)
    start_hour, start_minute, end_hour, end_minute = map(int, match.groups())
    return range(start_hour * 60 + start_minute, end_hour * 60 + end_minute)


@cache
def week_minutes(days, time_slot):
    """Return every (weekday, minute) pair that a class occupies."""
    return frozenset(
        (day, minute)
        for day in parse_weekdays(days)
        for minute in parse_time_slot(time_slot)
    )


def is_scheduled(section):
    return (
        all(section[name] is not None for name in MEETING_KEYS)
        and split_location(section["location"])
        and not has_placeholder(section["location"], "UNK", "ARR", "R25")
        and not any(
            has_placeholder(section[name], "UNK", "ARR")
            for name in ("days", "time_slot")
        )
    )


def get_meeting_headcounts(sections):
    """Return headcounts keyed by `MEETING_KEYS` for meetings that occupy at least one minute."""
    headcounts = defaultdict(int)
    for section in filter(is_scheduled, sections):
        if week_minutes(section["days"], section["time_slot"]):
            headcounts[tuple(section[name] for name in MEETING_KEYS)] += max(
                section["enrolled"] or 0, 0
            )
    return dict(headcounts)


def get_booked_minutes(sections):
    """Return the booked minutes of the week, keyed by (semester, location)."""
    booked_minutes = defaultdict(frozenset)
    for semester, location, days, time_slot, _ in get_meeting_headcounts(sections):
        booked_minutes[semester, location] |= week_minutes(days, time_slot)
    return booked_minutes


def is_valid_request(request):
    return (
        None not in (request["semester"], request["campus"], request["seats_needed"])
        and request["seats_needed"] > 0
        and bool(week_minutes(request["days"], request["time_slot"]))
    )


def find_suitable_rooms(request, rooms, booked_minutes):
    """Return the available locations that satisfy a valid request, smallest capacity first."""
    requested_minutes = week_minutes(request["days"], request["time_slot"])
    candidates = [
        (room["seats"], room["location"])
        for room in rooms
        if room["campus"] == request["campus"]
        and (room["seats"] or 0) >= request["seats_needed"]
        and requested_minutes.isdisjoint(
            booked_minutes[request["semester"], room["location"]]
        )
    ]
    return [location for _, location in sorted(candidates)]
