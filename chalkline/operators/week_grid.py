"""Task-level allocation of competing requests to a bounded set of rooms, using bitmasks."""

import operator
from bisect import bisect_left
from collections.abc import Iterable
from copy import copy
from functools import reduce
from itertools import groupby
from typing import Self

import pyarrow as pa

from chalkline.functions.week import (
    CLOSING_MINUTE,
    CANDIDATE_START_MINUTES,
    WEEKDAY_LETTERS,
)
from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS
from chalkline.operators.tasks import iter_row_tuples, register_module_by_value

register_module_by_value(__name__)


class StartTimeIndex:
    """Maps each time point, a (weekday, start minute) pair, to an integer index.

    Two weekly times overlap if and only if one contains a start of the other, so these time
    points are sufficient for both conflict detection and peak load calculation.
    """

    def __init__(self, starts: Iterable[int]):
        self._starts = sorted(set(starts))
        self._covered: dict[tuple[int, int, int], list[int]] = {}

    def __len__(self) -> int:
        return len(self._starts) * len(WEEKDAY_LETTERS)

    def covered_by(self, day_mask: int, start: int, end: int) -> list[int]:
        """Return the time points covered by a weekly time. `start` must be in the index."""
        if (cache_key := (day_mask, start, end)) not in self._covered:
            days = [day for day in range(len(WEEKDAY_LETTERS)) if day_mask >> day & 1]
            start_indices = range(
                bisect_left(self._starts, start), bisect_left(self._starts, end)
            )
            self._covered[cache_key] = [
                idx * len(WEEKDAY_LETTERS) + day
                for idx in start_indices
                for day in days
            ]
        return self._covered[cache_key]


class WeekGrid:
    """Tracks a bitmask of occupied rooms per time point. Rooms are ordered by `seats`."""

    def __init__(self, seats: list[int], time_index: StartTimeIndex):
        self.seats = seats
        self.covered_by = time_index.covered_by
        self._busy = [0] * len(time_index)

    def seating(self, min_seats: int) -> int:
        """Return the bitmask of rooms with a positive capacity of at least `min_seats`."""
        return (1 << len(self.seats)) - (
            1 << bisect_left(self.seats, max(min_seats, 1))
        )

    def free(self, room_mask: int, time_points: list[int]) -> int:
        """Return the subset of `room_mask` that is free at all given time points."""
        return room_mask & ~reduce(
            operator.or_, [self._busy[point] for point in time_points]
        )

    def book(self, room_mask: int, time_points: list[int]) -> None:
        """Mark the rooms in `room_mask` as occupied at all given time points."""
        for point in time_points:
            self._busy[point] |= room_mask

    def fork(self) -> Self:
        """Return a copy of the grid whose bookings can be modified independently."""
        forked = copy(self)
        forked._busy = self._busy.copy()
        return forked


def nearest_starts(start: int, end: int) -> list[int]:
    """Return the original start, then the alternative starts within opening hours, nearest first."""
    alternatives = (
        alt
        for alt in CANDIDATE_START_MINUTES
        if alt != start and alt + end - start <= CLOSING_MINUTE
    )
    return [start, *sorted(alternatives, key=lambda alt: abs(alt - start))]


def split_shard(shard: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a `RoomAvailabilityIndex` shard into its rooms (smallest first) and their bookings."""
    rooms = (
        shard.select(["room_no", "location", "seats"]).drop_null().sort_by("room_no")
    )
    return rooms, shard.select([*WEEKLY_TIME_COLUMNS, "word", "bits"]).drop_null()


def _load_shard(asks: pa.Table, shard: pa.Table) -> tuple[pa.Table, WeekGrid]:
    rooms, bookings = split_shard(shard)
    starts = (
        start
        for table in (asks, bookings)
        for [start] in iter_row_tuples(table, "start_minute")
    )
    grid = WeekGrid(
        rooms["seats"].to_pylist(), StartTimeIndex([*starts, *CANDIDATE_START_MINUTES])
    )
    for day_mask, start, end, word, bits in iter_row_tuples(
        bookings, *bookings.column_names
    ):
        grid.book(bits % 2**64 << 64 * word, grid.covered_by(day_mask, start, end))
    return rooms, grid


def grant_in_turn(asks: pa.Table, shard: pa.Table) -> pa.Table:
    """Assign each request, in `turn` order, the best-fit free room across its allowed starts.

    If that room is free at several starts, the one nearest the requested start is used.
    """
    rooms, grid = _load_shard(asks, shard)
    asks = asks.sort_by("turn")
    room_indices, granted_starts = [], []
    for day_mask, start, end, seats_needed, any_time in iter_row_tuples(
        asks, *WEEKLY_TIME_COLUMNS, "seats_needed", "any_time"
    ):
        candidate_mask = grid.seating(seats_needed)
        room_idx = None
        granted_start = None
        for candidate_start in (
            nearest_starts(start, end) if any_time and candidate_mask else [start]
        ):
            if free_mask := grid.free(
                candidate_mask,
                grid.covered_by(
                    day_mask, candidate_start, candidate_start + end - start
                ),
            ):
                room_idx = (free_mask & -free_mask).bit_length() - 1
                granted_start = candidate_start
                candidate_mask &= (1 << room_idx) - 1
        if room_idx is not None:
            grid.book(
                1 << room_idx,
                grid.covered_by(day_mask, granted_start, granted_start + end - start),
            )
        room_indices.append(room_idx)
        granted_starts.append(granted_start)
    locations = rooms["location"].take(pa.array(room_indices, pa.int32()))
    asks = asks.append_column("granted_location", locations)
    return asks.append_column("granted_start", pa.array(granted_starts, pa.int32()))


def grant_per_case(asks: pa.Table, shard: pa.Table) -> pa.Table:
    """Allocate rooms for each `case` independently, largest request first.

    Adds a `refused` column with the part of each row's `count` that could not be allocated.
    """
    _, base_grid = _load_shard(asks, shard)
    time_order = [(name, "ascending") for name in WEEKLY_TIME_COLUMNS]
    asks = asks.sort_by(
        [("case", "ascending"), ("seats_needed", "descending"), *time_order]
    )
    rows = iter_row_tuples(asks, "case", "count", "seats_needed", *WEEKLY_TIME_COLUMNS)
    refused_counts = []
    for _, case_rows in groupby(rows, operator.itemgetter(0)):
        grid = base_grid.fork()
        for _, count, seats_needed, *weekly_time in case_rows:
            free_mask = remaining_mask = grid.free(
                grid.seating(seats_needed), grid.covered_by(*weekly_time)
            )
            while count and remaining_mask:
                count = count - 1
                remaining_mask = remaining_mask & (remaining_mask - 1)
            grid.book(free_mask ^ remaining_mask, grid.covered_by(*weekly_time))
            refused_counts.append(count)
    return asks.append_column("refused", pa.array(refused_counts, pa.int64()))
