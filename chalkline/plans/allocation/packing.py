"""Estimate the minimum rooms a campus needs if meetings keep their times but can change rooms."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.sizes import size_bucket
from chalkline.operators.availability import CAMPUS_SEMESTER_KEYS
from chalkline.operators.derive import MEETING_KEYS
from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS, timed_meetings_in_rooms
from chalkline.operators.ordered import OrderedGroups
from chalkline.operators.tasks import iter_row_tuples, register_module_by_value
from chalkline.operators.week_grid import StartTimeIndex
from chalkline.sources.scratch import materialize

register_module_by_value(__name__)

# Large room ranges are split into chunks of this size so that multiple tasks can explode them.
ROOMS_PER_PIECE = 10_000

_GROUP_KEYS = [*CAMPUS_SEMESTER_KEYS, "size_bucket", *WEEKLY_TIME_COLUMNS]
_RANGE_COLUMNS = ["first_place", "last_place", "shift"]


def pack_rooms(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assign each timed meeting the lowest `room_no` in its size bucket that is free on all its days.

    Meetings with the same campus, semester, size bucket and weekly time are interchangeable, and
    each needs a separate room. Packing therefore runs on group counts and allocates ranges of
    rooms. Each meeting is then joined to a room in those ranges by its row number in the group.
    """
    classes = materialize(
        timed_meetings_in_rooms(sections, rooms).select(
            *MEETING_KEYS,
            "campus",
            size_bucket("headcount").alias("size_bucket"),
            *WEEKLY_TIME_COLUMNS,
        )
    )
    time_counts = classes.groupBy(_GROUP_KEYS).count()
    schema = time_counts.selectExpr(
        "*", *(f"0L AS {name}" for name in _RANGE_COLUMNS)
    ).schema
    chunk_end_expr = f"least(piece + {ROOMS_PER_PIECE - 1}, last_place)"
    room_numbers = (
        time_counts.groupBy(*CAMPUS_SEMESTER_KEYS, "size_bucket")
        .applyInArrow(_assign_first_fit, schema)
        .selectExpr(
            "*",
            f"explode(sequence(first_place, last_place, {ROOMS_PER_PIECE})) AS piece",
        )
        .repartition(*_GROUP_KEYS, "piece")
        .selectExpr(
            *_GROUP_KEYS,
            "shift",
            f"explode(sequence(piece, {chunk_end_expr})) AS place",
        )
    )
    ranked = (
        OrderedGroups.of(classes, _GROUP_KEYS, MEETING_KEYS)
        .with_row_number("place")
        .rows
    )
    # Force a sort-merge join: Spark estimates size from the unexploded ranges and would broadcast.
    return ranked.join(room_numbers.hint("merge"), [*_GROUP_KEYS, "place"]).selectExpr(
        *MEETING_KEYS, "campus", "size_bucket", "int(place + shift) AS room_no"
    )


def _assign_first_fit(times: pa.Table) -> pa.Table:
    """Assign each weekly time, earliest start first, the `count` lowest-numbered free rooms.

    Consecutive rooms with identical bookings are run-length encoded. Each time splits at most one
    run, so the cost scales with the number of weekly times rather than the number of meetings.
    """
    times = times.sort_by(
        [
            ("start_minute", "ascending"),
            ("end_minute", "descending"),
            ("day_mask", "descending"),
        ]
    )
    time_index = StartTimeIndex(
        start for [start] in iter_row_tuples(times, "start_minute")
    )
    runs, ranges = [(0, math.inf, 0)], []
    for row_idx, (count, *weekly_time) in enumerate(
        iter_row_tuples(times, "count", *WEEKLY_TIME_COLUMNS)
    ):
        required_mask = sum(1 << point for point in time_index.covered_by(*weekly_time))
        n_assigned = 0
        for run_idx, (room_offset, n_rooms, booked_mask) in enumerate(runs):
            if not booked_mask & required_mask:
                range_size = min(n_rooms, count - n_assigned)
                ranges.append(
                    (
                        row_idx,
                        n_assigned + 1,
                        n_assigned + range_size,
                        room_offset - n_assigned,
                    )
                )
                runs[run_idx] = room_offset, range_size, booked_mask | required_mask
                if range_size < n_rooms:
                    runs.insert(
                        run_idx + 1,
                        (room_offset + range_size, n_rooms - range_size, booked_mask),
                    )
                if (n_assigned := n_assigned + range_size) == count:
                    break
    row_indices, *range_arrays = (
        pa.array(column, pa.int64()) for column in zip(*ranges)
    )
    return pa.table(
        [*times.take(row_indices).columns, *range_arrays],
        names=times.column_names + _RANGE_COLUMNS,
    )
