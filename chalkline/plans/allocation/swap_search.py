"""Task-level step of the swap chain search: find each chain's next moves within one shard."""

import numpy as np
import pyarrow as pa

from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS
from chalkline.operators.tasks import to_numpy_arrays, register_module_by_value

register_module_by_value(__name__)

# Columns that describe a class during the search.
CLASS_COLUMNS = ["class_id", "headcount", *WEEKLY_TIME_COLUMNS]
TIME_FIELDS_DDL = ", ".join(f"{name}: int" for name in WEEKLY_TIME_COLUMNS)
NEXT_MOVE_SCHEMA = (
    "room_no long, seats int, lot long, "
    f"displaced struct<class_id: long, headcount: long, {TIME_FIELDS_DDL}>"
)


def next_moves(chains: pa.Table, shard: pa.Table) -> pa.Table:
    """Find candidate rooms for the class at the head of each chain, after applying its `moves`.

    Returns the best-fit free room if there is one, otherwise rooms blocked by a single movable
    class. Only the smallest blocking class per weekly time is returned, since it fits wherever the
    others do. Ties are broken by `lot`, which varies by chain to reduce conflicts between chains.
    """
    rooms = shard.select(["room_no", "seats"]).drop_null().sort_by("room_no")
    classes = shard.select([*CLASS_COLUMNS, "room_no", "may_move"]).drop_null()
    room_nos, seats = to_numpy_arrays(rooms, "room_no", "seats")
    class_ids, headcounts, *times, class_rooms, may_move = to_numpy_arrays(
        classes, *classes.column_names
    )
    class_rooms = np.searchsorted(room_nos, class_rooms)
    time_keys = times[0] << 22 | times[1] << 11 | times[2]

    candidates = []
    for chain_idx, chain in enumerate(
        chains.select(["origin", "moves", *CLASS_COLUMNS]).to_pylist()
    ):
        is_eligible = seats >= max(chain["headcount"], 1)
        is_blocking = _overlaps(chain, *times)
        for move in [*chain["moves"], chain]:
            is_blocking &= class_ids != move["class_id"]
        for move in chain["moves"]:
            if _overlaps(chain, *(move[name] for name in WEEKLY_TIME_COLUMNS)):
                is_eligible &= room_nos != move["room_no"]
        n_blockers = np.bincount(class_rooms[is_blocking], minlength=len(rooms))
        if len(free_rooms := np.flatnonzero(is_eligible & (n_blockers == 0))):
            best_fit_rooms = free_rooms[seats[free_rooms] == seats[free_rooms[0]]]
            selected_room = best_fit_rooms[
                _tie_break_keys(chain["origin"], room_nos[best_fit_rooms]).argmin()
            ]
            candidates.append((chain_idx, selected_room, -1))
            continue
        sole_blockers = np.flatnonzero(
            is_blocking & may_move & (is_eligible & (n_blockers == 1))[class_rooms]
        )
        sole_blockers = sole_blockers[
            np.lexsort(
                (
                    _tie_break_keys(
                        chain["origin"], room_nos[class_rooms[sole_blockers]]
                    ),
                    headcounts[sole_blockers],
                )
            )
        ]
        smallest_blockers = sole_blockers[
            np.unique(time_keys[sole_blockers], return_index=True)[1]
        ]
        candidates += [
            (chain_idx, class_rooms[blocker_idx], blocker_idx)
            for blocker_idx in smallest_blockers
        ]

    chain_indices, room_indices, blocker_indices = (
        np.array(candidates, np.int64).reshape(-1, 3).T
    )
    chains, displaced = chains.take(chain_indices), classes.take(
        pa.array(blocker_indices, mask=blocker_indices < 0)
    )
    tie_breakers = _tie_break_keys(chains["origin"].to_numpy(), room_nos[room_indices])
    displaced = pa.StructArray.from_arrays(
        [displaced[name].combine_chunks() for name in CLASS_COLUMNS], CLASS_COLUMNS
    )
    return pa.table(
        [
            *chains.columns,
            room_nos[room_indices],
            seats[room_indices],
            tie_breakers,
            displaced,
        ],
        names=[*chains.column_names, "room_no", "seats", "lot", "displaced"],
    )


def _overlaps(weekly_time: dict, day_masks, starts, ends):
    day_mask, start, end = (weekly_time[name] for name in WEEKLY_TIME_COLUMNS)
    return (day_masks & day_mask > 0) & (starts < end) & (ends > start)


def _tie_break_keys(origin, room_nos: np.ndarray) -> np.ndarray:
    """Return per-origin room sort keys. `origin` is a hash; an odd multiplier keeps keys unique."""
    return (room_nos + 1) * (origin | 1)
