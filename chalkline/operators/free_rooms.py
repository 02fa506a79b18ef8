"""Vectorized free-room search within a task, for requests that do not compete for rooms."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from chalkline.functions.week import WEEKDAY_LETTERS
from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS
from chalkline.operators.tasks import to_numpy_arrays, register_module_by_value
from chalkline.operators.week_grid import split_shard

register_module_by_value(__name__)

# Bounds the size of the (requested times x room bitset words) arrays.
_REQUEST_BATCH_SIZE = 16_384


def make_free_room_finder(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a UDF that returns each request's `limit` best-fit free rooms and total match count."""

    def process_batch(
        requests: pa.Table, rooms: pa.Table, bookings: pa.Table
    ) -> pa.Table:
        masks, starts, ends, seats_needed = to_numpy_arrays(
            requests, *WEEKLY_TIME_COLUMNS, "seats_needed"
        )
        _, first_idx, time_idx = np.unique(
            masks << 22 | starts << 11 | ends, True, True
        )
        free_bits = ~_build_busy_bitsets(
            masks[first_idx],
            starts[first_idx],
            ends[first_idx],
            bookings,
            len(rooms) // 64 + 1,
        )
        # Rank all set bits so that the free rooms that fit a request form a contiguous rank range.
        word_ranks = (
            np.cumsum(np.bitwise_count(free_bits), dtype=np.int64)
            - np.bitwise_count(free_bits).ravel()
        )

        def get_rank(room_idx: np.ndarray) -> np.ndarray:
            word_idx = room_idx >> 6
            low_mask = (np.uint64(1) << (room_idx & 63).astype(np.uint64)) - 1
            return word_ranks[
                time_idx * free_bits.shape[1] + word_idx
            ] + np.bitwise_count(free_bits[time_idx, word_idx] & low_mask)

        best_fit_rank = get_rank(
            np.searchsorted(rooms["seats"].to_numpy(), np.maximum(seats_needed, 1))
        )
        n_free = get_rank(np.full(len(requests), len(rooms))) - best_fit_rank
        request_idx, rank_offset = np.nonzero(np.arange(limit) < n_free[:, None])
        rank = best_fit_rank[request_idx] + rank_offset
        word_idx = np.searchsorted(word_ranks, rank, side="right") - 1
        room_idx = word_idx % free_bits.shape[1] * 64 + _nth_set_bit(
            free_bits.ravel()[word_idx], rank - word_ranks[word_idx]
        )
        return pa.table(
            [
                *requests.take(request_idx).columns,
                *rooms.take(room_idx).columns,
                n_free[request_idx],
            ],
            names=[*requests.column_names, *rooms.column_names, "n_free"],
        )

    def find_free_rooms(requests: pa.Table, shard: pa.Table) -> pa.Table:
        batches = (
            requests.slice(offset, _REQUEST_BATCH_SIZE)
            for offset in range(0, len(requests) + 1, _REQUEST_BATCH_SIZE)
        )
        rooms, bookings = split_shard(shard)
        return pa.concat_tables(
            process_batch(batch, rooms, bookings) for batch in batches
        )

    return find_free_rooms


def _build_busy_bitsets(
    masks: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bookings: pa.Table,
    n_words: int,
) -> np.ndarray:
    """Return a bitset of rooms with an overlapping booking per weekly time, in 64-bit words."""
    booked_masks, booked_starts, booked_ends, word_idx, room_bits = to_numpy_arrays(
        bookings, *bookings.column_names
    )
    days = np.arange(len(WEEKDAY_LETTERS))
    bits_by_day = np.where(booked_masks[:, None] >> days & 1, room_bits[:, None], 0)
    unique_masks, mask_idx = np.unique(masks, return_inverse=True)
    day_selectors = -(unique_masks[:, None, None] >> days & 1)
    busy_bits = np.zeros((len(masks), n_words), np.int64)
    # Two intervals overlap if and only if one contains the start of the other.
    for minute in np.union1d(starts, booked_starts):
        is_active = (booked_starts <= minute) & (minute < booked_ends)
        occupancy = np.zeros((n_words, len(WEEKDAY_LETTERS)), np.int64)
        np.bitwise_or.at(occupancy, word_idx[is_active], bits_by_day[is_active])
        is_requested = (starts <= minute) & (minute < ends)
        busy_bits[is_requested] |= np.bitwise_or.reduce(
            occupancy & day_selectors, axis=2
        )[mask_idx[is_requested]]
    return busy_bits.view(np.uint64)


def _nth_set_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the position of the `n`-th lowest set bit in each word, counting from 0."""
    position = np.zeros(len(words), np.uint64)
    for step in np.array([32, 16, 8, 4, 2, 1], np.uint64):
        low_mask = (np.uint64(1) << (position + step)) - 1
        position += step * (np.bitwise_count(words & low_mask) <= n)
    return position.view(np.int64)
