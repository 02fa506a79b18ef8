"""Room availability lookup and allocation.

A *request* is a row with `campus`, `semester`, the `WEEKLY_TIME_COLUMNS` and `seats_needed`.
Requests are never joined to individual rooms. Instead, each campus's rooms are numbered by
ascending capacity and split into shards, Spark aggregates the bookings into bitsets indexed by
room number, and a task checks a request against a whole shard at once. The number of rooms and
requests per task is bounded regardless of campus size.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, pmod, row_number

from chalkline.operators import free_rooms, week_grid
from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS
from chalkline.operators.ordered import OrderedGroups
from chalkline.operators.tasks import apply_cogrouped
from chalkline.sources.scratch import materialize

ROOMS_PER_SHARD = 16_384
ASKS_PER_TASK = 200_000
WAVE_GROWTH = 4

CAMPUS_SEMESTER_KEYS = ["campus", "semester"]
REQUEST_KEYS = [*CAMPUS_SEMESTER_KEYS, *WEEKLY_TIME_COLUMNS, "seats_needed"]

_SHARD_KEYS = [*CAMPUS_SEMESTER_KEYS, "shard"]


def room_shard_id() -> Column:
    """Return the id of the shard containing `room_no`."""
    return expr(f"int(room_no div {ROOMS_PER_SHARD})")


@dataclass(frozen=True)
class RoomAvailabilityIndex:
    """An index of rooms with known capacity, numbered per campus, and their booked times."""

    rooms: DataFrame
    busy: DataFrame
    most_shards: int

    @classmethod
    def of(cls, rooms: DataFrame, bookings: DataFrame) -> Self:
        """Build the index from rooms and bookings (`semester`, `location` and a weekly time)."""
        sized_rooms = rooms.where("seats IS NOT NULL").select(
            "campus", "location", "seats"
        )
        ranked = OrderedGroups.of(
            sized_rooms, ["campus"], ["seats", "location"]
        ).with_row_number("rank")
        numbered = ranked.rows.selectExpr(*sized_rooms.columns, "rank - 1 AS room_no")
        numbered = materialize(numbered.withColumn("shard", room_shard_id()))
        max_shards = 1 + (numbered.agg(F.max("shard")).first()[0] or 0)
        return cls(numbered, _build_booking_bitsets(bookings, numbered), max_shards)

    def materialized(self) -> Self:
        """Return a copy of the index with its bookings materialized for reuse."""
        return replace(self, busy=materialize(self.busy))

    def with_bookings(self, bookings: DataFrame) -> Self:
        """Return a copy of the index with `bookings` added."""
        return replace(
            self,
            busy=self.busy.unionByName(_build_booking_bitsets(bookings, self.rooms)),
        )

    def offers(self, requests: DataFrame, limit: int) -> DataFrame:
        """Find the `limit` best-fit free rooms per distinct request and shard, without booking any.

        Adds `room_no`, which orders the rooms by seats and location, the room's `location` and
        `seats`, and `n_free`, the number of suitable free rooms in its shard.
        """
        distinct_requests = materialize(requests.select(REQUEST_KEYS).distinct())
        lanes = self.lanes_for(distinct_requests)
        task_fn = free_rooms.make_free_room_finder(limit)
        added_schema = "room_no bigint, location string, seats int, n_free bigint"
        return self.ask_every_shard(
            distinct_requests, lanes, self.busy, task_fn, added_schema
        )

    def lanes_for(self, requests: DataFrame) -> DataFrame:
        """Return the request bucket count (`lanes`) and `last_shard` per campus and semester."""
        lanes = requests.groupBy(CAMPUS_SEMESTER_KEYS).agg(
            expr(f"ceil(count(*) / {ASKS_PER_TASK}) AS lanes")
        )
        shards = self.rooms.groupBy("campus").agg(F.max("shard").alias("last_shard"))
        return materialize(lanes.join(shards, "campus"))

    def ask_every_shard(
        self,
        requests: DataFrame,
        lanes: DataFrame,
        bookings: DataFrame,
        task_fn: Callable,
        added_schema: str,
    ) -> DataFrame:
        """Run `task_fn` on each request bucket (`lane`) with each shard of rooms and `bookings`."""
        exploded_shard = expr("explode(sequence(0, last_shard))").alias("shard")
        lane = pmod(F.hash(*requests.columns), col("lanes")).alias("lane")
        replicated = requests.join(lanes, CAMPUS_SEMESTER_KEYS).select(
            *requests.columns, lane, exploded_shard
        )
        tasks = lanes.select(
            *CAMPUS_SEMESTER_KEYS,
            expr("explode(sequence(0, lanes - 1)) AS lane"),
            exploded_shard,
        )
        return self._per_task(replicated, tasks, bookings, task_fn, added_schema).drop(
            "lane", "shard"
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return distinct satisfiable requests with `n_free` and the best-fit `best_location`."""
        by_request = self.offers(requests, 1).groupBy(REQUEST_KEYS)
        best_location = min_by("location", "room_no").alias("best_location")
        return materialize(
            by_request.agg(F.sum("n_free").alias("n_free"), best_location)
        )

    def allocate(self, requests: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Greedily allocate rooms to each campus and semester's requests, sorted by `order_by`.

        Returns the granted requests, with the smallest suitable free room as `granted_location`.
        Each grant blocks that room and time for all later requests. If the optional `any_time`
        column is true, the request gets the smallest suitable room that is free at any start time
        within opening hours, and is returned with the nearest such start time.

        A queue too long for one task is processed in waves of increasing size. Availability only
        decreases, so requests that can no longer be satisfied are rejected in parallel after each
        wave.
        """
        if "any_time" not in requests.columns:
            requests = requests.withColumn("any_time", lit(False))
        index, pending, grants = self, requests, []
        for wave in itertools.count():
            max_queue_size = (
                pending.groupBy(CAMPUS_SEMESTER_KEYS)
                .count()
                .agg(F.max("count"))
                .first()[0]
                or 1
            )
            if max_queue_size <= ASKS_PER_TASK:
                rank = row_number().over(
                    Window.partitionBy(CAMPUS_SEMESTER_KEYS).orderBy(*order_by)
                )
                ranked = pending.withColumn("turn", rank)
            else:
                queues = OrderedGroups.of(pending, CAMPUS_SEMESTER_KEYS, order_by)
                ranked = materialize(queues.with_row_number("turn").rows)
            wave_size = min(max_queue_size, ASKS_PER_TASK * WAVE_GROWTH**wave)
            grants.append(
                index._pass_through_shards(ranked, math.ceil(wave_size / ASKS_PER_TASK))
            )
            if wave_size == max_queue_size:
                return reduce(DataFrame.unionByName, grants).drop("turn", "shard")
            pending = ranked.where(col("turn") > wave_size).drop("turn")
            index = index._after(grants[-1], pending)
            satisfiable = index.answers(pending.where("NOT any_time"))
            candidates = pending.join(satisfiable, REQUEST_KEYS, "left").where(
                "any_time OR n_free > 0"
            )
            pending = materialize(candidates.select(pending.columns))

    def refusals_per_case(self, requests: DataFrame) -> DataFrame:
        """Allocate each `case` independently, largest request first, and return unmet requests.

        Each input row represents `count` identical requests. In the output, `count` is the number
        that get no room.
        """
        lane = "pmod(hash(`case`), lanes) AS lane"
        queue = requests.join(
            self.lanes_for(requests), CAMPUS_SEMESTER_KEYS
        ).selectExpr("*", lane, "0 AS shard")
        refusals = []
        while True:
            tasks = queue.select(*_SHARD_KEYS, "lane").distinct()
            task_fn = week_grid.grant_per_case
            results = self._per_task(queue, tasks, self.busy, task_fn, "refused bigint")
            unallocated = materialize(
                results.where("refused > 0").withColumn("count", col("refused"))
            )
            refusals.append(
                unallocated.where("shard = last_shard").select(requests.columns)
            )
            queue = unallocated.where("shard < last_shard").drop("refused")
            if queue.isEmpty():
                return reduce(DataFrame.union, refusals)
            queue = queue.withColumn("shard", col("shard") + 1)

    def _pass_through_shards(self, ranked: DataFrame, n_batches: int) -> DataFrame:
        """Return grants for the first `n_batches` batches, exactly matching sequential allocation.

        Every request prefers smaller rooms, so a shard only needs the requests rejected by all
        preceding shards. Requests are therefore pipelined: one batch enters per pass, each batch
        advances one shard per pass, and all shards run in parallel. Most campuses need one pass.
        """

        def get_batch(batch_id: int) -> DataFrame:
            in_batch = col("turn").between(
                batch_id * ASKS_PER_TASK + 1, (batch_id + 1) * ASKS_PER_TASK
            )
            return ranked.where(in_batch & lit(batch_id < n_batches)).withColumn(
                "shard", lit(0)
            )

        later_shards = self.rooms.where(
            f"shard > 0 AND room_no % {ROOMS_PER_SHARD} = 0"
        )
        index, queue, grants = self, get_batch(0), []
        for next_batch in range(1, n_batches + self.most_shards):
            if next_batch > n_batches and queue.isEmpty():
                break
            if grants:
                index = index._after(grants[-1], queue)
            results = index._serve(queue)
            grants.append(results.where("granted_location IS NOT NULL"))
            forwarded = (
                results.where("granted_location IS NULL")
                .selectExpr(*ranked.columns, "shard + 1 AS shard")
                .join(later_shards, ["campus", "shard"], "semi")
            )
            queue = forwarded.unionByName(get_batch(next_batch))
        return reduce(DataFrame.unionByName, grants)

    def _serve(self, queue: DataFrame) -> DataFrame:
        # Materialize so Spark knows the size and can join a few tasks without shuffling bookings.
        tasks = materialize(queue.select(_SHARD_KEYS).distinct())
        added_schema = "granted_location string, granted_start int"
        results = self._per_task(
            queue, tasks, self.busy, week_grid.grant_in_turn, added_schema
        )
        shift = expr("coalesce(granted_start - start_minute, 0)")
        shifted_times = {
            name: col(name) + shift for name in ("start_minute", "end_minute")
        }
        return materialize(results.withColumns(shifted_times).drop("granted_start"))

    def _after(self, grants: DataFrame, requests: DataFrame) -> Self:
        """Return the index with `grants` booked, pruned to campus-semester pairs in `requests`."""
        pending_keys = requests.select(CAMPUS_SEMESTER_KEYS).distinct()
        busy = self.with_bookings(
            grants.withColumn("location", col("granted_location"))
        ).busy
        return replace(
            self, busy=busy.join(pending_keys, CAMPUS_SEMESTER_KEYS, "semi")
        ).materialized()

    def _per_task(
        self,
        requests: DataFrame,
        tasks: DataFrame,
        bookings: DataFrame,
        task_fn: Callable,
        added_schema: str,
    ) -> DataFrame:
        """Run `task_fn` on each task's requests, cogrouped with its shard's rooms and bookings."""
        shards = self.rooms.join(tasks, ["campus", "shard"]).unionByName(
            bookings.join(tasks, _SHARD_KEYS), allowMissingColumns=True
        )
        return apply_cogrouped(requests, shards, tasks.columns, task_fn, added_schema)


def _build_booking_bitsets(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Aggregate booked rooms into bitsets of 64-bit words, per shard and weekly time."""
    position = f"int(room_no % {ROOMS_PER_SHARD})"
    return (
        bookings.select("semester", "location", *WEEKLY_TIME_COLUMNS)
        .join(rooms, "location")
        .groupBy(
            *_SHARD_KEYS,
            *WEEKLY_TIME_COLUMNS,
            expr(f"shiftright({position}, 6) AS word"),
        )
        .agg(expr(f"bit_or(shiftleft(1L, {position} % 64)) AS bits"))
    )
