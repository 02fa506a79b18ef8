"""Relocate over-capacity classes without changing their times, displacing other classes if needed.

Over-capacity classes are first assigned to free rooms where possible. The rest run a parallel,
campus-wide breadth-first search for their shortest swap chain, adding one move per iteration.
Chains that do not conflict with a larger class's chain are applied, and the search repeats until
it finds none.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)

from chalkline.operators.availability import (
    CAMPUS_SEMESTER_KEYS,
    RoomAvailabilityIndex,
    room_shard_id,
)
from chalkline.operators.derive import MEETING_KEYS
from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS, timed_meetings_in_rooms
from chalkline.operators.summaries import top_n_per_group
from chalkline.operators.timeline import overlap_condition
from chalkline.plans.allocation.swap_search import (
    CLASS_COLUMNS,
    NEXT_MOVE_SCHEMA,
    TIME_FIELDS_DDL,
    next_moves,
)
from chalkline.sources.scratch import materialize

# Each search is keyed by its originating over-capacity class. The keys' sort order is its priority.
_SEARCH_KEYS = [*CAMPUS_SEMESTER_KEYS, "minus_headcount", "origin"]
_MOVE_COLUMNS = ["class_id", "room_no", *WEEKLY_TIME_COLUMNS]
_MOVES_TYPE = f"array<struct<class_id: long, room_no: long, {TIME_FIELDS_DDL}>>"
_STEP_COLUMNS = [
    *CAMPUS_SEMESTER_KEYS,
    *_MOVE_COLUMNS,
    "origin",
    "round",
    "step",
    "n_steps",
]


def room_swap_chains(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return one row per moved class and one per timed class that remains over capacity.

    Step 1 of a chain moves an over-capacity class, and each later step moves the single class
    displaced by the previous step. The `outcome` is `free_room` for a single move, `swap_chain`
    for several, or `unseated`. Together the chains introduce no conflicts, every moved class has
    enough seats, and no class moves twice. Within a campus and semester, apply the chains in
    `chain_id` order.
    """
    classes = timed_meetings_in_rooms(sections, rooms).where("seats > 0")
    classes = materialize(classes.withColumn("class_id", xxhash64(*MEETING_KEYS)))
    availability = RoomAvailabilityIndex.of(rooms, classes)
    over_capacity = classes.where("headcount > seats").selectExpr(
        *CAMPUS_SEMESTER_KEYS,
        *CLASS_COLUMNS,
        "-headcount AS minus_headcount",
        "class_id AS origin",
    )
    steps = materialize(_find_direct_moves(over_capacity, availability))
    for round_no in itertools.count(1):
        over_capacity = materialize(
            over_capacity.join(steps, [*CAMPUS_SEMESTER_KEYS, "class_id"], "anti")
        )
        if over_capacity.isEmpty():
            break
        chains = _find_shortest_chains(
            over_capacity,
            _get_current_occupants(classes, steps, over_capacity, availability),
            availability,
        )
        new_steps = materialize(
            _drop_conflicting_chains(chains).withColumn("round", lit(round_no))
        )
        steps = steps.union(new_steps.select(_STEP_COLUMNS))
        # Skip campus-semester groups with no new moves: another search would give the same result.
        over_capacity = over_capacity.join(
            new_steps.select(CAMPUS_SEMESTER_KEYS).distinct(),
            CAMPUS_SEMESTER_KEYS,
            "semi",
        )

    target_rooms = availability.rooms.selectExpr(
        "campus", "room_no", "location new_location", "seats new_seats"
    )
    moves = steps.drop(*WEEKLY_TIME_COLUMNS).join(target_rooms, ["campus", "room_no"])
    outcome_expr = (
        "CASE WHEN n_steps = 1 THEN 'free_room' WHEN n_steps > 1 THEN 'swap_chain' END"
    )
    affected_classes = classes.join(
        moves, [*CAMPUS_SEMESTER_KEYS, "class_id"], "left"
    ).where("step > 0 OR headcount > seats")
    return affected_classes.selectExpr(
        "campus",
        *MEETING_KEYS,
        "headcount",
        "seats",
        f"coalesce({outcome_expr}, 'unseated') AS outcome",
        "if(step > 0, format_string('%05d-%016x', round, origin), NULL) AS chain_id",
        "step",
        "new_location",
        "new_seats",
    )


def _find_direct_moves(
    over_capacity: DataFrame, availability: RoomAvailabilityIndex
) -> DataFrame:
    requests = over_capacity.withColumn("seats_needed", col("headcount"))
    room_numbers = availability.rooms.selectExpr(
        "location AS granted_location", "room_no"
    )
    allocations = availability.allocate(requests, ["minus_headcount", "origin"]).join(
        room_numbers, "granted_location"
    )
    return allocations.selectExpr(
        *CAMPUS_SEMESTER_KEYS,
        *_MOVE_COLUMNS,
        "origin",
        "0 AS round",
        "1 AS step",
        "1 AS n_steps",
    )


def _get_current_occupants(
    classes: DataFrame,
    steps: DataFrame,
    over_capacity: DataFrame,
    availability: RoomAvailabilityIndex,
) -> DataFrame:
    """Return current room assignments for the campuses and semesters still being searched."""
    active_classes = classes.join(
        over_capacity.select(CAMPUS_SEMESTER_KEYS).distinct(),
        CAMPUS_SEMESTER_KEYS,
        "semi",
    )
    moves = steps.selectExpr(*CAMPUS_SEMESTER_KEYS, "class_id", "room_no AS target")
    assignments = (
        active_classes.join(
            availability.rooms.select("location", "room_no"), "location"
        )
        .join(moves, [*CAMPUS_SEMESTER_KEYS, "class_id"], "left")
        .selectExpr(
            *CAMPUS_SEMESTER_KEYS,
            *CLASS_COLUMNS,
            "nvl(target, room_no) AS room_no",
            "isnull(target) AS may_move",
        )
    )
    # Three classes per room and time are enough: the room stays blocked whichever leaves first.
    occupants = top_n_per_group(
        assignments,
        [*CAMPUS_SEMESTER_KEYS, "room_no", *WEEKLY_TIME_COLUMNS],
        ["class_id"],
        3,
    ).drop("place")
    return materialize(occupants.withColumn("shard", room_shard_id()))


def _find_shortest_chains(
    over_capacity: DataFrame, occupants: DataFrame, availability: RoomAvailabilityIndex
) -> DataFrame:
    """Find the shortest sequence of `moves` that accommodates each class, where one exists.

    Each row holds a partial chain and its last displaced class, which is null for a complete chain.
    A search only expands a class that is smaller than all it has visited at that weekly time.
    """
    visited = frontier = over_capacity.select(
        *_SEARCH_KEYS, *CLASS_COLUMNS, array().cast(_MOVES_TYPE).alias("moves")
    )
    lanes = availability.lanes_for(over_capacity)
    for depth in itertools.count(1):
        expanded = availability.ask_every_shard(
            frontier, lanes, occupants, next_moves, NEXT_MOVE_SCHEMA
        ).selectExpr(
            *_SEARCH_KEYS,
            "displaced.*",
            f"array_append(moves, struct({', '.join(_MOVE_COLUMNS)})) AS moves",
            "seats",
            "lot",
        )
        order_by = [
            "headcount",
            size("moves"),
            expr("if(class_id IS NULL, seats, 0)"),
            "lot",
        ]
        chains = expanded.unionByName(visited, allowMissingColumns=True).repartition(
            *_SEARCH_KEYS
        )
        best_chains = top_n_per_group(
            chains, [*_SEARCH_KEYS, *WEEKLY_TIME_COLUMNS], [*order_by, "moves"], 1
        )
        is_complete = bool_or(isnull("class_id")).over(Window.partitionBy(_SEARCH_KEYS))
        best_chains = best_chains.withColumn("is_over", is_complete).where(
            "class_id IS NULL OR NOT is_over"
        )
        visited = materialize(best_chains.select(visited.columns))
        frontier = visited.where(f"class_id IS NOT NULL AND size(moves) = {depth}")
        if frontier.isEmpty():
            return visited.where("class_id IS NULL")


def _drop_conflicting_chains(chains: DataFrame) -> DataFrame:
    """Return the steps of chains with no class or booking conflict with a higher-priority chain."""
    steps = chains.selectExpr(
        *_SEARCH_KEYS, "size(moves) AS n_steps", "posexplode(moves)"
    ).selectExpr(*_SEARCH_KEYS, "n_steps", "pos + 1 AS step", "col.*")
    resources_expr = "explode(array(struct(true, room_no AS id), struct(false, class_id AS id))) AS need"
    claims = steps.selectExpr(
        "*", "struct(minus_headcount, origin) AS priority", resources_expr
    )
    top_claims = claims.groupBy(
        *CAMPUS_SEMESTER_KEYS, "need", *WEEKLY_TIME_COLUMNS
    ).agg(F.min("priority").alias("priority"))
    top_claims = top_claims.select(
        *CAMPUS_SEMESTER_KEYS,
        "need",
        struct("priority", *WEEKLY_TIME_COLUMNS).alias("prior"),
    )
    conflicts = claims.join(top_claims, [*CAMPUS_SEMESTER_KEYS, "need"]).where(
        f"prior.priority < priority AND {overlap_condition('prior.', '')}"
    )
    return steps.join(conflicts.select(_SEARCH_KEYS), _SEARCH_KEYS, "anti")
