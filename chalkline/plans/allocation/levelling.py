"""Load levelling: choose start times that limit concurrent classes before rooms are assigned.

Entries with the same weekly time contribute equally to the peak, so levelling runs on counts.
Its input size is bounded by the number of possible weekly times, regardless of campus size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.week import CANDIDATE_START_MINUTES
from chalkline.operators.availability import CAMPUS_SEMESTER_KEYS
from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS
from chalkline.operators.ordered import OrderedGroups
from chalkline.operators.tasks import iter_row_tuples, register_module_by_value
from chalkline.operators.week_grid import StartTimeIndex, nearest_starts
from chalkline.sources.scratch import materialize

register_module_by_value(__name__)

_GROUP_KEYS = [*CAMPUS_SEMESTER_KEYS, "is_request", *WEEKLY_TIME_COLUMNS]
# Assigns `start` to a group's next entries, up to and including row number `last_place`.
_ALLOCATION_TYPE = pa.struct([("last_place", pa.int64()), ("start", pa.int32())])


def with_planned_start(
    entries: DataFrame, order_by: list[str], peak_share: float
) -> DataFrame:
    """Add `planned_start`: the original start, or the nearest one whose load is below the target.

    The target is `peak_share` of the campus's peak number of concurrent classes. Classes take
    priority over requests, and entries that sort first by `order_by` are moved last. An entry
    keeps its original start if no start is below the target.
    """
    counts = entries.groupBy(_GROUP_KEYS).count()
    allocations_ddl = "array<struct<last_place: bigint, start: int>>"
    schema = counts.selectExpr(
        *_GROUP_KEYS, f"CAST(NULL AS {allocations_ddl}) AS shares"
    ).schema.toNullable()
    allocations = counts.groupBy(CAMPUS_SEMESTER_KEYS).applyInArrow(
        lambda group: _level_peak_demand(peak_share, group), schema
    )
    # Row order only matters for the few groups that have entries moved to another start.
    allocations = materialize(
        allocations.where("exists(shares, share -> share.start <> start_minute)")
    )
    overloaded, unchanged = (
        entries.join(allocations, _GROUP_KEYS, how) for how in ("semi", "anti")
    )
    ranked = (
        OrderedGroups.of(overloaded, _GROUP_KEYS, order_by, entries)
        .with_row_number("place")
        .rows
    )
    start_expr = "get(filter(shares, share -> place <= share.last_place), 0).start AS planned_start"
    levelled = ranked.join(allocations, _GROUP_KEYS).selectExpr(
        *entries.columns, start_expr
    )
    return levelled.unionByName(
        unchanged.withColumn("planned_start", unchanged.start_minute)
    )


def _level_peak_demand(peak_share: float, time_counts: pa.Table) -> pa.Table:
    time_counts = time_counts.sort_by(
        [(name, "ascending") for name in WEEKLY_TIME_COLUMNS]
    )
    demands = list(
        iter_row_tuples(time_counts, "is_request", "count", *WEEKLY_TIME_COLUMNS)
    )
    time_index = StartTimeIndex(
        [*CANDIDATE_START_MINUTES, *time_counts["start_minute"].to_pylist()]
    )
    published_load, planned_load = np.zeros((2, len(time_index)), np.int64)
    for is_request, count, *weekly_time in demands:
        published_load[time_index.covered_by(*weekly_time)] += (
            0 if is_request else count
        )
    target_load = math.ceil(peak_share * published_load.max()) or math.inf
    counts_by_start = [{} for _ in demands]

    def allocate_demand(
        demand_idx: int, max_starts: int | None, max_load: float
    ) -> None:
        _, count, day_mask, original_start, end = demands[demand_idx]
        remaining = count - sum(counts_by_start[demand_idx].values())
        for start in (
            nearest_starts(original_start, end)[:max_starts] if remaining else []
        ):
            time_points = time_index.covered_by(
                day_mask, start, start + end - original_start
            )
            if (
                n_allocated := min(
                    remaining, max_load - planned_load[time_points].max()
                )
            ) > 0:
                planned_load[time_points] += n_allocated
                counts_by_start[demand_idx][start] = (
                    counts_by_start[demand_idx].get(start, 0) + n_allocated
                )
                if not (remaining := remaining - n_allocated):
                    break

    for is_request_pass in (False, True):
        for max_starts, max_load in (
            (1, target_load),
            (None, target_load),
            (1, math.inf),
        ):
            for demand_idx, (is_request, *_) in enumerate(demands):
                if is_request == is_request_pass:
                    allocate_demand(demand_idx, max_starts, max_load)
    allocations = [
        list(zip(np.cumsum(list(counts.values())).tolist(), counts))
        for counts in counts_by_start
    ]
    return time_counts.select(_GROUP_KEYS).append_column(
        "shares", pa.array(allocations, pa.list_(_ALLOCATION_TYPE))
    )
