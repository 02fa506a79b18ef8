"""Impact analysis for temporary or permanent room closures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chalkline.operators.availability import REQUEST_KEYS, RoomAvailabilityIndex
from chalkline.operators.meetings import (
    ROOM_SEMESTER_KEYS,
    WEEKLY_TIME_COLUMNS,
    aggregate_meetings,
    with_weekly_time,
)
from chalkline.operators.partitions import copartition
from chalkline.operators.timeline import count_overlaps
from chalkline.sources.scratch import materialize

_ROOM_TIME_KEYS = [*ROOM_SEMESTER_KEYS, *WEEKLY_TIME_COLUMNS]


def room_closure_impact(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Count timed meetings per used room and semester, and those left without a room if it closes.

    Each closure is simulated independently against the published schedule. Displaced meetings
    keep their times and are assigned, largest first, to the best-fit free room on the campus.
    Meetings that overlapped in the closed room therefore each need a separate room.
    """
    meetings = with_weekly_time(aggregate_meetings(sections)).withColumnRenamed(
        "headcount", "seats_needed"
    )
    meeting_counts = meetings.groupBy(*_ROOM_TIME_KEYS, "seats_needed").count()
    classes = materialize(
        meeting_counts.join(rooms.select("location", "campus"), "location")
    )
    availability = RoomAvailabilityIndex.of(rooms, classes)
    # Only meetings that overlap in the same room compete and require sequential allocation.
    overlaps = count_overlaps(classes, ROOM_SEMESTER_KEYS, col("count")).where(
        "n_overlapping > 1"
    )
    overlaps = materialize(overlaps.select(_ROOM_TIME_KEYS).distinct())
    independent, competing = (
        classes.join(overlaps, _ROOM_TIME_KEYS, how) for how in ("anti", "semi")
    )
    refused = availability.refusals_per_case(
        competing.withColumn("case", col("location"))
    ).drop("case")
    independent, matches = copartition(
        independent, availability.answers(independent), REQUEST_KEYS
    )
    unassigned = independent.join(matches, REQUEST_KEYS, "anti").unionByName(refused)
    return (
        classes.unionByName(
            unassigned.withColumnRenamed("count", "lost"), allowMissingColumns=True
        )
        .groupBy("campus", *ROOM_SEMESTER_KEYS)
        .agg(
            expr("sum(count) AS n_meetings"),
            expr("coalesce(sum(lost), 0) AS n_stranded"),
            expr("coalesce(sum(lost * seats_needed), 0) AS stranded_students"),
        )
    )
