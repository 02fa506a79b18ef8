"""Streaming availability checks for room requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators.availability import RoomAvailabilityIndex
from chalkline.plans.allocation.requests import check_room_availability
from chalkline.sources.stored import UnkeyedTable
from chalkline.streaming.running import start_foreach_batch


def room_availability_table(spark: SparkSession, output: str) -> UnkeyedTable:
    """Return the results table written by `start_room_availability_stream`."""
    schema = "request_id bigint, status string, n_free bigint, best_location string"
    return UnkeyedTable(spark, f"{output}/answers", schema)


def start_room_availability_stream(
    requests_df: DataFrame,
    availability_index: RoomAvailabilityIndex,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Check room availability for each incoming request without reserving a room.

    The index is materialized once at startup, so micro-batches never rescan the sections table.
    """
    table = room_availability_table(requests_df.sparkSession, output)
    availability_index = availability_index.materialized()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.append(check_room_availability(batch_df, availability_index), label)

    return start_foreach_batch(requests_df, output, every, process_batch)
