"""Shared streaming helpers for triggers, checkpoints and exactly-once batch processing."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chalkline.sources.scratch import materialize, scratch_scope


def configure_writer(
    stream_df: DataFrame, output: str, every: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer with trigger interval `every`, or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    output: str,
    every: str | None,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and a commit label.

    A batch replayed after a restart has the same label, so writes to stored tables are idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            # Materialize so state is updated exactly once, even if `process_batch` rereads rows.
            materialized_df = materialize(batch_df)
            if not materialized_df.isEmpty():
                process_batch(materialized_df, f"batch-{batch_id}")

    return (
        configure_writer(stream_df, output, every)
        .outputMode("update")
        .foreachBatch(run_batch)
        .start()
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Arrow batches are deduplicated before the shuffle to avoid skew from heavily duplicated rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()
