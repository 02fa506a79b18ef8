"""Streaming queries over the change feed for published sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from chalkline.functions.dates import utc_date
from chalkline.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    is_delete,
    get_latest_changes,
)
from chalkline.operators.ordered import OrderedGroups
from chalkline.sources.scratch import materialize
from chalkline.sources.stored import KeyedTable, UnkeyedTable
from chalkline.streaming.running import deduplicate_stream, start_foreach_batch

# Changes that take longer than this to arrive are counted as late, but are not dropped.
WATERMARK_DELAY = "1 HOUR"


def section_state_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of latest section states written by `start_section_state_stream`."""
    schema = (
        "section_id bigint, change_id bigint, changed_at timestamp, is_deleted boolean, "
        "semester string, location string, days string, time_slot string, enrolled int"
    )
    return KeyedTable(spark, f"{output}/sections", schema, key=("section_id",))


def start_section_state_stream(
    changes_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each section's latest change. Older changes that arrive late have no effect."""
    table = section_state_table(changes_df.sparkSession, output)
    latest_df = get_latest_changes(
        changes_df, ["semester", "location", "days", "time_slot", "enrolled"]
    )
    return start_foreach_batch(latest_df, output, every, table.upsert)


def change_activity_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of daily counts per operation written by `start_change_activity_stream`."""
    schema = "change_date date, op string, n_changes bigint, n_late bigint, last_received_at timestamp"
    return KeyedTable(spark, f"{output}/days", schema, key=("change_date", "op"))


def start_change_activity_stream(
    changes_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Count distinct changes by UTC event date and operation, including all late arrivals."""
    table = change_activity_table(changes_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_df = batch_df.groupBy(
            utc_date("changed_at").alias("change_date"), "op"
        ).agg(
            expr("count(*) AS n_changes"),
            expr(
                f"count_if(received_at > changed_at + INTERVAL {WATERMARK_DELAY}) AS n_late"
            ),
            expr("max(received_at) AS last_received_at"),
        )
        agg_funcs = {"n_changes": F.sum, "n_late": F.sum, "last_received_at": F.max}
        table.accumulate(counts_df, label, agg_funcs)

    deduped_df = deduplicate_stream(
        changes_df.select("change_id", "op", "changed_at", "received_at")
    )
    return start_foreach_batch(deduped_df, output, every, process_batch)


def with_capacity_excess(changes_df: DataFrame) -> DataFrame:
    """Compute `excess`: enrollment above capacity after each change, or null if there is none."""
    is_over_capacity = ~is_delete() & expr("capacity > 0 AND enrolled > capacity")
    excess = when(is_over_capacity, col("enrolled") - col("capacity")).alias("excess")
    return changes_df.select("section_id", *CHANGE_ORDER_COLUMNS, excess)


def build_capacity_alerts(changes_df: DataFrame) -> DataFrame:
    """Build one alert per run of consecutive over-capacity changes to a section.

    Duplicate changes do not affect the result.
    """
    runs_df = (
        OrderedGroups.of(changes_df, ["section_id"], CHANGE_ORDER_COLUMNS)
        .with_running_count("n_within", isnull("excess"))
        # Assign the change that ends a run to that same run.
        .rows.selectExpr("*", "n_within - int(excess IS NULL) AS run")
        .groupBy("section_id", "run")
        .agg(
            F.min(when(isnotnull("excess"), struct(CHANGE_ORDER_COLUMNS))).alias(
                "raised"
            ),
            F.max(when(isnull("excess"), col("changed_at"))).alias("cleared_at"),
            F.max("excess").alias("max_excess"),
        )
    )
    return runs_df.where("max_excess IS NOT NULL").selectExpr(
        "raised.change_id",
        "section_id",
        "raised.changed_at AS raised_at",
        "cleared_at",
        "max_excess",
    )


def capacity_alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table written by `start_capacity_alerts_stream`, keyed by triggering change."""
    schema = (
        "change_id bigint, section_id bigint, raised_at timestamp, cleared_at timestamp, "
        "max_excess int"
    )
    key = ("section_id", "change_id")
    return KeyedTable(
        spark, f"{output}/alerts", schema, key=key, bucket_by=["section_id"]
    )


def start_capacity_alerts_stream(
    changes_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Create, update and retract alerts for sections that are over capacity.

    In-order changes continue from the section's open alert. A late change can split or precede a
    run, so all changes are logged, and a section's log is replayed only on a late arrival. All
    tables are bucketed by section, and each micro-batch reads only the affected buckets.
    """
    spark = changes_df.sparkSession
    section_key = ["section_id"]
    change_schema = "section_id bigint, changed_at timestamp, change_id bigint"
    alerts_table = capacity_alerts_table(spark, output)
    change_log = UnkeyedTable(
        spark, f"{output}/edits", f"{change_schema}, excess int", bucket_by=section_key
    )
    latest_table = KeyedTable(
        spark,
        f"{output}/newest_edits",
        change_schema,
        key=section_key,
        bucket_by=section_key,
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sort_key = struct(CHANGE_ORDER_COLUMNS)
        changed_sections_df = materialize(
            batch_df.groupBy(section_key)
            .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
            .join(
                latest_table.read(near=batch_df).select(
                    *section_key, sort_key.alias("known")
                ),
                section_key,
                "left",
            )
            .withColumn("is_late", expr("(first <= known) IS TRUE"))
            .select(*section_key, "is_late", greatest("last", "known").alias("last"))
        )
        late_sections_df = changed_sections_df.where("is_late")
        affected_alerts_df = alerts_table.read(near=batch_df).join(
            changed_sections_df, section_key
        )
        affected_alerts_df = affected_alerts_df.where("is_late OR cleared_at IS NULL")
        # Treat each open alert as a single change that summarizes its run.
        alert_cols = [*section_key, "raised_at", "change_id", "max_excess"]
        open_alerts_df = affected_alerts_df.where("NOT is_late").select(alert_cols)
        history_df = change_log.read(near=late_sections_df).join(
            late_sections_df, section_key, "semi"
        )
        recomputed_df = build_capacity_alerts(
            materialize(batch_df.union(open_alerts_df).union(history_df))
        )
        updates_df = recomputed_df.join(
            affected_alerts_df.select(*alerts_table.key), list(alerts_table.key), "full"
        )
        alerts_table.upsert(updates_df, label, remove_if="raised_at IS NULL")
        change_log.append(batch_df.distinct(), label)
        latest_table.upsert(changed_sections_df.select(*section_key, "last.*"), label)

    return start_foreach_batch(
        with_capacity_excess(changes_df), output, every, process_batch
    )
