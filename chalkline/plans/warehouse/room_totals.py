"""Maintain room utilization incrementally from stored totals, parsing each line only once.

Totals are stored per delivery year, so a year's data may arrive over many runs, and a
late-arriving file corrects the results for its year and all later ones.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    expr,
    format_string,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from chalkline.functions.dates import utc_date
from chalkline.plans.reports.utilization import (
    MIN_SUPPORT,
    room_enrollment_stats,
    room_utilization,
)
from chalkline.sources.exports import SCHEDULE, with_fields
from chalkline.sources.scratch import materialize
from chalkline.sources.stored import KeyedTable, UnkeyedTable

_MERGE_AGGREGATES = {"total": F.sum, "n_rows": F.sum, "peak": F.max}


def room_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of total enrollment, class count and peak per delivery year and room."""
    schema = "batch_year int, hall string, room string, total bigint, n_rows bigint, peak bigint"
    key = ("batch_year", "hall", "room")
    return KeyedTable(
        spark, f"{path}/totals", schema, key=key, bucket_by=["batch_year"]
    )


def merge_deliveries(lines: DataFrame, path: str) -> None:
    """Merge unprocessed lines into the room totals, in one batch per UTC delivery year.

    A batch's line IDs are first logged as 64-bit bitmaps, and count as merged only once that batch
    is committed to the totals table. An interrupted run therefore loses no data, and replaying
    lines is idempotent.
    """
    table = room_totals_table(lines.sparkSession, path)
    line_id_log = UnkeyedTable(
        lines.sparkSession, f"{path}/line_ids", "batch string, word long, bits long"
    )
    lines = lines.select(
        "line",
        "delivered_at",
        F.year(utc_date("delivered_at")).alias("batch_year"),
        expr("shiftright(line_id, 6) AS word"),
        expr("shiftleft(1L, int(line_id & 63)) AS bits"),
    )
    if table.labels():
        lines = _find_unmerged_lines(
            lines, line_id_log.read().where(col("batch").isin(table.labels()))
        )
    id_bitmaps = materialize(
        lines.groupBy("batch_year", "word").agg(bit_or("bits").alias("bits"))
    )
    totals = materialize(
        room_enrollment_stats(with_fields(lines, SCHEDULE), "batch_year")
    )
    run_id = uuid.uuid4().hex
    line_id_log.append(
        id_bitmaps.withColumn("batch", format_string(f"%d-{run_id}", "batch_year"))
    )
    for year in sorted(id_bitmaps.agg(collect_set("batch_year")).first()[0]):
        table.accumulate(
            totals.where(col("batch_year") == year),
            f"{year}-{run_id}",
            _MERGE_AGGREGATES,
        )


def _find_unmerged_lines(lines: DataFrame, merged_ids: DataFrame) -> DataFrame:
    """Return the lines that have not been merged yet.

    New IDs are found without reading the text column, and predicate pushdown skips older
    deliveries.
    """
    merged_bitmaps = merged_ids.groupBy("word").agg(bit_or("bits").alias("known"))
    incoming_bitmaps = lines.groupBy("delivered_at", "word").agg(
        bit_or("bits").alias("offered")
    )
    new_bitmaps = incoming_bitmaps.join(merged_bitmaps, "word", "left").selectExpr(
        "delivered_at", "word", "offered & ~coalesce(known, 0) AS new"
    )
    new_bitmaps = materialize(new_bitmaps.where("new <> 0"))
    cutoff_micros = lit(
        new_bitmaps.agg(F.min(unix_micros("delivered_at"))).first()[0]
    ).cast("long")
    recent_lines = lines.where(col("delivered_at") >= timestamp_micros(cutoff_micros))
    return (
        recent_lines.join(new_bitmaps, ["delivered_at", "word"])
        .where("(bits & new) <> 0")
        .drop("new")
    )


def utilization_history(table: KeyedTable) -> DataFrame:
    """Return each room's cumulative totals and utilization for every delivery year it appears in.

    `utilization` is null until a room has at least `MIN_SUPPORT` classes.
    """
    window = Window.partitionBy("hall", "room").orderBy("batch_year")
    running_totals = {
        name: agg_fn(name).over(window) for name, agg_fn in _MERGE_AGGREGATES.items()
    }
    utilization_or_null = when(col("n_rows") >= MIN_SUPPORT, col("utilization"))
    return room_utilization(table.read().withColumns(running_totals)).withColumn(
        "utilization", utilization_or_null
    )
