"""Maintain the current schedule by merging the change feed into the published sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chalkline.operators.changes import get_latest_changes
from chalkline.operators.meetings import ROOM_SEMESTER_KEYS
from chalkline.sources.scratch import materialize
from chalkline.sources.stored import KeyedTable
from chalkline.sources.tables import SCHEMAS, SECTION_COLUMNS

# Label of a table's initial commit, which holds the schedule before any changes.
PUBLISHED_LABEL = "published"


def sections_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sections table. Deletes leave tombstones so late changes cannot restore rows."""
    cdc_schema = "changed_at timestamp, change_id bigint, is_deleted boolean"
    return KeyedTable(
        spark, path, f"{SCHEMAS['sections']}, {cdc_schema}", key=("section_id",)
    )


def publish_sections(sections: DataFrame, table: KeyedTable) -> None:
    """Initialize the table with the published sections, unless they are already committed."""
    cdc_defaults = [
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
    ]
    table.replace(sections.selectExpr("*", *cdc_defaults), PUBLISHED_LABEL)


def merge_changes(changes: DataFrame, table: KeyedTable) -> None:
    """Upsert the latest change per section. Batches may arrive out of order or be replayed."""
    applied = table.read().selectExpr(
        "section_id AS applied_to",
        "changed_at AS applied_at",
        "change_id AS applied_id",
    )
    is_stale = expr(
        "section_id = applied_to AND applied_id IS NOT NULL"
        " AND (applied_at, applied_id) >= (changed_at, change_id)"
    )
    table.upsert(
        get_latest_changes(changes, SECTION_COLUMNS).join(applied, is_stale, "anti")
    )


def read_current_sections(table: KeyedTable) -> DataFrame:
    """Read non-deleted sections with their `last_change_id`, which is null if never changed."""
    active = table.read().where("NOT is_deleted")
    return active.selectExpr(
        "section_id", *SECTION_COLUMNS, "change_id AS last_change_id"
    )


def room_loads_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of section counts and enrollment per semester and location."""
    schema = "semester string, location string, sections bigint, enrolled bigint"
    return KeyedTable(spark, path, schema, key=ROOM_SEMESTER_KEYS)


def _to_load_deltas(sections: DataFrame, weight: int) -> DataFrame:
    return sections.dropna(subset=ROOM_SEMESTER_KEYS).selectExpr(
        *ROOM_SEMESTER_KEYS,
        f"{weight} AS sections",
        f"{weight} * greatest(enrolled, 0) AS enrolled",
    )


def _aggregate_room_loads(deltas: DataFrame, suffix: str = "") -> DataFrame:
    totals = (F.sum(name).alias(name + suffix) for name in ("sections", "enrolled"))
    return deltas.groupBy(ROOM_SEMESTER_KEYS).agg(*totals)


def refresh_room_loads(
    sections: DataFrame, changes: DataFrame, table: KeyedTable
) -> DataFrame:
    """Refresh the stored room loads and return those that differ from the published loads.

    `changes` must be the full feed to date. The published loads are stored on the first run.
    After that, only rooms affected by the feed are recomputed, and only loads that differ from
    the stored values are written.
    """
    table.replace(_aggregate_room_loads(_to_load_deltas(sections, 1)), PUBLISHED_LABEL)
    deltas = (
        _to_load_deltas(
            sections.join(
                changes.select("section_id").distinct(), "section_id", "semi"
            ),
            -1,
        ).union(
            _to_load_deltas(
                get_latest_changes(changes, [*ROOM_SEMESTER_KEYS, "enrolled"]), 1
            )
        )
        # Include a section's intermediate rooms, which may hold a load from an earlier refresh.
        .union(_to_load_deltas(changes, 0))
    )
    affected_loads = materialize(
        _aggregate_room_loads(deltas, "_added")
        .join(table.read(as_of=PUBLISHED_LABEL), ROOM_SEMESTER_KEYS, "left")
        .fillna(0)
        .selectExpr(
            *ROOM_SEMESTER_KEYS,
            "sections AS sections_before",
            "sections + sections_added AS sections_after",
            "enrolled AS enrolled_before",
            "enrolled + enrolled_added AS enrolled_after",
        )
    )
    new_loads = affected_loads.select(
        *ROOM_SEMESTER_KEYS, "sections_after", "enrolled_after"
    ).toDF(*table.columns)
    stored_loads = table.read().toDF(
        *ROOM_SEMESTER_KEYS, "stored_sections", "stored_enrolled"
    )
    updates = (
        new_loads.join(stored_loads, ROOM_SEMESTER_KEYS, "left")
        .fillna(0)
        .where("sections <> stored_sections OR enrolled <> stored_enrolled")
    )
    table.upsert(updates, remove_if="sections = 0")
    return affected_loads.where(
        "sections_before <> sections_after OR enrolled_before <> enrolled_after"
    )
