"""Helpers for the change data capture (CDC) feed of published sections.

Changes can arrive late or be duplicated, so they are always ordered by event time. Each change
contains the section's full row after the change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return whether the change deletes its section. Any other operation is an upsert."""
    return col("op") == "delete"


def get_latest_changes(
    changes: DataFrame, columns: Sequence[str], *period_columns: str
) -> DataFrame:
    """Return the latest change per section, or per section and `period_columns` if given.

    The result includes `changed_at`, `change_id`, `is_deleted` and `columns`, which are null for
    deletes. As a plain aggregation, it is combined before the shuffle and also works on streams.
    """
    order_columns = [
        name for name in CHANGE_ORDER_COLUMNS if name not in period_columns
    ]
    change = struct(*order_columns, is_delete().alias("is_deleted"), *columns)
    latest = changes.groupBy("section_id", *period_columns).agg(
        max_by(change, struct(CHANGE_ORDER_COLUMNS)).alias("edit")
    )
    return latest.selectExpr(
        "section_id",
        *period_columns,
        *(f"edit.{name}" for name in (*order_columns, "is_deleted")),
        *(f"if(edit.is_deleted, NULL, edit.{name}) AS {name}" for name in columns),
    )


def get_deleted_sections(changes: DataFrame) -> DataFrame:
    """Return the `section_id` of every section whose latest change is a delete."""
    return get_latest_changes(changes, []).where("is_deleted").select("section_id")
