"""Historical schedule views: section versions, room changes and census enrollment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    lead,
    lit,
    when,
)

from chalkline.functions.dates import utc_date
from chalkline.functions.places import extract_hall, extract_room
from chalkline.functions.sizes import clamp_nonnegative
from chalkline.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    is_delete,
    get_latest_changes,
)
from chalkline.operators.meetings import is_valid_room
from chalkline.operators.ordered import OrderedGroups

# The census is taken at midnight UTC, this many days after a semester starts.
CENSUS_DAY = 14

_PLACEMENT_COLUMNS = ["location", "days", "time_slot"]


def _order_section_versions(
    published: DataFrame, updates: DataFrame, changes: DataFrame
) -> OrderedGroups:
    """Order each section's versions. The published row sorts first, as its `changed_at` is null."""
    versions = published.unionByName(updates, allowMissingColumns=True)
    return OrderedGroups.of(
        versions, ["section_id"], CHANGE_ORDER_COLUMNS, sized_by=changes
    )


def section_history(sections: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each section's location, days and time slot.

    `valid_from` is null for the published version, and `valid_to` is null for the current one.
    When a section has several changes with the same timestamp, only the last is used.
    """
    published = sections.select(
        "section_id", *_PLACEMENT_COLUMNS, lit(False).alias("is_deleted")
    )
    updates = get_latest_changes(changes, _PLACEMENT_COLUMNS, "changed_at")
    state_expr = f"struct(is_deleted, {', '.join(_PLACEMENT_COLUMNS)})"
    versions = (
        _order_section_versions(published, updates, changes)
        .with_previous("before", expr(state_expr))
        .where(f"before IS DISTINCT FROM {state_expr}")
        .with_next("valid_to", col("changed_at"))
        .where("NOT is_deleted")
        .with_row_number("version")
    )
    return versions.rows.selectExpr(
        "section_id",
        "int(version) AS version",
        *_PLACEMENT_COLUMNS,
        "changed_at AS valid_from",
        "valid_to",
    )


def hall_moves(sections: DataFrame, changes: DataFrame) -> DataFrame:
    """Count room changes and distinct sections moved, by source and destination hall.

    A move is not counted if the section was cancelled or had no room in between.
    """

    def room_key(column: str) -> Column:
        return when(
            is_valid_room(column), array(extract_hall(column), extract_room(column))
        )

    updates = changes.select(
        "section_id",
        *CHANGE_ORDER_COLUMNS,
        when(~is_delete(), col("location")).alias("location"),
    )
    versions = _order_section_versions(
        sections.select("section_id", "location"), updates.distinct(), changes
    )
    return (
        versions.with_previous("left", col("location"))
        .rows.where(
            (col("left") != col("location"))
            & (room_key("left") != room_key("location"))
        )
        .groupBy(
            extract_hall("left").alias("from_hall"),
            extract_hall("location").alias("to_hall"),
        )
        .agg(
            count("*").alias("n_moves"),
            count_distinct("section_id").alias("n_sections"),
        )
    )


def census_enrollment(
    sections: DataFrame,
    changes: DataFrame,
    semesters: DataFrame,
    census_day: int = CENSUS_DAY,
) -> DataFrame:
    """Compute section counts and enrollment per semester and department as of the census date."""
    columns = ["semester", "dept", "enrolled"]
    # Only a day's last change affects the census, so keep at most one per section and day.
    daily_changes = get_latest_changes(
        changes.withColumn("set_on", utc_date("changed_at")), columns, "set_on"
    )
    versions = sections.select("section_id", *columns).unionByName(
        daily_changes.select("section_id", *columns, "set_on"), allowMissingColumns=True
    )
    replaced_on = lead("set_on").over(
        Window.partitionBy("section_id").orderBy("set_on")
    )
    census_dates = semesters.select(
        "semester", date_add("starts_on", census_day).alias("census")
    )
    return (
        versions.withColumn("replaced_on", replaced_on)
        .join(census_dates, "semester")
        .where(
            "coalesce(set_on < census, true) AND coalesce(replaced_on >= census, true)"
        )
        .groupBy("semester", "dept")
        .agg(
            count("*").alias("n_sections"),
            F.sum(clamp_nonnegative("enrolled")).alias("enrolled"),
        )
    )
