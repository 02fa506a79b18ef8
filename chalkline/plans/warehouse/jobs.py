"""Jobs that build warehouse tables and historical views from a folder of input tables.

A job that maintains a table can be rerun with the same `output` to resume or refresh it.
Without `output`, it creates a new table in a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.warehouse import current, history, loading, room_totals
from chalkline.sources.scratch import materialize, scratch_folder
from chalkline.sources.tables import read_table, read_tables


def _read_sections_and_changes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "sections", "section_changes")


def load_schedule_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new lines into the typed schedule or its quarantine, and return each line's outcome."""
    table = loading.schedule_table(spark, output or scratch_folder(spark, "schedule"))
    loading.load_schedule(read_table(spark, data_dir, "schedule_lines"), table)
    return table.read().drop("line", "source_file", "status")


def incremental_room_utilization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge deliveries into the stored room totals by year, and return the utilization history."""
    output = output or scratch_folder(spark, "room-totals")
    room_totals.merge_deliveries(read_table(spark, data_dir, "schedule_lines"), output)
    return room_totals.utilization_history(room_totals.room_totals_table(spark, output))


def apply_section_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the sections table and return the current schedule."""
    sections, changes = _read_sections_and_changes(spark, data_dir)
    table = current.sections_table(spark, output or scratch_folder(spark, "sections"))
    current.publish_sections(sections, table)
    current.merge_changes(changes, table)
    return current.read_current_sections(table)


def refresh_room_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored room loads and return those that differ from the published loads."""
    table = current.room_loads_table(
        spark, output or scratch_folder(spark, "room-loads")
    )
    return current.refresh_room_loads(
        *_read_sections_and_changes(spark, data_dir), table
    )


def section_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of section locations and meeting times to a new folder."""
    return materialize(
        history.section_history(*_read_sections_and_changes(spark, data_dir)), output
    )


def hall_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count room changes after publication, by source and destination hall."""
    return history.hall_moves(*_read_sections_and_changes(spark, data_dir))


def census_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's section count and enrollment two weeks into each semester."""
    tables = read_tables(spark, data_dir, "sections", "section_changes", "semesters")
    return history.census_enrollment(*tables)
