"""Load raw schedule lines into a typed table and quarantine those that fail to parse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from chalkline.functions.dates import season, year
from chalkline.functions.places import extract_hall, extract_room
from chalkline.functions.text import parse_int
from chalkline.operators.meetings import is_valid_room
from chalkline.sources.exports import SCHEDULE, with_fields
from chalkline.sources.stored import UnkeyedTable


def schedule_table(spark: SparkSession, path: str) -> UnkeyedTable:
    """Return the schedule table, partitioned by `status` and `year`.

    Typed rows are stored under `status=loaded` and quarantined lines under `status=rejected`.
    Both are written in one atomic commit, so an interrupted run cannot leave a partial load.
    """
    schema = (
        "line_id bigint, reason string, season string, year int, hall string, room string, "
        "days string, time_slot string, course_num string, course_name string, enrolled int, "
        "capacity int, line string, source_file string, status string"
    )
    return UnkeyedTable(spark, path, schema, partition_by=("status", "year"))


def read_loaded_lines(table: UnkeyedTable) -> DataFrame:
    """Read the typed schedule. Filtering on `year` enables partition pruning."""
    return (
        table.read()
        .where("status = 'loaded'")
        .drop("status", "reason", "line", "source_file")
    )


def read_quarantined_lines(table: UnkeyedTable) -> DataFrame:
    """Read the quarantined lines with their raw text, source file and rejection reason."""
    rejected = table.read().where("status = 'rejected'")
    return rejected.select("line_id", "line", "source_file", "reason")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns; keep the raw text and a `reason` for invalid ones."""
    parsed = with_fields(lines, SCHEDULE).withColumns(
        {
            "year": year("semester"),
            "enrolled": parse_int("enrolled"),
            "capacity": parse_int("capacity"),
        }
    )
    reason = (
        when(col("n_fields") != len(SCHEDULE.fields), "field_count")
        .when(isnull("year") | ~col("year").rlike(r"^[0-9]{4}\z"), "bad_year")
        .when(isnull("enrolled") | isnull("capacity"), "bad_number")
    )
    passthrough_columns = [
        "days",
        "time_slot",
        "course_num",
        "course_name",
        "enrolled",
        "capacity",
    ]
    typed_columns = {
        "season": season("semester"),
        "year": col("year").try_cast("int"),
        "hall": when(col("housed"), extract_hall("location")),
        "room": when(col("housed"), extract_room("location")),
        **{name: col(name) for name in passthrough_columns},
    }
    is_valid = isnull("reason")
    return parsed.withColumns(
        {"reason": reason, "housed": is_valid_room("location")}
    ).select(
        "line_id",
        "reason",
        *(when(is_valid, expr).alias(name) for name, expr in typed_columns.items()),
        *(when(~is_valid, col(name)).alias(name) for name in ("line", "source_file")),
        when(is_valid, "loaded").otherwise("rejected").alias("status"),
    )


def load_schedule(lines: DataFrame, table: UnkeyedTable) -> None:
    """Append lines whose `line_id` is not yet in the table, then reconcile the row counts."""
    existing = table.read()
    table.append(parse_lines(lines.join(existing, "line_id", "anti")))
    n_read = lines.count()
    n_skipped = lines.join(existing, "line_id", "semi").count()
    n_added = table.read().count() - existing.count()
    if n_skipped + n_added != n_read:
        raise RuntimeError(
            f"read {n_read} lines, but {n_skipped} were known and {n_added} loaded or rejected"
        )
