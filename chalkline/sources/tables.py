"""Input table schemas and readers. Each is a file or directory at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_SECTION_TYPES = {
    "semester_id": "string",
    "semester": "string",
    "dept": "string",
    "location": "string",
    "days": "string",
    "time_slot": "string",
    "course_num": "string",
    "course_name": "string",
    "enrolled": "int",
    "capacity": "int",
}
SECTION_COLUMNS = list(_SECTION_TYPES)
_SECTION_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SECTION_TYPES.items())
_LINES_SCHEMA = (
    "line_id bigint, source_file string, delivered_at timestamp, line string"
)

SCHEMAS = {
    "schedule_lines": _LINES_SCHEMA,
    "dept_schedule_lines": _LINES_SCHEMA,
    "sections": f"section_id bigint, {_SECTION_SCHEMA}",
    "section_changes": (
        "change_id bigint, section_id bigint, op string, changed_at timestamp, "
        f"received_at timestamp, {_SECTION_SCHEMA}"
    ),
    "rooms": "location string, campus string, seats int, room_type string",
    "room_requests": (
        "request_id bigint, requested_at timestamp, semester string, campus string, "
        "dept string, days string, time_slot string, seats_needed int"
    ),
    "semesters": (
        "semester string, semester_id string, season string, calendar_year int, "
        "starts_on date, ends_on date"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
