"""Readers for the two comma-separated schedule exports.

The exports are not standard CSV: headers and quotes get no special handling, and trailing empty
fields are ignored. Lines are not validated or filtered on read.
"""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources import folders
from chalkline.sources.tables import read_table


@dataclass(frozen=True)
class ExportLayout:
    """An export's input table name and ordered field names."""

    table: str
    fields: tuple[str, ...]


SCHEDULE = ExportLayout(
    "schedule_lines",
    (
        "semester_id",
        "semester",
        "location",
        "days",
        "time_slot",
        "course_num",
        "course_name",
        "enrolled",
        "capacity",
    ),
)
DEPT_SCHEDULE = ExportLayout(
    "dept_schedule_lines",
    (
        "semester_id",
        "semester",
        "course_num",
        "kind",
        "dept",
        "location",
        "days",
        "time_slot",
        "course_name",
        "enrolled",
        "capacity",
    ),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text or Parquet file or directory as a single `line` column.

    The format is detected from the contents of the first and last files, regardless of their
    extensions. Raises ValueError if their formats differ.
    """
    text_df = spark.read.text(path)
    files = sorted(text_df.inputFiles())
    parquet_flags = {
        folders.is_parquet_file(spark, unquote(uri)) for uri in files[:1] + files[-1:]
    }
    if len(parquet_flags) > 1:
        raise ValueError(f"{path} holds both text and Parquet files")
    return (
        spark.read.parquet(path).select("line")
        if True in parquet_flags
        else text_df.toDF("line")
    )


def with_fields(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Add `n_fields` and one string column per layout field. Missing fields are null."""
    trimmed_expr = "if(endswith(line, ','), trim(TRAILING ',' FROM line), line)"
    # Filters are not pushed through a generator, so each line is split once, not once per filter.
    split_df = lines_df.selectExpr(
        "*", f"explode(array(split({trimmed_expr}, ','))) AS pieces"
    )
    return split_df.selectExpr(
        *lines_df.columns,
        "if(pieces = array(''), 0, size(pieces)) AS n_fields",
        *(
            f"if(n_fields > {position}, get(pieces, {position}), NULL) AS {name}"
            for position, name in enumerate(layout.fields)
        ),
    )


def scan(spark: SparkSession, path: str, layout: ExportLayout) -> DataFrame:
    """Parse every line at `path` into `n_fields` and the layout's named fields."""
    return with_fields(read_lines(spark, path), layout).drop("line")


def scan_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine-field export."""
    return scan(spark, path, SCHEDULE)


def scan_dept_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read the eleven-field export, which includes each class's department."""
    return scan(spark, path, DEPT_SCHEDULE)


def read_export(
    spark: SparkSession, data_dir: str, layout: ExportLayout = SCHEDULE
) -> DataFrame:
    """Read an export's raw lines table from `data_dir` and add the parsed fields."""
    return with_fields(read_table(spark, data_dir, layout.table), layout)
