"""Read and write reports as directories of sorted `key<TAB>value` UTF-8 text lines."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from chalkline.functions.text import zero_pad
from chalkline.sources.folders import SUCCESS_MARKER_OPTIONS


@dataclass(frozen=True)
class TextLayout:
    """A report's line template and sort columns.

    In the template, `{room}` is replaced with that column's value, and `{count:4}` with a number
    zero-padded to at least four characters. Values are not escaped.
    """

    template: str
    order: tuple[str, ...]

    def line(self) -> Column:
        """Return an expression that formats a row as a line of text."""
        parts = []
        for literal, name, width, _ in Formatter().parse(self.template):
            if literal:
                parts.append(lit(literal))
            if name:
                parts.append(zero_pad(name, int(width)) if width else col(name))
        return concat_ws("", *parts)


def write_report_text(df: DataFrame, path: str, layout: TextLayout) -> None:
    """Write a report to a new directory, globally sorted across files in file name order."""
    lines_df = df.orderBy(*layout.order).select(layout.line())
    lines_df.write.mode("errorifexists").options(**SUCCESS_MARKER_OPTIONS).text(path)


def read_report_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read report directories into `report` (the directory name), `place` and `line` columns.

    Sorting a report by `place` restores the order in which it was written.
    """
    return spark.read.text(list(paths)).selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS report",
        "struct(_metadata.file_name, _metadata.file_block_start,"
        " monotonically_increasing_id() AS row_no) AS place",
        "value AS line",
    )
