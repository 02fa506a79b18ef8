"""Helpers for building small input tables from lists of dictionaries."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chalkline.sources.exports import SCHEDULE, with_fields
from chalkline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(10**6)


def make_timestamp(day=0, **timedelta_kwargs):
    return datetime(2021, 8, 30, tzinfo=UTC) + timedelta(days=day, **timedelta_kwargs)


def make_section(**overrides):
    return {
        "section_id": next(_ids),
        "semester_id": "1",
        "semester": "Fall 2021",
        "dept": "MATH",
        "location": "Ash 1",
        "days": "M",
        "time_slot": "09:00-10:00",
        "course_num": "101",
        "course_name": "Algebra",
        "enrolled": 10,
        "capacity": 30,
    } | overrides


def make_change(section_id, day, op="update", **overrides):
    metadata = {
        "change_id": next(_ids),
        "op": op,
        "changed_at": make_timestamp(day),
        "received_at": make_timestamp(day),
    }
    return make_section(section_id=section_id) | metadata | overrides


def make_room(location, seats, campus="North"):
    room_type = "lecture" if (seats or 0) >= 100 else None
    return {
        "location": location,
        "campus": campus,
        "seats": seats,
        "room_type": room_type,
    }


def make_request(**overrides):
    return {
        "request_id": next(_ids),
        "requested_at": make_timestamp(),
        "semester": "Fall 2021",
        "campus": "North",
        "days": "M",
        "time_slot": "09:00-10:00",
        "seats_needed": 10,
    } | overrides


def semester(season, year):
    starts_on = date(year, 8, 30) if season == "Fall" else date(year, 2, 1)
    return {
        "semester": f"{season} {year}",
        "semester_id": f"{year}{season[0]}",
        "season": season,
        "calendar_year": year,
        "starts_on": starts_on,
        "ends_on": starts_on + timedelta(weeks=15),
    }


def make_raw_line(line, **overrides):
    row = {
        "line_id": next(_ids),
        "source_file": "a.csv",
        "delivered_at": make_timestamp(),
        "line": line,
    }
    return row | overrides


def _to_arrow_table(name, rows):
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def create_dataframe(spark, name, rows):
    """Create a DataFrame from `rows` using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def split_lines(spark, lines, layout=SCHEDULE):
    return with_fields(
        create_dataframe(spark, layout.table, [make_raw_line(line) for line in lines]),
        layout,
    )


def append_parquet_file(data_dir, name, rows):
    """Append one Parquet file to a table to simulate an incoming batch."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows), table_dir / f"part-{next(_ids)}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write each table to `data_dir` as two Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for file_index in range(2):
            append_parquet_file(data_dir, name, tables.get(name, [])[file_index::2])
    return str(data_dir)


def read_tables(data_dir):
    """Read all tables from `data_dir` into the format accepted by `write_tables`."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def bag(rows):
    """Collect a DataFrame into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect()))
