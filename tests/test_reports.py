"""End-to-end tests of the five text reports against hand-computed results."""

from pathlib import Path

import pytest

from chalkline.plans.reports import publish, sizes, usage, utilization
from chalkline.plans.reports.shared import SharedExports
from chalkline.sources.exports import (
    DEPT_SCHEDULE,
    SCHEDULE,
    read_lines,
    scan_dept_schedule,
    scan_schedule,
    with_fields,
)
from tests.support.duck import assert_matches_sql_definition
from tests.support.examples import (
    DEPT_LINES,
    EXPECTED,
    HALL_LINES,
    INPUTS,
    SCHEDULE_LINES,
    read_text,
    write_text,
)
from tests.support.tables import (
    bag,
    make_raw_line,
    create_dataframe,
    make_section,
    split_lines,
)


@pytest.mark.parametrize("name", publish.REPORTS)
def test_report_text(spark, tmp_path, name):
    source = write_text(tmp_path / "in.csv", INPUTS[name])
    publish.run_report(spark, name, source, f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == EXPECTED[name]


@pytest.mark.parametrize(
    "name", sorted(publish.REPORTS.keys() - {"utilization_by_hall"})
)
def test_duplicate_input_does_not_change_report(spark, tmp_path, name):
    write_text(tmp_path / "in" / "first.csv", INPUTS[name])
    write_text(tmp_path / "in" / "again.csv", INPUTS[name][::-1], "\r\n")
    publish.run_report(spark, name, f"{tmp_path}/in", f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == EXPECTED[name]


def test_report_rejects_existing_output_directory(spark, tmp_path):
    source = write_text(tmp_path / "in.csv", SCHEDULE_LINES)
    with pytest.raises(FileExistsError):
        publish.run_report(spark, "size_share_by_year", source, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["in.csv"]


def test_hall_report_logs_malformed_lines(spark, tmp_path):
    # Synthetic bad input: truncated lines, an invalid number, and intentionally skipped lines.
    malformed = dict.fromkeys(["", "1,F,Ash"], "missing_field")
    malformed["1,F,A 1,M,9,1,X,n/a,9"] = "bad_number"
    skipped = [
        "1,F,Arr",
        "1,F,Ash,M,9,1,X",
        "1,F,A 1,M,9,1,X,Y,n/a,9",
        "1,F,A 1,M,9,1,X,0,9",
    ]
    source = write_text(tmp_path / "in.csv", [*HALL_LINES, *malformed, *skipped])
    publish.run_report(spark, "utilization_by_hall", source, f"{tmp_path}/out")
    log_df = spark.read.parquet(publish.malformed_log_path(f"{tmp_path}/out"))
    assert dict(log_df.collect()) == malformed
    assert read_text(tmp_path / "out") == EXPECTED["utilization_by_hall"]


@pytest.mark.parametrize("options", [{}, {"basis": "capacity", "min_rows": 1}])
def test_hall_report_and_malformed_log_share_one_scan(
    spark, tmp_path, awkward, options
):
    source = write_text(
        tmp_path / "in.csv", [row["line"] for row in awkward["schedule_lines"]]
    )
    lines_df = with_fields(read_lines(spark, source), SCHEDULE)
    expected_report = bag(utilization.utilization_by_hall(lines_df, **options))
    expected_log = bag(utilization.malformed_rows(lines_df))
    result_dfs = utilization.utilization_with_log(lines_df, **options)
    write_text(tmp_path / "in.csv", [])
    assert list(map(bag, result_dfs)) == [expected_report, expected_log]
    assert expected_report and max(expected_log.values()) > 1


def test_scans_keep_every_line_and_count_its_fields(spark, tmp_path):
    lines = ["a,b,,,", "a,,c", ",a", 'a,"b,c"', "", ",,", "x," * 12]
    source = write_text(tmp_path / "in.csv", lines)
    assert list(map(tuple, scan_schedule(spark, source).collect())) == [
        (2, "a", "b", *[None] * 7),
        (3, "a", "", "c", *[None] * 6),
        (2, "", "a", *[None] * 7),
        (3, "a", '"b', 'c"', *[None] * 6),
        (0, *[None] * 9),
        (0, *[None] * 9),
        (12, *["x"] * 9),
    ]
    assert scan_dept_schedule(spark, source).columns == [
        "n_fields",
        *DEPT_SCHEDULE.fields,
    ]


def test_input_format_is_detected_from_content_not_file_name(spark, tmp_path):
    parquet_path = f"{tmp_path}/delivered lines+100%"
    create_dataframe(spark, "schedule_lines", [make_raw_line("a,b")]).write.parquet(
        parquet_path
    )
    assert bag(read_lines(spark, parquet_path)) == {("a,b",): 1}
    text_path = write_text(tmp_path / "lines.parquet", ["PAR1,Fall 2021,Ash 1"])
    assert bag(read_lines(spark, text_path)) == {("PAR1,Fall 2021,Ash 1",): 1}
    write_text(Path(parquet_path, "z.csv"), ["c,d"])
    with pytest.raises(ValueError, match="both text and Parquet"):
        read_lines(spark, parquet_path)


def test_shared_exports_do_not_reread_source_after_first_report(spark, tmp_path):
    source = write_text(tmp_path / "in.csv", [*SCHEDULE_LINES, *HALL_LINES])
    names = [name for name in publish.REPORTS if name != "size_share_by_dept"]
    expected = [
        bag(publish.REPORTS[name].plan(scan_schedule(spark, source))) for name in names
    ]
    exports = SharedExports(spark, source, "unused")
    exports.malformed_rows()
    write_text(tmp_path / "in.csv", [])
    assert [bag(exports.report(name)) for name in names] == expected


def test_room_usage_supports_averaging_over_rooms(spark):
    lines_df = split_lines(spark, SCHEDULE_LINES)
    report_df = usage.room_usage_by_semester_day(lines_df, distinct_mean=False)
    assert (
        report_df.where("semester = 'Fall 2015' AND day = 'M'").first().avg_meetings
        == 1
    )


def test_size_share_supports_keep_ties_and_zero_bucket(spark):
    lines_df = split_lines(spark, DEPT_LINES[:4], DEPT_SCHEDULE)
    with_ties_df = sizes.size_share_by_dept(lines_df, keep_ties=True).drop("dept")
    assert set(bag(with_ties_df)) == {(25, "020-059"), (25, "220-Inf"), (50, "000-019")}
    zero_as_small_df = sizes.size_share_by_dept(lines_df, zero_bucket="000-019").drop(
        "dept"
    )
    assert set(bag(zero_as_small_df)) == {(25, "020-059"), (75, "000-019")}


def test_utilization_can_be_measured_against_capacity(spark):
    report_df = utilization.utilization_by_hall(
        split_lines(spark, HALL_LINES), basis="capacity"
    )
    assert tuple(report_df.where("hall = 'Ash'").first()) == (
        "Ash",
        3,
        "101",
        8,
        "103",
        5,
    )


def test_reports_treat_nulls_in_typed_tables_as_missing_fields(spark):
    rows = [
        make_section(),
        make_section(enrolled=20),
        make_section(enrolled=None),
        make_section(days=None),
    ]
    shares_df = sizes.size_share_by_year(create_dataframe(spark, "sections", rows))
    assert set(bag(shares_df)) == {("2021", "000-019", 50), ("2021", "020-059", 50)}


def test_failed_run_resumes_without_rewriting_reports(
    spark, tmp_path, awkward, awkward_dir
):
    def write_export(name):
        return write_text(
            tmp_path / f"{name}.csv", [row["line"] for row in awkward[name]]
        )

    inputs = write_export("schedule_lines"), f"{tmp_path}/dept_schedule_lines.csv"
    output = tmp_path / "out"
    with pytest.raises(ExceptionGroup, match="failed reports: size_share_by_dept"):
        publish.run_all_reports(spark, *inputs, str(output))
    with pytest.raises(FileExistsError):
        publish.run_all_reports(spark, *inputs, str(output))

    write_export("dept_schedule_lines")
    (output / "utilization_by_hall" / "_SUCCESS").unlink()
    completed_files = sorted((output / "slot_usage_by_season").iterdir())
    lines_df = publish.run_all_reports(spark, *inputs, str(output), resume=True)
    assert sorted((output / "slot_usage_by_season").iterdir()) == completed_files
    assert_matches_sql_definition(lines_df.toArrow(), "run_all_reports", awkward_dir)


def test_report_line_numbers_continue_across_part_files(spark, tmp_path, tiny_limits):
    lines = [f"line {i * 7 % 100}" for i in range(100)]
    for i, part in enumerate([lines[:3], lines[3:70], [], lines[70:]]):
        write_text(tmp_path / "long" / f"part-{i:05d}.txt", part)
    numbered_df = publish.read_reports(spark, f"{tmp_path}/long")
    assert sorted(bag(numbered_df)) == [
        ("long", *entry) for entry in enumerate(lines, 1)
    ]
