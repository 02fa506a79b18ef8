"""Tests for warehouse tables with incremental loads, duplicate input and interrupted runs."""

import pytest

from chalkline.plans.enrollment.jobs import dashboard_cube
from chalkline.plans.warehouse import current, jobs, loading
from chalkline.sources.stored import KeyedTable
from tests.support.duck import assert_matches_sql_definition, query
from tests.support.tables import make_timestamp, bag, make_raw_line, write_tables


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def with_only(tmp_path_factory, awkward):
    """Return a function that writes the edge-case tables with one table limited to a slice."""

    def write_sliced_tables(table_name, row_slice):
        tables = awkward | {table_name: awkward[table_name][row_slice]}
        return write_tables(tmp_path_factory.mktemp("part"), **tables)

    return write_sliced_tables


def test_reloading_lines_adds_no_duplicates(
    spark, output, with_only, awkward, awkward_dir
):
    jobs.load_schedule_table(spark, with_only("schedule_lines", slice(400)), output)
    jobs.load_schedule_table(spark, awkward_dir, output)
    result_df = jobs.load_schedule_table(spark, awkward_dir, output)
    assert_matches_sql_definition(
        result_df.toArrow(), "load_schedule_table", awkward_dir
    )

    table = loading.schedule_table(spark, output)
    quarantined_rows = loading.read_quarantined_lines(table).collect()
    lines_by_id = {
        row["line_id"]: (row["line"], row["source_file"])
        for row in awkward["schedule_lines"]
    }
    assert all(
        lines_by_id[row.line_id] == (row.line, row.source_file)
        for row in quarantined_rows
    )
    assert len(quarantined_rows) + loading.read_loaded_lines(table).count() == len(
        lines_by_id
    )
    assert any("/year=2021/" in path for path in table.read().inputFiles())


def test_change_merge_is_order_independent_and_idempotent(
    spark, output, with_only, awkward_dir
):
    for row_slice in [slice(300, None), slice(350), slice(100, 500)]:
        result_df = jobs.apply_section_changes(
            spark, with_only("section_changes", row_slice), output
        )
    assert_matches_sql_definition(
        result_df.toArrow(), "apply_section_changes", awkward_dir
    )
    labels = current.sections_table(spark, output).labels()
    jobs.apply_section_changes(spark, awkward_dir, output)
    assert current.sections_table(spark, output).labels() == labels


def test_room_loads_refresh_incrementally_from_change_feed(
    spark, output, with_only, awkward_dir
):
    jobs.refresh_room_loads(spark, with_only("section_changes", slice(300)), output)
    changed_df = jobs.refresh_room_loads(spark, awkward_dir, output)
    assert_matches_sql_definition(
        changed_df.toArrow(), "refresh_room_loads", awkward_dir
    )
    table = current.room_loads_table(spark, output)
    assert sorted(bag(table.read()).elements()) == query(
        awkward_dir,
        """SELECT semester, location, count(*), sum(greatest(enrolled, 0)) FROM current_sections
        WHERE semester IS NOT NULL AND location IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    n_written = table.updates().count()
    jobs.refresh_room_loads(spark, awkward_dir, output)
    assert table.updates().count() == n_written


def test_room_totals_resume_from_first_uncommitted_year(
    spark, output, awkward_dir, monkeypatch
):
    original_accumulate = KeyedTable.accumulate

    def fail_on_second_batch(table, *args):
        if table.labels():
            raise InterruptedError
        original_accumulate(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "accumulate", fail_on_second_batch)
        jobs.incremental_room_utilization(spark, awkward_dir, output)
    for _ in range(2):
        result_df = jobs.incremental_room_utilization(spark, awkward_dir, output)
        assert_matches_sql_definition(
            result_df.toArrow(), "incremental_room_utilization", awkward_dir
        )


def test_room_totals_handle_partial_late_and_duplicate_batches(
    spark, output, tmp_path_factory
):
    def make_lines(count, enrolled, day):
        line = f"1,Fall 2021,Ash 1,M,9AM,101,Algebra,{enrolled},40"
        return [
            make_raw_line(line, delivered_at=make_timestamp(day)) for _ in range(count)
        ]

    first_batch = make_lines(6, 20, day=0)
    rest_of_year = make_lines(6, 20, day=0)
    next_year = make_lines(1, 20, day=200)
    late_batch = make_lines(1, 40, day=-400)
    for batch in [
        first_batch,
        first_batch + rest_of_year + next_year,
        late_batch,
        first_batch,
    ]:
        data_dir = write_tables(tmp_path_factory.mktemp("lines"), schedule_lines=batch)
        result_df = jobs.incremental_room_utilization(spark, data_dir, output)
    assert sorted(bag(result_df.drop("hall", "room")).elements()) == [
        (2020, 40, 1, 40, None),
        (2021, 280, 13, 40, 53),
        (2022, 300, 14, 40, 53),
    ]


def test_room_totals_from_overlapping_batches_match_full_load(
    spark, output, with_only, awkward_dir
):
    for row_slice in [slice(0, None, 3), slice(700), slice(500, None)]:
        result_df = jobs.incremental_room_utilization(
            spark, with_only("schedule_lines", row_slice), output
        )
    assert_matches_sql_definition(
        result_df.toArrow(), "incremental_room_utilization", awkward_dir
    )


def test_dashboard_extract_overwrites_previous_output(
    spark, output, small_dir, awkward_dir
):
    dashboard_cube(spark, small_dir, output)
    result_df = dashboard_cube(spark, awkward_dir, output)
    assert_matches_sql_definition(result_df.toArrow(), "dashboard_cube", awkward_dir)
