"""Tests for streaming jobs with out-of-order batches, restarts and replays."""

import random

import pytest
from chalkline.sources.tables import stream_table
from chalkline.streaming import edits, jobs
from tests.support.duck import assert_matches_sql_definition
from tests.support.tables import append_parquet_file, bag, make_change, make_raw_line

STREAMING_TABLES = [
    "schedule_lines",
    "dept_schedule_lines",
    "section_changes",
    "room_requests",
]


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after its output was written."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / filename).unlink()


def test_running_stream_processes_one_file_per_batch(spark, tmp_path, awkward_dir):
    changes_df = stream_table(spark, awkward_dir, "section_changes", files_per_batch=1)
    query = edits.start_change_activity_stream(
        changes_df, str(tmp_path), every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    table = edits.change_activity_table(spark, str(tmp_path))
    assert table.labels() == ["batch-0", "batch-1"]
    assert_matches_sql_definition(
        table.read().toArrow(), "stream_change_activity", awkward_dir
    )


def test_late_changes_split_and_retract_alerts(spark, tmp_path):
    def process_changes(*enrollment_changes):
        rows = [
            make_change(1, day, change_id=day, enrolled=size)
            for day, size in enrollment_changes
        ]
        append_parquet_file(tmp_path, "section_changes", rows)
        alerts_df = jobs.stream_capacity_alerts(spark, str(tmp_path), f"{tmp_path}/out")
        return sorted(
            bag(
                alerts_df.selectExpr(
                    "change_id", "cleared_at IS NOT NULL", "max_excess"
                )
            )
        )

    assert process_changes((2, 31), (4, 35)) == [(2, False, 5)]
    assert process_changes((3, 30)) == [(2, True, 1), (4, False, 5)]
    assert process_changes((1, 32)) == [(1, True, 2), (4, False, 5)]


def corrupt_files(files):
    """Overwrite stored files with invalid bytes so that any batch reading them fails."""
    assert files
    for path in files:
        path.write_bytes(b"?" * path.stat().st_size)


def test_in_order_changes_extend_and_clear_alert_without_reading_log(spark, tmp_path):
    for day, size in enumerate([35, 31, 30, 33], 1):
        append_parquet_file(
            tmp_path,
            "section_changes",
            [make_change(1, day, change_id=day, enrolled=size)],
        )
        alerts_df = jobs.stream_capacity_alerts(spark, str(tmp_path), f"{tmp_path}/out")
        corrupt_files(list(tmp_path.glob("out/edits/**/*.parquet")))
    result_df = alerts_df.selectExpr(
        "change_id", "cleared_at IS NOT NULL", "max_excess"
    )
    assert sorted(bag(result_df)) == [(1, True, 5), (4, False, 3)]


def test_batch_does_not_read_room_counts_for_unchanged_semesters(spark, tmp_path):
    def process_batch(*semester_rooms):
        lines = [
            make_raw_line(f"1,{semester_room},M,9AM,101,Algebra,9,9")
            for semester_room in semester_rooms
        ]
        append_parquet_file(tmp_path, "schedule_lines", lines)
        return jobs.stream_room_usage(spark, str(tmp_path), f"{tmp_path}/out")

    process_batch(*(f"Fall 2020,Ash {room_number}" for room_number in range(2000)))
    corrupt_files(list(tmp_path.glob("out/room_days/**/*.parquet")))
    report_df = process_batch("Fall 2021,Elm 1", "Fall 2021,Elm 1", "Fall 2020,Ash 0")
    max_meetings_df = report_df.select("semester", "max_meetings")
    assert sorted(max_meetings_df.collect()) == [("Fall 2020", 1), ("Fall 2021", 1)]
