"""Test seat-hour utilization against hand-calculated values."""

import pytest

from chalkline.plans.occupancy import jobs
from tests.support.tables import make_room, make_section, semester, write_tables

# Each case is a separate campus with one 20-seat room, giving 20 * 70 seat hours per week.
CASES = {
    "Weekend": ([("SU", "08:00-22:00", 20)], (0, None, 0)),
    "Evening": ([("MW", "21:00-23:00", 10)], (2, 0.5, 20 / 1400)),
    "Shared": (
        [("M", "09:00-11:00", 15), ("M", "10:00-12:00", 15)],
        (3, 50 / 60, 50 / 1400),
    ),
    "Double": ([("M-F", "07:00-23:00", 20), ("M-F", "08:00-22:00", 20)], (70, 1, 1)),
}


def test_seat_hours_exclude_closed_hours_and_are_not_double_counted(spark, tmp_path):
    sections = [
        make_section(
            location=f"{name} 1", days=days, time_slot=time_slot, enrolled=enrolled
        )
        for name, (meetings, _) in CASES.items()
        for days, time_slot, enrolled in meetings
    ]
    rooms = [make_room(f"{name} 1", 20, name) for name in CASES]
    calendar = [semester("Fall", 2021)]
    data_dir = write_tables(
        tmp_path, sections=sections, rooms=rooms, semesters=calendar
    )
    rows = jobs.seat_hour_utilization(spark, data_dir).collect()
    metrics = {row.campus: row[-3:] for row in rows}
    assert metrics == {
        name: pytest.approx(expected) for name, (_, expected) in CASES.items()
    }


def test_utilization_stays_between_zero_and_one_with_overcrowded_rooms(
    spark, awkward_dir
):
    rows = jobs.seat_hour_utilization(spark, awkward_dir).collect()
    assert rows and all(
        0 <= row.utilization <= (row.seat_fill or 0) <= 1 for row in rows
    )
