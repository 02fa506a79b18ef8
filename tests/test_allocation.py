"""Test room allocation against brute force, with whole and partitioned campuses."""

import random
from collections import Counter, defaultdict

import pytest

from chalkline.operators.derive import MEETING_KEYS
from chalkline.plans.allocation import jobs
from tests.support import plain
from tests.support.tables import (
    bag,
    read_tables,
    make_request,
    make_room,
    make_section,
    write_tables,
)


@pytest.fixture(params=["small", "awkward", "awkward in pieces"])
def data_dir(request):
    if request.param.endswith("in pieces"):
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


@pytest.fixture(scope="module")
def results():
    return {}


@pytest.fixture
def run(request, spark, results):
    """Return a job runner that caches collected rows per job, data directory and partition size."""

    def run_cached(job, data_dir):
        key = job, data_dir, "tiny_limits" in request.fixturenames
        if key not in results:
            results[key] = job(spark, data_dir).collect()
        return results[key]

    return run_cached


def meeting_of(row):
    return tuple(row[name] for name in MEETING_KEYS)


def get_meetings_in_known_rooms(tables):
    known_locations = {room["location"] for room in tables["rooms"]}
    meetings = plain.get_meeting_headcounts(tables["sections"])
    return {
        meeting: headcount
        for meeting, headcount in meetings.items()
        if meeting[1] in known_locations
    }


def test_assign_rooms_matches_sequential_assignment(spark, data_dir):
    tables = read_tables(data_dir)
    booked = plain.get_booked_minutes(tables["sections"])
    expected = []
    for req in sorted(
        tables["room_requests"], key=lambda r: (r["requested_at"], r["request_id"])
    ):
        if not plain.is_valid_request(req):
            expected.append((req["request_id"], "invalid", None))
        elif candidates := plain.find_suitable_rooms(req, tables["rooms"], booked):
            booked[req["semester"], candidates[0]] |= plain.week_minutes(
                req["days"], req["time_slot"]
            )
            expected.append((req["request_id"], "granted", candidates[0]))
        else:
            expected.append((req["request_id"], "no_room", None))
    assert bag(jobs.assign_rooms(spark, data_dir)) == Counter(expected)


def test_refusal_reasons_match_brute_force(spark, awkward, awkward_dir):
    status = dict(jobs.assign_rooms(spark, awkward_dir).drop("location").collect())
    published = plain.get_booked_minutes(awkward["sections"])
    no_bookings = plain.get_booked_minutes([])

    def get_refusal_reason(req):
        if plain.find_suitable_rooms(req, awkward["rooms"], published):
            return "too_late"
        if plain.find_suitable_rooms(req, awkward["rooms"], no_bookings):
            return "fully_booked"
        return "too_large"

    refused = [
        req
        for req in awkward["room_requests"]
        if status[req["request_id"]] == "no_room"
    ]
    reasons_df = jobs.request_refusal_reasons(spark, awkward_dir).select(
        "request_id", "reason"
    )
    assert bag(reasons_df) == Counter(
        (req["request_id"], get_refusal_reason(req)) for req in refused
    )
    assert len(set(map(get_refusal_reason, refused))) == 3


def test_equal_capacity_rooms_are_each_assigned_once(spark, tmp_path):
    rooms = [make_room(f"Ash {number:03d}", 20) for number in range(150)]
    sections = [make_section(location=room["location"]) for room in rooms[63::64]]
    requests = [make_request(request_id=number) for number in range(160)]
    data_dir = write_tables(
        tmp_path, rooms=rooms, sections=sections, room_requests=requests
    )
    granted = [
        row.location for row in sorted(jobs.assign_rooms(spark, data_dir).collect())
    ]
    available = [room["location"] for room in rooms if room not in rooms[63::64]]
    assert granted == available + [None] * 12


def test_packing_is_conflict_free_and_first_fit(spark, data_dir):
    meetings = get_meetings_in_known_rooms(read_tables(data_dir))
    packed = jobs.pack_rooms(spark, data_dir).collect()
    assert sorted(map(meeting_of, packed)) == sorted(meetings)
    booked = defaultdict(frozenset)
    for row in sorted(packed, key=lambda row: row.room_no):
        low, high = map(float, row.size_bucket.split("-"))
        assert low <= meetings[meeting_of(row)] <= high
        pool = row.campus, row.semester, row.size_bucket
        minutes = plain.week_minutes(row.days, row.time_slot)
        assert minutes.isdisjoint(booked[pool, row.room_no])
        assert not any(
            minutes.isdisjoint(booked[pool, lower]) for lower in range(1, row.room_no)
        )
        booked[pool, row.room_no] |= minutes


@pytest.mark.parametrize(
    "job", [jobs.pack_rooms, jobs.room_swap_chains, jobs.optimize_timetable]
)
def test_allocation_is_independent_of_row_order(
    run, tmp_path, awkward, awkward_dir, job
):
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in awkward.items()}
    )
    assert Counter(run(job, reversed_dir)) == Counter(run(job, awkward_dir))


@pytest.mark.parametrize("job", [jobs.room_swap_chains, jobs.optimize_timetable])
def test_allocation_is_independent_of_partition_size(request, run, awkward_dir, job):
    baseline = run(job, awkward_dir)
    request.getfixturevalue("tiny_limits")
    partitioned = run(job, awkward_dir)
    assert partitioned is not baseline and Counter(partitioned) == Counter(baseline)


def test_swap_chain_is_used_when_no_large_room_is_free(spark, tmp_path):
    rooms = [
        make_room("Ash 1", 10),
        make_room("Ash 2", 50),
        make_room("Ash 3", 30),
        make_room("Ash 4", 20),
    ]
    rooms += [make_room(f"Elm {number}", 1) for number in range(20_000)]
    sizes = {"Ash 1": 45, "Ash 2": 25, "Ash 3": 15}
    sections = [
        make_section(location=location, enrolled=size)
        for location, size in sizes.items()
    ]
    moves_df = jobs.room_swap_chains(
        spark, write_tables(tmp_path, rooms=rooms, sections=sections)
    )
    assert sorted(
        bag(moves_df.select("step", "location", "new_location", "outcome"))
    ) == [
        (1, "Ash 1", "Ash 2", "swap_chain"),
        (2, "Ash 2", "Ash 3", "swap_chain"),
        (3, "Ash 3", "Ash 4", "swap_chain"),
    ]


def test_two_classes_swap_rooms_and_oversized_class_is_unseated(spark, tmp_path):
    rooms = [make_room("Ash 1", 10), make_room("Ash 2", 50), make_room("Ash 3", 50)]
    sizes = {"Ash 1": 45, "Ash 2": 8, "Ash 3": 51}
    sections = [
        make_section(location=location, enrolled=size)
        for location, size in sizes.items()
    ]
    moves_df = jobs.room_swap_chains(
        spark, write_tables(tmp_path, rooms=rooms, sections=sections)
    )
    assert sorted(bag(moves_df.select("location", "new_location", "outcome"))) == [
        ("Ash 1", "Ash 2", "swap_chain"),
        ("Ash 2", "Ash 1", "swap_chain"),
        ("Ash 3", None, "unseated"),
    ]


def has_move_chain(meeting, capacities, headcounts, assignments, pinned):
    """Return whether a chain of moves, each displacing at most one meeting, can seat `meeting`."""
    minutes = plain.week_minutes(*meeting[2:4])
    others = {other: room for other, room in assignments.items() if other != meeting}
    overlapping = [
        x for x in others if not minutes.isdisjoint(plain.week_minutes(*x[2:4]))
    ]
    for location in (
        x for x, seats in capacities.items() if seats >= max(headcounts[meeting], 1)
    ):
        conflicts = [other for other in overlapping if others[other] == location]
        if not conflicts:
            return True
        if len(conflicts) == 1 and conflicts[0] not in pinned:
            new_assignments = assignments | {meeting: location}
            if has_move_chain(
                conflicts[0],
                capacities,
                headcounts,
                new_assignments,
                pinned | {meeting},
            ):
                return True
    return False


def assert_no_move_chain_remains(rows, tables):
    meetings = get_meetings_in_known_rooms(tables)
    new_locations = {
        meeting_of(row): row.new_location for row in rows if row.new_location
    }
    for row in (row for row in rows if row.outcome == "unseated"):
        campus_rooms = (
            room for room in tables["rooms"] if room["campus"] == row.campus
        )
        capacities = {room["location"]: room["seats"] or 0 for room in campus_rooms}
        campus_meetings = (
            x for x in meetings if x[0] == row.semester and x[1] in capacities
        )
        assignments = {
            meeting: new_locations.get(meeting, meeting[1])
            for meeting in campus_meetings
        }
        assert not has_move_chain(
            meeting_of(row), capacities, meetings, assignments, set(new_locations)
        )


def test_finds_long_swap_chains_on_nearly_full_campuses(spark, tmp_path):
    rng = random.Random(1)
    slots = ["09:00-10:00", "09:30-10:30", "10:00-11:00", "09:00-11:00"]
    rooms = [
        make_room(f"C{x} {n}", 10 * n, f"C{x}") for x in range(60) for n in range(1, 8)
    ]
    sections = [
        make_section(
            location=room["location"], time_slot=rng.choice(slots), enrolled=size
        )
        for room in rooms
        if (size := room["seats"] + rng.choice([-10, -10, -10, -20, 0, 20, 30, -99]))
        > 0
    ]
    # Add a campus where seating the class of 50 moves every other class to the next smaller room.
    rooms += [make_room(f"Ash {n}", 10 * n) for n in range(1, 6)]
    sections += [
        make_section(location=f"Ash {n}", enrolled=10 * (n - 1) or 50)
        for n in range(1, 6)
    ]
    data_dir = write_tables(tmp_path, rooms=rooms, sections=sections)
    rows = jobs.room_swap_chains(spark, data_dir).collect()
    assert {row.step for row in rows} >= {None, 1, 2, 3, 4, 5}
    assert_swaps_are_valid(rows, read_tables(data_dir))
    assert_no_move_chain_remains(rows, read_tables(data_dir))


def test_swaps_are_conflict_free_and_exhaustive(run, data_dir):
    rows = run(jobs.room_swap_chains, data_dir)
    assert_swaps_are_valid(rows, read_tables(data_dir))
    assert_no_move_chain_remains(rows, read_tables(data_dir))


def assert_swaps_are_valid(rows, tables):
    rooms = {room["location"]: room for room in tables["rooms"]}
    meetings = get_meetings_in_known_rooms(tables)
    over_capacity = {
        m for m, size in meetings.items() if size > (rooms[m[1]]["seats"] or 0) > 0
    }
    assert len(set(map(meeting_of, rows))) == len(rows)
    assert over_capacity <= set(map(meeting_of, rows))
    assert {meeting_of(row) for row in rows if row.step in (1, None)} <= over_capacity

    new_locations = {
        meeting_of(row): row.new_location for row in rows if row.new_location
    }
    occupancy = Counter()
    for meeting in meetings:
        room_key = meeting[0], new_locations.get(meeting, meeting[1])
        occupancy.update(
            (room_key, minute) for minute in plain.week_minutes(*meeting[2:4])
        )
    assert new_locations
    for meeting, target in new_locations.items():
        assert rooms[target]["campus"] == rooms[meeting[1]]["campus"]
        assert rooms[target]["seats"] >= meetings[meeting]
        minutes = plain.week_minutes(*meeting[2:4])
        assert {occupancy[(meeting[0], target), minute] for minute in minutes} == {1}


def sum_peak_concurrency(rows, slot_col):
    """Sum the peak number of concurrent meetings over all campuses and semesters."""
    concurrency = defaultdict(Counter)
    for row in rows:
        concurrency[row.campus, row.semester].update(
            plain.week_minutes(row.days, row[slot_col])
        )
    return sum(
        max(minute_counts.values(), default=0) for minute_counts in concurrency.values()
    )


def test_optimized_timetable_is_complete_and_conflict_free(run, data_dir):
    tables = read_tables(data_dir)
    rooms = {room["location"]: room for room in tables["rooms"]}
    rows = run(jobs.optimize_timetable, data_dir)
    class_rows = [row for row in rows if row.request_id is None]
    assert sorted((meeting_of(row), row.students) for row in class_rows) == sorted(
        get_meetings_in_known_rooms(tables).items()
    )
    assert sorted(
        row.request_id for row in rows if row.request_id is not None
    ) == sorted(
        req["request_id"]
        for req in tables["room_requests"]
        if plain.is_valid_request(req)
    )
    booked = defaultdict(frozenset)
    for row in rows:
        assert (row.outcome == "unplaced") == (row.new_location is None)
        if row.new_location:
            target = rooms[row.new_location]
            minutes = plain.week_minutes(row.days, row.new_time_slot)
            assert len(minutes) == len(plain.week_minutes(row.days, row.time_slot))
            assert minutes.isdisjoint(booked[row.semester, row.new_location])
            booked[row.semester, row.new_location] |= minutes
            assert target["campus"] == row.campus
            assert row.missing_seats == max(row.students - target["seats"], 0)
            assert not row.missing_seats or target["seats"] >= (
                rooms[row.location]["seats"] or 0
            )
    for row in (row for row in rows if row.missing_seats):
        duration = len(plain.parse_time_slot(row.time_slot))
        for start in range(8 * 60, 22 * 60 - duration + 1, 30):
            slot = "-".join(
                f"{x // 60:02d}:{x % 60:02d}" for x in (start, start + duration)
            )
            req = row.asDict() | {"seats_needed": row.students, "time_slot": slot}
            assert not plain.find_suitable_rooms(req, tables["rooms"], booked)


def test_all_classes_are_rescheduled_into_only_large_room_on_large_campus(
    spark, tmp_path
):
    rooms = [
        make_room("Gym 1", 100),
        *(make_room(f"Ash {number}", 10) for number in range(20_000)),
    ]
    sections = [
        make_section(location=f"Ash {number}", enrolled=80) for number in range(8)
    ]
    timetable_df = jobs.optimize_timetable(
        spark, write_tables(tmp_path, rooms=rooms, sections=sections)
    )
    assert bag(timetable_df.select("new_location", "missing_seats")) == {
        ("Gym 1", 0): 8
    }


def test_optimized_timetable_reduces_overcrowding_and_peak_concurrency(
    spark, medium_dir
):
    seats = {
        room["location"]: room["seats"] or 0
        for room in read_tables(medium_dir)["rooms"]
    }
    rows = jobs.optimize_timetable(spark, medium_dir).collect()
    class_rows = [row for row in rows if row.request_id is None]
    outcomes = Counter(row.outcome for row in class_rows)
    overfull_before = sum(row.students > seats[row.location] for row in class_rows)
    assert sum(row.missing_seats > 0 for row in class_rows) < overfull_before / 3
    assert sum_peak_concurrency(class_rows, "new_time_slot") < sum_peak_concurrency(
        class_rows, "time_slot"
    )
    assert outcomes["kept"] > 0.7 * len(class_rows) and outcomes[
        "unplaced"
    ] < 0.01 * len(class_rows)
    request_rows = [row for row in rows if row.request_id is not None]
    assert sum(row.outcome != "unplaced" for row in request_rows) > 0.8 * len(
        request_rows
    )


def test_scorecard_matches_timetable_aggregates(spark, run, awkward, awkward_dir):
    seats = {room["location"]: room["seats"] or 0 for room in awkward["rooms"]}
    by_campus_semester = defaultdict(list)
    for row in run(jobs.optimize_timetable, awkward_dir):
        by_campus_semester[row.campus, row.semester].append(row)
    expected = []
    for key, rows in by_campus_semester.items():
        class_rows = [row for row in rows if row.request_id is None]
        outcomes = Counter(row.outcome for row in class_rows)
        moves = [outcomes[name] for name in ("new_room", "new_time", "unplaced")]
        overfull_before = sum(row.students > seats[row.location] for row in class_rows)
        overfull_after = sum(row.missing_seats > 0 for row in class_rows)
        granted = [bool(row.new_location) for row in rows if row.request_id is not None]
        peaks = sum_peak_concurrency(class_rows, "time_slot"), sum_peak_concurrency(
            rows, "new_time_slot"
        )
        request_counts = len(granted), sum(granted)
        expected.append(
            (
                *key,
                len(class_rows),
                *moves,
                overfull_before,
                overfull_after,
                *request_counts,
                *peaks,
            )
        )
    assert bag(jobs.timetable_scorecard(spark, awkward_dir)) == Counter(expected)


def test_classes_displaced_by_closure_compete_for_available_room(spark, tmp_path):
    sections = [
        make_section(course_name=f"Course {size}", enrolled=size)
        for size in (10, 20, 30)
    ]
    rooms = [make_room("Ash 1", 90), make_room("Ash 2", 40)]
    impact_df = jobs.room_closure_impact(
        spark, write_tables(tmp_path, rooms=rooms, sections=sections)
    )
    assert bag(impact_df) == {("North", "Fall 2021", "Ash 1", 3, 2, 30): 1}


def test_closure_impact_matches_sequential_reassignment(spark, data_dir):
    tables = read_tables(data_dir)
    by_room = defaultdict(list)
    expected = Counter()
    campuses = {room["location"]: room["campus"] for room in tables["rooms"]}
    for (semester, location, days, slot, _), size in get_meetings_in_known_rooms(
        tables
    ).items():
        mask = sum(2 ** "MTWRFSU".index(day) for day in plain.parse_weekdays(days))
        by_room[campuses[location], semester, location].append(
            (-size, mask, slot, days)
        )
    published = plain.get_booked_minutes(tables["sections"])
    for (campus, semester, location), meetings in by_room.items():
        booked, unplaced_sizes = published.copy(), []
        for neg_size, _, slot, days in sorted(meetings):
            req = make_request(
                campus=campus, semester=semester, days=days, time_slot=slot
            )
            req["seats_needed"] = max(-neg_size, 1)
            if candidates := plain.find_suitable_rooms(req, tables["rooms"], booked):
                booked[semester, candidates[0]] |= plain.week_minutes(days, slot)
            else:
                unplaced_sizes.append(-neg_size)
        expected[
            campus,
            semester,
            location,
            len(meetings),
            len(unplaced_sizes),
            sum(unplaced_sizes),
        ] += 1
    assert bag(jobs.room_closure_impact(spark, data_dir)) == expected
