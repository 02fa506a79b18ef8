"""Generate a small university dataset with a high rate of edge-case values.

All data is synthetic, including the deliberately corrupted text. Rooms, time slots and names
have low cardinality, so ties, scheduling conflicts and duplicates are frequent.
"""

import random

from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE
from tests.support.tables import make_timestamp, make_room, semester

_CALENDAR = [
    semester(season, year)
    for year in (2019, 2021, 2022)
    for season in ("Spring", "Fall")
]
_CALENDAR.append(semester("Fall", 2023))
_SEAT_CAPACITIES = [10, 19, 20, 20, 30, 30, 45, 60, 100, 140, 220, 300]
_KNOWN_LOCATIONS = [
    f"{hall} {number}" for hall in ("Ash", "Elm", "Oak") for number in range(1, 10)
]

# Column name -> (typical values, edge-case values).
_COLUMN_VALUES = {
    "semester_id": (["1", "2"], ["", None]),
    "semester": (
        [entry["semester"] for entry in _CALENDAR] + ["Fall 2021"] * 4,
        [
            "Fall",
            "Fall ",
            "Fall  2021",
            " Fall 2021",
            "fall 2021",
            "Fall 21",
            "Fall 2021 B",
        ]
        + ["", None],
    ),
    "dept": (["MATH", "MATH", "BIOL", "ARTS"], ["math", " MATH", "Ärzte", "", None]),
    "location": (
        _KNOWN_LOCATIONS[:-2] + ["Ash 1"] * 6 + ["Remote 100"] * 2,
        [
            "ash 1",
            "Asg 1",
            "As 2",
            "Assh 2",
            "Elm 1 East",
            "Elm\t 1",
            " Elm 1",
            "Elm  1",
            "Élm 1",
        ]
        + [
            "Elm",
            "Elm ",
            "Elm arr",
            "Arrow 1",
            "Unknown 1",
            "\tunkwn 1",
            "R25 7",
            "",
            None,
        ],
    ),
    "days": (
        ["M", "W", "MW", "MWF", "TR", "M-W", "MTW", "M-F", "S"],
        [
            "MM",
            "S-U",
            "M-M",
            "F-M",
            "M-WF",
            "MW-F",
            "M-",
            "mwf",
            "M W",
            "TBA",
            "unk",
            "ARR",
        ]
        + ["", None],
    ),
    "time_slot": (
        [
            "08:00-08:50",
            "09:00-10:00",
            "09:00-10:00",
            "09:30-11:00",
            "10:00-10:50",
            "16:59-18:00",
        ],
        [
            "00:00-23:59",
            "07:00-08:01",
            "21:10-22:30",
            "22:15-23:00",
            "12:00-12:01",
            "10:00-09:00",
        ]
        + [
            "09:00-09:00",
            "23:00-24:00",
            "9:00-9:50",
            "09:00-10:00 ",
            "9AM",
            "Unknown",
            "",
            None,
        ],
    ),
    "course_num": (
        [f"{number:03d}" for number in range(60)] + ["000"] * 20,
        ["", None],
    ),
    "course_name": (
        ["Algebra", "Algebra", "Algebra I", "Algebra II", "Botany", "Drama"],
        [
            "algebra",
            " ALGEBRA\t",
            "Algebr",
            "Allgebra",
            "Algèbra",
            "Al🎓ebra",
            "Algebra \t I",
            "A",
        ]
        + [
            "a~b_c",
            '"Music, Early"',
            "xy" * 700,
            "xy" * 350 + "y" + "xy" * 350,
            "",
            None,
        ],
    ),
    "enrolled": (
        [5, 12, 15, 19, 20, 22, 25, 31, 60],
        [0, -3, 1, 139, 219, 220, 2**31 - 1, None],
    ),
    "capacity": ([20, 30, 30, 60], [0, -1, 2**31 - 1, None]),
}
_EDGE_CASE_NUMBERS = [
    "n/a",
    " 12",
    "12.0",
    "+7",
    "007",
    "-0",
    "2147483648",
    "-2147483648",
    "٣",
]


def generate_edge_case_tables(seed):
    """Generate all input tables in the format accepted by `write_tables`."""
    rng = random.Random(seed)
    rooms = [
        make_room(
            name, rng.choice(_SEAT_CAPACITIES), "North" if name < "O" else "South"
        )
        for name in _KNOWN_LOCATIONS
    ]
    rooms += [
        make_room("Elm 1 East", None),
        make_room("Asg 1", 0),
        make_room("ELM 1", 20),
        make_room("Gym", 9, "West"),
    ]
    sections = _classes(rng, 1500)
    export_rows = _classes(rng, 1200)
    return {
        "schedule_lines": _generate_lines(rng, export_rows[:1000], SCHEDULE),
        "dept_schedule_lines": _generate_lines(rng, export_rows[400:], DEPT_SCHEDULE),
        "sections": [
            {"section_id": index, **row} for index, row in enumerate(sections)
        ],
        "section_changes": _generate_changes(rng, sections),
        "rooms": rooms,
        "room_requests": [_generate_request(rng, index) for index in range(400)],
        "semesters": _CALENDAR,
    }


def _random_value(rng, column):
    typical_values, edge_case_values = _COLUMN_VALUES[column]
    return rng.choice(edge_case_values if rng.random() < 0.15 else typical_values)


def _mutate_row(rng, row):
    return row | {
        column: _random_value(rng, column)
        for column in rng.sample(list(_COLUMN_VALUES), 2)
    }


def _classes(rng, n_rows):
    rows = []
    while len(rows) < n_rows:
        if rows and rng.random() < 0.4:
            rows.append(_mutate_row(rng, rng.choice(rows)))
        else:
            rows.append(
                {column: _random_value(rng, column) for column in _COLUMN_VALUES}
            )
    return rows


def _format_line(rng, row, layout):
    fields = ["" if row.get(name) is None else str(row[name]) for name in layout.fields]
    corruption_type = rng.randrange(25)
    if corruption_type == 0:
        fields = fields[: rng.randrange(len(fields))]
    elif corruption_type == 1:
        fields += rng.choice([[""], ["", ""], ["extra"]])
    elif corruption_type == 2:
        fields[rng.choice([-1, -2])] = rng.choice(_EDGE_CASE_NUMBERS)
    return ",".join(fields)


def _generate_lines(rng, rows, layout):
    lines = [_format_line(rng, row, layout) for row in rows] + [
        "",
        ",,,",
        ",".join(layout.fields),
    ]
    files = [lines[index::12] for index in range(12)]
    files += [
        files[0][::-1],
        files[0],
        files[1],
        files[2] + files[2][:1],
        files[2] + files[2][-1:],
    ]
    delivery_times = [
        make_timestamp(rng.choice([-400, 0, 123, 124, 500]), hours=rng.choice([0, 23]))
        for _ in files
    ]
    records = [
        {
            "source_file": f"{index}.csv",
            "delivered_at": delivery_times[index],
            "line": line,
        }
        for index, file in enumerate(files)
        for line in file
    ]
    return [{"line_id": index, **record} for index, record in enumerate(records)]


def _generate_changes(rng, sections):
    changes = []
    for change_id in rng.sample(range(10_000), 700):
        section_id = rng.choice([7, rng.randrange(-20, 150), rng.randrange(-20, 150)])
        changed_at = make_timestamp(
            rng.choice([-900, -1, 0, 13, 14, 15, 400]), hours=rng.choice([0, 0, 5, 23])
        )
        op = rng.choice(["update"] * 6 + ["insert", "delete", "delete", "DELETE"])
        after_image = _mutate_row(rng, sections[section_id]) | {
            "enrolled": _random_value(rng, "enrolled")
        }
        delay = (
            make_timestamp(seconds=rng.choice([0, 3600, 3600.000001, 10**6]))
            - make_timestamp()
        )
        metadata = {
            "change_id": change_id,
            "section_id": section_id,
            "op": op,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
        }
        changes.append(
            metadata
            if op == "delete" and rng.random() < 0.7
            else metadata | after_image
        )
    changes += rng.sample(changes, 80)
    rng.shuffle(changes)
    return changes


def _generate_request(rng, request_id):
    return {
        "request_id": request_id,
        "requested_at": make_timestamp(rng.randrange(30)),
        "campus": rng.choice(["North"] * 12 + ["South"] * 5 + ["West", "north", None]),
        "seats_needed": _random_value(rng, "enrolled"),
        **{
            column: _random_value(rng, column)
            for column in ("semester", "dept", "days", "time_slot")
        },
    }
