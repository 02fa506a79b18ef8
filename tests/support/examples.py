"""Synthetic exports, hand-calculated expected reports, and text file helpers."""

from pathlib import Path

from chalkline.plans.reports import publish

SCHEDULE_LINES = """\
1,Fall 2015,Ash 101,MW,9AM,101,Algebra,10,40
1,Fall 2015,Ash 101,MW,9AM,501,Algebra,5,40
1,Fall 2015,Ash 101,M-W,10AM,102,Botany,20,40
1,Fall 2015,Ash 101,M,11AM,103,Civics,59,60
1,Fall 2015,Ash 101,M,1PM,104,Drama,0,40
1,Fall 2015,Ash 102,M,9AM,105,Ethics,60,80
1,Fall 2015,Elm 1,M,9AM,106,French,19,30
1,Fall 2015,Elm 2,M,9AM,114,Nursing,180,200
2,Fall 2016,Elm 1,TR,9AM,106,French,100,120
3,Spring 2016,Elm 1,F,10AM,107,Geology,220,300
3,Spring 2016,Elm 2,S,Unknown,108,History,30,40
3,Spring 2016,R25 7,F,9AM,109,Italian,140,150
3,Spring 2016,Elm ARR,F,9AM,110,Jazz,30,40
3,Spring 2016,Online,F,9AM,111,Korean,30,40
3,Spring 2016,Elm 1,UNKWN,9AM,112,Latin,30,40
3,Spring 2016,Elm 1,F,9AM,113,"Music, Early",30,40
""".splitlines()

ENROLLMENTS = {
    "Ash 101": [10] * 5 + [20] * 5,
    "Ash 102": [30] * 10,
    "Ash 103": [40] * 10,
    "Ash 104": [1] * 8 + [90, 0],
    "Elm 1": [10] * 9 + [100],
    "Oak 1": [10] * 9 + [-10],
    "Oak 2": [20] * 10,
}
HALL_LINES = [
    f"1,Fall 2015,{location},M,9AM,101,Algebra,{enrolled},500"
    for location, enrollments in ENROLLMENTS.items()
    for enrolled in enrollments
]

DEPT_LINES = """\
x,x,x,x,BIO,Ash 101,MW,9AM,x,10,x
x,x,x,x,BIO,Ash 101,MW,9AM,x,10,x
x,x,x,x,BIO,Ash 102,TR,9AM,x,20,x
x,x,x,x,BIO,R25 7,F,9AM,x,0,x
x,x,x,x,CSE,Elm 1,F,9AM,x,219
x,x,x,x,CSE,Elm 1,F,9AM,x,-1,x
x,x,x,x,CSE,Elm 1,F,9AM,x, 30,x
x,x,x,x,CSE,Elm 1,ARR,9AM,x,30,x
x,x,x,x,CSE,Elm 1,F,9AM,x,30,x,x
""".splitlines()

INPUTS = dict.fromkeys(publish.REPORTS, SCHEDULE_LINES) | {
    "utilization_by_hall": HALL_LINES,
    "size_share_by_dept": DEPT_LINES,
}
EXPECTED = {
    "room_usage_by_semester_day": [
        "Fall 2015~M\t0001~Ash 102~0004~Ash 101~0002",
        "Fall 2015~T\t0001~Ash 101~0001~Ash 101~0001",
        "Fall 2015~W\t0002~Ash 101~0002~Ash 101~0002",
        "Fall 2016~R\t0001~Elm 1~0001~Elm 1~0001",
        "Fall 2016~T\t0001~Elm 1~0001~Elm 1~0001",
        "Spring 2016~F\t0001~Elm 1~0001~Elm 1~0001",
        "Spring 2016~S\t0001~Elm 2~0001~Elm 2~0001",
    ],
    "slot_usage_by_season": [
        "Fall\t0001~11AM~0007~9AM~0003",
        "Spring\t0001~10AM~0001~10AM~0001",
    ],
    "utilization_by_hall": [
        "Ash\t0075_101_0100_102_0087",
        "Elm\t0019_1_0019_1_0019",
        "Oak\t0080_1_0100_2_0090",
    ],
    "size_share_by_dept": ["BIO~025\t020-059", "BIO~050\t000-019", "CSE~100\t180-219"],
    "size_share_by_year": [
        "2015~060-099\t012",
        "2015~180-219\t012",
        "2015~220-Inf\t012",
        "2015~020-059\t025",
        "2015~000-019\t037",
        "2016~100-139\t033",
        "2016~140-179\t033",
        "2016~220-Inf\t033",
    ],
}


def write_text(path, lines, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def read_text(output_dir):
    text = "".join(
        part.read_text("utf-8") for part in sorted(Path(output_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]
