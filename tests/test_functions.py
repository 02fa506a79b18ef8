"""Test the column functions that parse and normalize individual values."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

from chalkline.functions import dates, places, sizes, text, week
from chalkline.operators.derive import explode_days
from chalkline.sources.exports import SCHEDULE
from tests.support import plain
from tests.support.tables import bag, split_lines


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected):
        input_df = spark.range(1).select(explode(lit(list(expected))).alias("x"))
        assert dict(input_df.select("x", expression).collect()) == expected

    return assert_evaluates_to


def test_day_letters_preserves_lists_and_expands_ranges(check):
    lists = {"MWF": "MWF", "MM": "MM", "M W": "M W", "TBA": "TBA", "": ""}
    ranges = {"M-F": "MTWRF", "S-U": "SU", "M-M": "M", "M-WF": "MTW", "MTW-F": "MTW"}
    malformed = dict.fromkeys(["F-M", "M-", "-", "X-F", "M-X", "m-f", "MW-F"], "")
    check(week.day_letters("x"), lists | ranges | malformed)


def test_weekdays_are_parsed_strictly(check):
    masks = {
        "M": 0b1,
        "FWM": 0b10101,
        "MM": 0b1,
        "T-R": 0b1110,
        "M-U": 0b1111111,
        "U-U": 0b1000000,
    }
    invalid = dict.fromkeys(["TBA", "mwf", "M-WF", "F-M", "M\n", "", None])
    check(when(week.has_weekdays("x"), week.weekday_mask("x")), masks | invalid)


def test_time_slots_round_trip_through_minutes(check):
    valid = ["00:00-23:59", "09:05-09:06", "19:30-21:10"]
    invalid = ["09:00-09:00", "10:00-09:00", "23:00-24:00", "9:00-9:50", "09:00-09:60"]
    invalid += ["09:00-10:00\n", " 09:00-10:00", "+9:00-10:00", "9AM", "", None]
    formatted = week.format_time_slot(week.slot_start("x"), week.slot_end("x"))
    check(
        when(week.is_timed("x"), formatted),
        dict(zip(valid, valid)) | dict.fromkeys(invalid),
    )


def test_hall_and_room_are_first_two_tokens(check):
    with_room = {
        "Ash 101": ["Ash", "101"],
        "Ash Hall 101": ["Ash", "Hall"],
        " Ash 101": ["", "Ash"],
        "Ash ARRAY": ["Ash", "ARRAY"],
        "\tAsh\t \t1\x00": ["Ash", "1"],
    }
    without_room = [
        "Ash",
        "Ash ",
        "",
        "Ash arr",
        "Ash \tArR\t 1",
        "Ash  101",
        "Ash \t",
        "Ash\t1",
        None,
    ]
    hall_and_room = when(
        places.has_room("x"), array(places.extract_hall("x"), places.extract_room("x"))
    )
    check(hall_and_room, with_room | dict.fromkeys(without_room))


def test_season_and_year_are_extracted_without_validation(check):
    expected = {
        "Fall 2021": ["Fall", "2021"],
        "Fall 21 B": ["Fall", "21"],
        "Fall  2021": ["Fall", ""],
        " Fall": ["", "Fall"],
        "Fall  ": ["Fall", None],
        "": ["", None],
    }
    check(array(dates.season("x"), dates.year("x")), expected)


def test_parse_int_accepts_sign_and_rejects_whitespace_and_overflow(check):
    valid = {
        "7": 7,
        "+7": 7,
        "-7": -7,
        "007": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid = [
        " 7",
        "7 ",
        "7\n",
        "7\x7f",
        "7.0",
        "7.",
        "1e3",
        "+",
        "",
        "2147483648",
        "٣",
        None,
    ]
    check(text.parse_int("x"), valid | dict.fromkeys(invalid))


def test_placeholders_match_by_prefix_ignoring_case_and_padding(check):
    matches = dict.fromkeys(["ARR", "Arrow 1", " \tunkwn", "\x00aRr"], True)
    non_matches = dict.fromkeys(["Unknown", "Ash ARR", " ARR", "AR", ""], False)
    check(text.has_placeholder("x", ["UNKW", "ARR"]), matches | non_matches)


def test_size_bucket_bounds_are_inclusive(check):
    expected = {
        -1: None,
        0: "000-019",
        1: "000-019",
        19: "000-019",
        220: "220-Inf",
        None: None,
    }
    for low in range(20, 220, 40):
        expected |= dict.fromkeys([low, low + 39], f"{low:03d}-{low + 39:03d}")
    check(sizes.size_bucket("x"), expected)


def test_zero_pad_does_not_truncate(check):
    check(text.zero_pad("x", 4), {7: "0007", -5: "-005", 12345: "12345"})


def test_normalize_course_name_preserves_non_ascii_letters(check):
    check(
        text.normalize_course_name("x"),
        {" Intro \t TO  Art\t": "intro to art", "ÄRZTE": "Ärzte"},
    )


@pytest.fixture(scope="module")
def noise():
    """Generate random strings from tokens that exercise the parsing rules."""
    tokens = [
        *"MWFUm--,,,   \t\n\x00+07",
        "arr",
        "ARR",
        "Unk",
        "r25",
        "é",
        "🎓",
        "\xa0",
        "\x85",
    ]
    rng = random.Random(0)
    return sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(20_000)}
    )


def test_parsing_matches_python_reference_on_fuzzed_input(spark, noise):
    parsed_df = split_lines(spark, noise).select(
        "line",
        F.slice(array(*SCHEDULE.fields), 1, "n_fields"),
        array(dates.season("line"), dates.year("line")),
        when(
            places.has_room("line"),
            array(places.extract_hall("line"), places.extract_room("line")),
        ),
        text.has_placeholder("line", ["UNK", "ARR", "R25"]),
        text.parse_int("line"),
        when(week.has_weekdays("line"), week.weekday_mask("line")).otherwise(0),
    )
    for line, *actual in parsed_df.collect():
        season, *rest = plain.fields(line, " ") or [""]
        assert actual == [
            plain.fields(line),
            [season, rest[0] if rest else None],
            plain.split_location(line),
            plain.has_placeholder(line, "UNK", "ARR", "R25"),
            plain.integer(line),
            sum(
                1 << week.WEEKDAY_LETTERS.index(day)
                for day in plain.parse_weekdays(line)
            ),
        ], line


def test_explode_days_returns_one_row_per_day_letter(spark, noise):
    days_df = explode_days(split_lines(spark, noise).selectExpr("line AS days"))
    assert bag(days_df) == Counter(
        (code, day) for code in noise for day in plain.expand_day_range(code)
    )
