"""Test the operators that avoid data skew and all-pairs joins against naive implementations."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count_if, isnull, lag, lead, row_number

from chalkline.catalog import JOBS
from chalkline.operators.components import find_connected_components
from chalkline.operators.matching import with_one_edit_neighbours
from chalkline.operators.ordered import OrderedGroups
from chalkline.operators.summaries import order_by_group_metric
from tests.support.duck import assert_matches_sql_definition
from tests.support.tables import bag


def test_split_hot_groups_match_window_functions(spark, tiny_limits):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key",
        "hash(id) AS turn",
        "nullif(id % 4, 0) AS value",
    )
    groups = OrderedGroups.of(df, ["key"], ["turn"])
    assert groups.has_hot_groups
    actual = (
        groups.with_row_number("number")
        .with_running_count("n_null", isnull("value"))
        .with_previous("before", col("value"))
        .with_next("after", col("value"))
    )
    window = Window.partitionBy("key").orderBy("turn")
    window_exprs = [
        row_number(),
        count_if(isnull("value")),
        lag("value"),
        lead("value"),
    ]
    assert bag(actual.rows) == bag(
        df.select("*", *(column.over(window) for column in window_exprs))
    )


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_one_edit_neighbours_match_brute_force(spark):
    rng = random.Random(0)
    short = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("ab🎓", repeat=size)
    ]
    long = ["a" * 90 + middle + "b" * 60 for middle in short[:40]]
    texts = [
        (group, text) for group in "xy" for text in short + long if rng.random() < 0.7
    ]
    rows = [(*text, rng.randrange(1, 4), f"{rng.random()}") for text in texts]
    input_df = spark.createDataFrame(rows, ["g", "text", "weight", "label"])
    result_df = with_one_edit_neighbours(input_df, ["g"])
    assert result_df.count() == len(rows)
    for row in result_df.collect():
        neighbours = [
            other
            for other in rows
            if other[0] == row.g and is_one_edit_apart(other[1], row.text)
        ]
        assert row.near_weight == sum(other[2] for other in neighbours)
        assert row.near_label == min((other[3] for other in neighbours), default=None)


def test_connected_components_handles_long_chains_and_large_stars(spark, tiny_limits):
    chain = [(f"chain {n}", member) for n in range(100, 299) for member in (n, n + 1)]
    star = [("star", member) for member in range(1, 80)]
    links_df = spark.createDataFrame(
        [*chain, *star, ("alone", 0)], "link string, member int"
    )
    components_df = find_connected_components(links_df, links_df, ["link"])
    assert bag(components_df.select("smallest", "size")) == {
        (100, 200): 200,
        (1, 79): 79,
        (0, 1): 1,
    }


@pytest.mark.parametrize(
    "name",
    [
        "section_history",
        "hall_moves",
        "stream_capacity_alerts",
        "room_pools",
        "room_request_candidates",
        "stream_request_answers",
    ],
)
def test_splitting_hot_groups_preserves_results(spark, awkward_dir, tiny_limits, name):
    assert_matches_sql_definition(
        JOBS[name](spark, awkward_dir).toArrow(), name, awkward_dir
    )


def test_rows_are_ordered_by_group_then_metric_then_label(spark, small_dir):
    expected = [
        ("CS", -1, "z"),
        ("CS", 9, "b"),
        ("CS", 10, "a"),
        ("CS", 10, "c"),
        ("CSE", 2, "a"),
    ]
    df = spark.createDataFrame(expected[::-1], "dept string, pct int, label string")
    assert order_by_group_metric(df, ["dept"], "pct", "label").collect() == expected
    shares = JOBS["order_by_group_metric"](spark, small_dir).collect()
    assert shares == sorted(
        shares, key=lambda row: (row.year, row.pct, row.size_bucket)
    )
