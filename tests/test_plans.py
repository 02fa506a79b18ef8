"""Check the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest
from pyspark.sql.functions import udf

from chalkline.catalog import JOBS_BY_CATEGORY
from chalkline.plans.allocation import jobs, timetable
from chalkline.plans.occupancy import seating, time_use
from chalkline.plans.reports.publish import REPORTS
from chalkline.sources.exports import read_export
from chalkline.sources.tables import read_table
from tests.support.tables import bag, make_room, make_section, write_tables


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_reads_one_column_and_splits_each_line_once(
    spark, small_dir, plan_of, name
):
    report = REPORTS[name]
    plan = plan_of(
        report.plan(read_export(spark, small_dir, report.rules.layout)), "formatted"
    )
    assert (
        plan.count("ReadSchema:") == plan.count("ReadSchema: struct<line:string>") == 1
    )
    assert len(re.findall(r"split\(if \(EndsWith\(line", plan)) == 1
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("name", JOBS_BY_CATEGORY["occupancy"])
def test_occupancy_avoids_cross_joins_udfs_and_single_partition(
    spark, small_dir, plan_of, name
):
    plan = plan_of(JOBS_BY_CATEGORY["occupancy"][name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


def test_double_bookings_scans_sections_once(spark, small_dir, plan_of):
    conflicts_df = time_use.double_bookings(read_table(spark, small_dir, "sections"))
    conflicts_df.collect()
    assert plan_of(conflicts_df).count("FileScan") == 1


def skewed_sections(spark):
    """Return 100,000 overlapping sections in one room and 100,000 spread across other rooms."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "'Fall 2021' AS semester",
        "concat('Ash ', if(id % 2 = 0, 0, id)) AS location",
        "'M' AS days",
        "if(id % 4 = 0, '09:00-10:00', '09:30-11:00') AS time_slot",
        "md5(string(id)) AS course_name",
        "20 AS enrolled",
    )


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large inputs: no auto-broadcast and low AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "200k"
    )
    return session


def test_double_bookings_counts_hot_key_conflicts_with_skew_join(cluster, plan_of):
    conflicts_df = time_use.double_bookings(skewed_sections(cluster))
    assert conflicts_df.toArrow()["n_clashes"].to_pylist() == [99_999] * 100_000
    assert "skew=true" in plan_of(conflicts_df)


def test_room_inventory_join_splits_skewed_partition(cluster, plan_of):
    rooms_df = cluster.range(1000).selectExpr(
        "concat('Ash ', id) location", "'' campus", "10 seats"
    )
    overfull_df = seating.overfull_meetings(skewed_sections(cluster), rooms_df)
    assert overfull_df.toArrow().num_rows == 100_000 + 500
    assert "skew=true" in plan_of(overfull_df)


@pytest.fixture
def two_sizes(spark, tmp_path, monkeypatch):
    """Write 2,000- and 8,000-room inputs (one section per room) and scale task size to match."""
    monkeypatch.setattr("chalkline.operators.partitions.INPUT_BYTES_PER_TASK", 5_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    data_dirs = {n_rooms: f"{tmp_path}/{n_rooms} rooms" for n_rooms in (2_000, 8_000)}
    for n_rooms, data_dir in data_dirs.items():
        rooms_df = spark.range(n_rooms, numPartitions=1).selectExpr(
            "concat('Ash ', md5(string(id))) AS location",
            "'North' AS campus",
            "30 AS seats",
        )
        rooms_df.write.parquet(f"{data_dir}/rooms.parquet")
        time_exprs = (
            "'Fall 2021' AS semester",
            "'M-F' AS days",
            "'09:00-12:00' AS time_slot",
        )
        sections_df = rooms_df.selectExpr(
            "location", *time_exprs, "'Algebra' AS course_name", "20 AS enrolled"
        )
        sections_df.write.parquet(f"{data_dir}/sections.parquet")
    return list(data_dirs.values())


def count_room_partitions(plan):
    """Return the partition count of the room shuffle that precedes the weekly time expansion."""
    [n_partitions] = re.findall(
        r"hashpartitioning\(semester.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return int(n_partitions)


def test_hourly_occupancy_partitions_scale_with_input(spark, two_sizes, plan_of):
    job = JOBS_BY_CATEGORY["occupancy"]["hourly_occupancy"]
    n_small, n_large = (
        count_room_partitions(plan_of(job(spark, path))) for path in two_sizes
    )
    assert n_large >= 3 * n_small


@pytest.mark.parametrize("name", ["double_bookings", "room_booked_time"])
def test_interval_sweep_partitions_scale_with_input(spark, two_sizes, plan_of, name):
    job = JOBS_BY_CATEGORY["occupancy"][name]
    n_small, n_large = (
        count_room_partitions(plan_of(job(spark, path))) for path in two_sizes
    )
    assert n_large >= 3 * n_small


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame written after this fixture is set up."""
    df_class, dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    return dfs


def test_competing_section_search_partitions_scale_with_input(
    spark, two_sizes, written, plan_of
):
    assert [jobs.room_closure_impact(spark, path).count() for path in two_sizes] == [
        2_000,
        8_000,
    ]
    n_small, n_large = (
        count_room_partitions(plan)
        for plan in map(plan_of, written)
        if "day_no" in plan
    )
    assert n_large >= 3 * n_small


def test_room_reassignment_partitions_scale_with_input(
    spark, two_sizes, written, plan_of
):
    def get_campus_partition_counts(data_dir):
        written.clear()
        impact_df = jobs.room_closure_impact(spark, data_dir)
        plans = "".join(map(plan_of, [*written, impact_df]))
        return re.findall(
            r"hashpartitioning\(campus.*, (\d+)\), REPARTITION_BY_NUM", plans
        )

    small_counts, large_counts = map(get_campus_partition_counts, two_sizes)
    # Three steps repartition both inputs: allocating rooms to competing sections, looking up
    # rooms for the remaining sections, and joining the results back.
    assert len(small_counts) == len(large_counts) == 6
    assert all(
        int(large) >= 3 * int(small) for small, large in zip(small_counts, large_counts)
    )


@pytest.mark.parametrize(
    "name", ["room_closure_impact", "room_request_candidates", "assign_rooms"]
)
def test_allocation_is_independent_of_partition_count(
    spark, awkward_dir, monkeypatch, name
):
    job = JOBS_BY_CATEGORY["allocation"][name]
    expected = bag(job(spark, awkward_dir))
    monkeypatch.setattr("chalkline.operators.partitions.INPUT_BYTES_PER_TASK", 5_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert expected and bag(job(spark, awkward_dir)) == expected


def test_timetable_optimization_materializes_course_names_once(
    spark, tmp_path, written
):
    sections = [
        make_section(course_name=name, enrolled=20)
        for name in ("Drama", "Algebra", "Botany")
    ]
    rooms = [make_room("Ash 1", 20), make_room("Ash 2", 30), make_room("Ash 3", 40)]
    timetable_df = jobs.optimize_timetable(
        spark, write_tables(tmp_path, rooms=rooms, sections=sections)
    )
    room_by_course = dict(timetable_df.select("course_name", "new_location").collect())
    assert room_by_course == {"Algebra": "Ash 1", "Botany": "Ash 2", "Drama": "Ash 3"}
    assert sum("course_name" in df.columns for df in written) == 1


def test_scorecard_evaluates_timetable_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rooms=[make_room("Ash 1", 30)], sections=[make_section(enrolled=20)]
    )
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda: call_count.add(1) or True, "boolean"
    ).asNondeterministic()
    timetable_df = jobs.optimize_timetable(spark, data_dir).where(counting_udf())
    scorecard_df = timetable.timetable_scorecard(
        timetable_df, read_table(spark, data_dir, "rooms")
    )
    assert bag(scorecard_df) == {
        ("North", "Fall 2021", 1, 0, 0, 0, 0, 0, 0, 0, 1, 1): 1
    }
    assert call_count.value == 1
