"""Test the models for holdout accuracy, label leakage and edge-case inputs."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chalkline.plans.forecasts import jobs
from chalkline.plans.forecasts.clusters import cluster_profiles
from chalkline.plans.forecasts.outlook import student_t_critical_value
from tests.support import plain
from tests.support.duck import query
from tests.support.tables import (
    bag,
    make_change,
    make_raw_line,
    read_tables,
    make_request,
    make_room,
    make_section,
    semester,
    write_tables,
)

SECTION_MODELS = [jobs.enrollment_forecast, jobs.overflow_risk, jobs.cancellation_risk]
DAY_PARTS = ["morning", "afternoon", "evening", "weekend"]
CALENDAR = [semester("Fall", year) for year in range(2019, 2024)]
LATEST_SECTIONS_SQL = """(SELECT * FROM sections JOIN semesters USING (semester)
    QUALIFY calendar_year = max(calendar_year) OVER ())"""
IS_DELETED_SQL = "section_id NOT IN (SELECT section_id FROM current_sections)"


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def test_enrollment_forecast_outperforms_median_baseline(spark, tmp_path, medium_dir):
    predictions = jobs.enrollment_forecast(spark, medium_dir, f"{tmp_path}/out").where(
        "enrolled >= 0"
    )
    predictions = predictions.toPandas()
    [(median,)] = query(
        medium_dir,
        f"""SELECT median(enrolled) FROM sections JOIN semesters USING (semester)
        WHERE enrolled >= 0 AND section_id NOT IN (SELECT section_id FROM {LATEST_SECTIONS_SQL})""",
    )
    mae = (predictions.predicted - predictions.enrolled).abs().mean()
    assert mae < 0.5 * (median - predictions.enrolled).abs().mean()
    assert read_quality_metrics(
        spark, tmp_path / "out"
    ).mean_absolute_error == pytest.approx(mae)


@pytest.mark.parametrize(
    "job, tolerance", [(jobs.overflow_risk, 0.03), (jobs.cancellation_risk, 0.01)]
)
def test_risk_scores_have_high_auc_and_are_calibrated(
    spark, tmp_path, medium_dir, job, tolerance
):
    scores = (
        job(spark, medium_dir, f"{tmp_path}/out")
        .toDF("id", "hit", "risk")
        .dropna()
        .toPandas()
    )
    positives = scores.risk[scores.hit].to_numpy()
    negatives = scores.risk[~scores.hit].to_numpy()
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.8
    assert scores.risk.mean() == pytest.approx(scores.hit.mean(), abs=tolerance)
    assert read_quality_metrics(
        spark, tmp_path / "out"
    ).area_under_roc == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize(
    "job, outcome, condition",
    [
        (jobs.enrollment_forecast, "enrolled", "true"),
        (
            jobs.overflow_risk,
            "if(enrolled < 0, NULL, enrolled > capacity)",
            "capacity > 0",
        ),
        (jobs.cancellation_risk, IS_DELETED_SQL, "true"),
    ],
)
def test_all_holdout_sections_are_scored_without_label_leakage(
    spark, tmp_path, awkward, awkward_dir, job, outcome, condition
):
    scored = job(spark, awkward_dir).collect()
    outcomes = query(
        awkward_dir,
        f"SELECT section_id, {outcome} FROM {LATEST_SECTIONS_SQL} WHERE {condition}",
    )
    assert Counter(row[:2] for row in scored) == Counter(outcomes)
    assert all(0 <= row[2] <= (2**31 if outcome == "enrolled" else 1) for row in scored)

    holdout = dict(outcomes)
    if job is jobs.cancellation_risk:
        deletes = [make_change(section_id, 999, "delete") for section_id in holdout]
        overrides = {"section_changes": awkward["section_changes"] + deletes}
    else:
        rows = reversed(awkward["sections"])
        relabelled = [
            row | {"enrolled": 77} if row["section_id"] in holdout else row
            for row in rows
        ]
        overrides = {"sections": relabelled}
    rescored = job(spark, write_tables(tmp_path, **awkward | overrides)).collect()
    assert {row[0]: row[2] for row in rescored} == {row[0]: row[2] for row in scored}


@pytest.mark.parametrize("job", SECTION_MODELS)
@pytest.mark.parametrize("n_examples", [0, 1])
def test_prediction_is_null_only_without_training_data(
    spark, tmp_path, job, n_examples
):
    train_rows = [make_section(semester="Fall 2019", enrolled=0, course_num=None)][
        :n_examples
    ]
    data_dir = write_tables(
        tmp_path, sections=[*train_rows, make_section()], semesters=CALENDAR
    )
    [(_, _, prediction)] = job(spark, data_dir).collect()
    assert prediction == (pytest.approx(0, abs=0.01) if train_rows else None)


def test_department_classifier_is_accurate_on_holdout_courses(
    spark, tmp_path, medium_dir
):
    courses = jobs.dept_from_course_name(
        spark, medium_dir, f"{tmp_path}/out"
    ).toPandas()
    labelled = courses.dropna(subset="known_dept")
    holdout = courses[courses.held_out]
    accuracy = (holdout.predicted_dept == holdout.known_dept).mean()
    assert accuracy > 0.6
    assert read_quality_metrics(spark, tmp_path / "out").accuracy == pytest.approx(
        accuracy
    )
    assert len(holdout) / len(labelled) == pytest.approx(0.2, abs=0.05)
    assert set(courses.predicted_dept) <= set(labelled[~labelled.held_out].known_dept)


def test_holdout_department_labels_do_not_affect_predictions(
    spark, tmp_path, awkward, awkward_dir
):
    courses_df = jobs.dept_from_course_name(spark, awkward_dir)
    expected_labels = query(
        awkward_dir,
        """SELECT DISTINCT course_num, (
            SELECT upper(trim(dept)) AS name FROM dept_schedule d
            WHERE d.course_num = s.course_num AND n_fields <= 11 AND enrolled IS NOT NULL
                AND name <> ''
            GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
        ) FROM schedule s WHERE n_fields <= 9 AND enrolled IS NOT NULL AND course_num <> ''""",
    )
    assert bag(courses_df.select("course_num", "known_dept")) == Counter(
        expected_labels
    )
    relabelled = [
        make_raw_line(f"1,Fall 2021,{row.course_num},LEC,OTHER,Ash 1,M,9AM,Algebra,1,1")
        for row in courses_df.where("held_out").collect() * 500
    ]
    overrides = {"dept_schedule_lines": awkward["dept_schedule_lines"] + relabelled}
    rescored_df = jobs.dept_from_course_name(
        spark, write_tables(tmp_path, **awkward | overrides)
    )
    assert set(bag(rescored_df.where("held_out").select("known_dept"))) == {("OTHER",)}
    assert bag(rescored_df.drop("known_dept")) == bag(courses_df.drop("known_dept"))


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_clusters_explain_at_least_half_of_room_usage_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table_rows = read_tables(data_dir)
    bookings = {
        (location, day, plain.parse_time_slot(slot), term, name)
        for term, location, days, slot, name in plain.get_meeting_headcounts(
            table_rows["sections"]
        )
        for day in plain.parse_weekdays(days)
    }
    counts = defaultdict(lambda: np.zeros(4))
    for location, day, minutes, *_ in bookings:
        counts[location][
            3 if day in "SU" else (minutes[0] >= 720) + (minutes[0] >= 1020)
        ] += 1
    eligible = [
        room["location"]
        for room in table_rows["rooms"]
        if counts[room["location"]].sum() >= 10
    ]

    rooms = jobs.room_usage_clusters(spark, data_dir).toPandas().set_index("location")
    assert sorted(rooms.index) == sorted(eligible)
    assert np.allclose(
        rooms.loc[eligible, DAY_PARTS], [counts[x] / counts[x].sum() for x in eligible]
    )
    assert set(rooms.cluster) == {0, 1, 2, 3}
    cluster_residuals = rooms[DAY_PARTS] - rooms.groupby("cluster")[
        DAY_PARTS
    ].transform("mean")
    global_residuals = rooms[DAY_PARTS] - rooms[DAY_PARTS].mean()
    assert (cluster_residuals**2).to_numpy().sum() <= 0.5 * (
        global_residuals**2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "mornings", [[0.3] * 5, [0.1, 0.1, 0.9], [0, 0.5, 0.5001, 0.5002] + [0.5] * 50]
)
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, mornings):
    profiles_df = spark.createDataFrame(
        [(x + 0.0, 1.0 - x, 0.0, 0.0) for x in mornings], DAY_PARTS
    )
    clusters = [
        row.cluster for row in cluster_profiles(profiles_df).distinct().collect()
    ]
    assert sorted(clusters) == list(range(len(set(mornings))))


def test_outlook_extrapolates_demand_from_classes_and_requests(spark, tmp_path):
    peak_by_year = {2019: 1, 2020: 3, 2021: 3, 2022: 4}
    sections = [
        make_section(semester=f"Fall {year}", course_name=f"Course {number}")
        for year, count in peak_by_year.items()
        for number in range(count)
    ]
    duplicate_requests = [
        make_request(semester="Fall 2022"),
        make_request(semester="Fall 2022"),
    ]
    rooms = [make_room(f"Ash {number}", 15) for number in range(1, 6)]
    data_dir = write_tables(
        tmp_path,
        sections=sections,
        rooms=rooms,
        room_requests=duplicate_requests,
        semesters=CALENDAR,
    )
    outlook_df = jobs.room_demand_outlook(spark, data_dir)
    row = outlook_df.where("min_size = 1 AND calendar_year = 2023").first()
    # The linear fit to 1, 3, 3 and 5 has a slope of 1.2 per year and a residual variance of 0.4.
    margin = 2.92 * (0.4 * (1 + 1 / 4 + 2.5**2 / 5)) ** 0.5
    assert (row.low_rooms, row.expected_rooms, row.high_rooms) == pytest.approx(
        (6 - margin, 6, 6 + margin), abs=1e-4
    )
    assert (row.last_peak, row.supply, row.rooms_short, row.rooms_short_at_high) == (
        5,
        5,
        1,
        4,
    )
    assert outlook_df.count() == 7 * 3


def test_prediction_intervals_cover_most_holdout_year_peaks(
    spark, tmp_path, medium_dir
):
    tables = read_tables(medium_dir)
    holdout_year = max(term["calendar_year"] for term in tables["semesters"])
    tables["semesters"] = [
        term for term in tables["semesters"] if term["calendar_year"] < holdout_year
    ]
    backtest_df = jobs.room_demand_outlook(spark, write_tables(tmp_path, **tables))
    latest_df = jobs.room_demand_outlook(spark, medium_dir)
    actual = {row[:2]: row.last_peak for row in latest_df.collect()}
    forecasts = backtest_df.where(f"calendar_year = {holdout_year}").collect()
    covered = [row.low_rooms <= actual[row[:2]] <= row.high_rooms for row in forecasts]
    assert len(covered) == len(actual) and np.mean(covered) >= 0.75


def test_years_and_campuses_without_demand_count_as_zero(spark, tmp_path):
    large_class_counts = {2019: 1, 2020: 2, 2021: 3, 2022: 0, 2023: 0}
    sections = [
        make_section(
            semester=f"Fall {year}",
            course_name=f"No. {number}",
            enrolled=70 if number else 5,
        )
        for year, count in large_class_counts.items()
        for number in range(count + (year != 2022))
    ]
    rooms = [make_room("Ash 1", 80), make_room("Oak 1", 80, "South")]
    mistyped_requests = [make_request(campus="Nroth")]
    data_dir = write_tables(
        tmp_path,
        sections=sections,
        rooms=rooms,
        room_requests=mistyped_requests,
        semesters=CALENDAR,
    )
    outlook_df = jobs.room_demand_outlook(spark, data_dir)
    north, south = sorted(
        outlook_df.where("min_size = 60 AND calendar_year = 2024").collect()
    )
    # The linear fit to 1, 2, 3, 0 and 0 has a slope of -0.4 per year and is 1.2 at the midpoint.
    assert (north.n_years, north.last_peak, north.expected_rooms) == (5, 0, 0)
    assert (south.campus, south.n_years, south.high_rooms, south.rooms_short) == (
        "South",
        5,
        0,
        0,
    )


def test_t_critical_value_decreases_with_degrees_of_freedom():
    critical_values = [
        student_t_critical_value(0.9, dof) for dof in (1, 2, 10, 30, 1000)
    ]
    assert critical_values == pytest.approx(
        [6.313752, 2.919986, 1.812461, 1.697261, 1.646379], abs=1e-6
    )
