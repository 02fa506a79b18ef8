"""Job entry points that run the models and forecasts on a directory of tables.

Jobs that train a model write `model`, `predictions` and `quality` to a new `output` directory.
If `output` is omitted, they use a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.calendar import all_seasons, with_calendar
from chalkline.operators.changes import get_deleted_sections
from chalkline.plans.forecasts import clusters, departments, outlook, quality, sections
from chalkline.sources.exports import DEPT_SCHEDULE, read_export
from chalkline.sources.folders import require_absent
from chalkline.sources.scratch import materialize, scratch_folder
from chalkline.sources.tables import read_table, read_tables


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    output = output or scratch_folder(spark, "model")
    require_absent(spark, output)
    return output


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the training sections, the test sections and the calendar's seasons."""
    sections_df, semesters = read_tables(spark, data_dir, "sections", "semesters")
    return *sections.split_by_latest_year(
        with_calendar(sections_df, semesters)
    ), all_seasons(semesters)


def _write_predictions(scored: DataFrame, output: str) -> DataFrame:
    return materialize(scored, f"{output}/predictions")


def enrollment_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on earlier years and return predicted and actual enrollment per latest-year section."""
    output = _resolve_output_path(spark, output)
    train_df, test_df, seasons = _load_train_test_split(spark, data_dir)
    sections.train_enrollment(train_df, seasons, f"{output}/model")
    scored = sections.predict_enrollment(test_df, seasons, f"{output}/model")
    scored = _write_predictions(
        scored.select("section_id", "enrolled", "predicted"), output
    )
    quality.report(quality.evaluate_forecasts(scored), f"{output}/quality")
    return scored


def overflow_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each latest-year section's probability of exceeding capacity and actual outcome."""
    output = _resolve_output_path(spark, output)
    train_df, test_df, seasons = _load_train_test_split(spark, data_dir)
    train_df = sections.with_overflowed(train_df)
    test_df = sections.with_overflowed(test_df)
    sections.train_overflow(train_df, seasons, f"{output}/model")
    scored = sections.predict_overflow(test_df, seasons, f"{output}/model")
    scored = _write_predictions(
        scored.select("section_id", "overflowed", "risk"), output
    )
    quality.report(
        quality.evaluate_risk_predictions(scored, "overflowed"), f"{output}/quality"
    )
    return scored


def cancellation_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each latest-year section's cancellation probability and actual outcome."""
    output = _resolve_output_path(spark, output)
    train_df, test_df, seasons = _load_train_test_split(spark, data_dir)
    deleted = materialize(
        get_deleted_sections(read_table(spark, data_dir, "section_changes"))
    )
    train_df = sections.with_cancelled(train_df, deleted)
    test_df = sections.with_cancelled(test_df, deleted)
    sections.train_cancellation(train_df, seasons, f"{output}/model")
    scored = sections.predict_cancellation(test_df, seasons, f"{output}/model")
    scored = _write_predictions(
        scored.select("section_id", "cancelled", "risk"), output
    )
    quality.report(
        quality.evaluate_risk_predictions(scored, "cancelled"), f"{output}/quality"
    )
    return scored


def dept_from_course_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each course's department from its name, alongside the known department, if any."""
    output = _resolve_output_path(spark, output)
    tokens = materialize(
        departments.tokenize_course_names(read_export(spark, data_dir))
    )
    dept_schedule = read_export(spark, data_dir, DEPT_SCHEDULE)
    courses = materialize(departments.label_courses(tokens, dept_schedule))
    departments.train_departments(
        tokens, courses.where("NOT held_out"), f"{output}/model"
    )
    predictions = departments.predict_departments(tokens, f"{output}/model")
    scored = _write_predictions(courses.join(predictions, "course_num", "left"), output)
    quality.report(quality.evaluate_department_predictions(scored), f"{output}/quality")
    return scored


def room_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently booked rooms into four groups by time-of-day and weekend usage."""
    profiles = clusters.build_usage_profiles(
        *read_tables(spark, data_dir, "sections", "rooms")
    )
    return clusters.cluster_profiles(profiles)


def room_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast room demand per campus and size for each of the next three years, with intervals."""
    tables = read_tables(
        spark, data_dir, "sections", "rooms", "room_requests", "semesters"
    )
    rooms = read_table(spark, data_dir, "rooms")
    return outlook.room_demand_outlook(outlook.yearly_peaks(*tables), rooms)
