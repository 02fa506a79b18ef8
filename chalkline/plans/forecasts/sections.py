"""Section-level predictions for the latest year, from models trained on earlier years.

Each `train_` function saves its model to a directory and the matching `predict_` function loads
it, so the model can also score next year's sections once they are drafted. Both expect sections
with the season and year columns added by `with_calendar`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr, lead, lit, ln, log1p, try_divide

from chalkline.plans.forecasts.regression import RegressionModel
from chalkline.sources.scratch import materialize

# Weight of each year relative to the previous year in a course's baseline size.
RECENCY_FACTOR = 2
# Sample weight of non-empty classes relative to empty ones, which are poor predictors of size.
ATTENDED_WEIGHT = 100

_MAX_LOG_COUNT = math.log(2**31)
_COURSE_SIZES_SCHEMA = "course_num string, is_latest boolean, usual_since double"


def split_by_latest_year(sections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sections into those before the latest year and those in the latest year."""
    year = col("calendar_year")
    latest_year = lit(sections.agg(F.max(year)).first()[0])
    return sections.where(year < latest_year), sections.where(year == latest_year)


def with_overflowed(sections: DataFrame) -> DataFrame:
    """Keep sections with positive capacity and add `overflowed` (null for invalid enrollment)."""
    overflowed = expr("if(enrolled >= 0, enrolled > capacity, NULL)")
    return sections.where("capacity > 0").withColumn("overflowed", overflowed)


def with_cancelled(sections: DataFrame, deleted: DataFrame) -> DataFrame:
    """Add `cancelled`, which is true for sections in the `get_deleted_sections` output."""
    cancellations = deleted.withColumn("cancelled", lit(True))
    return sections.join(cancellations, "section_id", "left").fillna(
        {"cancelled": False}
    )


def train_enrollment(sections: DataFrame, seasons: Sequence[str], path: str) -> None:
    """Train the enrollment model on historical course size, room capacity and season."""
    training_data = _fit_baseline_sizes(
        sections.where("enrolled >= 0"), path
    ).selectExpr(
        "*",
        "log1p(enrolled) AS label",
        f"if(enrolled > 0, {ATTENDED_WEIGHT}, 1) AS weight",
    )
    _build_size_model("gaussian", seasons).fit(training_data, f"{path}/coefficients")


def predict_enrollment(
    sections: DataFrame, seasons: Sequence[str], path: str
) -> DataFrame:
    """Add `predicted`, the typical enrollment, without using the section's actual enrollment."""
    model = _build_size_model("gaussian", seasons)
    log_size = model.prediction(sections.sparkSession, f"{path}/coefficients")
    scored_sections = _with_baseline_sizes(sections, path).withColumn(
        "predicted", log_size
    )
    predicted = expm1(_clip("predicted", 0, _MAX_LOG_COUNT))
    return scored_sections.select(*sections.columns, predicted.alias("predicted"))


def train_overflow(sections: DataFrame, seasons: Sequence[str], path: str) -> None:
    """Train the `overflowed` classifier, mainly on historical course size relative to capacity."""
    examples = _fit_baseline_sizes(sections.where("overflowed IS NOT NULL"), path)
    training_data = examples.selectExpr("*", "int(overflowed) AS label", "1 AS weight")
    _build_size_model("binomial", seasons).fit(training_data, f"{path}/coefficients")


def predict_overflow(
    sections: DataFrame, seasons: Sequence[str], path: str
) -> DataFrame:
    """Add `risk`, the probability of exceeding capacity, without using actual enrollment."""
    model = _build_size_model("binomial", seasons)
    risk = model.prediction(sections.sparkSession, f"{path}/coefficients")
    return _with_baseline_sizes(sections, path).select(
        *sections.columns, risk.alias("risk")
    )


def train_cancellation(sections: DataFrame, seasons: Sequence[str], path: str) -> None:
    """Train the `cancelled` classifier on season and enrollment at publication."""
    training_data = sections.selectExpr("*", "int(cancelled) AS label", "1 AS weight")
    _build_cancellation_model(seasons).fit(
        _with_log_enrolled(training_data), f"{path}/coefficients"
    )


def predict_cancellation(
    sections: DataFrame, seasons: Sequence[str], path: str
) -> DataFrame:
    """Add `risk`, the probability of cancellation, without using the section's edit history."""
    risk = _build_cancellation_model(seasons).prediction(
        sections.sparkSession, f"{path}/coefficients"
    )
    return _with_log_enrolled(sections).select(*sections.columns, risk.alias("risk"))


def _fit_baseline_sizes(sections: DataFrame, path: str) -> DataFrame:
    """Save each course's baseline size and join each section to its baseline from prior years.

    The baseline is a recency-weighted geometric mean, which limits the effect of a mistyped
    enrollment. Excluding each example's own year avoids target leakage, so training sees new and
    known courses the same way scoring does.
    """
    yearly_totals = (
        sections.where("course_num IS NOT NULL")
        .groupBy("course_num", "calendar_year")
        .agg(
            expr("count_if(enrolled > 0) AS n"),
            expr("sum(bigint(rint(ln(enrolled) * 1000))) / 1000 AS log_total"),
        )
    )
    course_window = Window.partitionBy("course_num").orderBy("calendar_year")
    age = F.max("calendar_year").over(Window.partitionBy("course_num")) - col(
        "calendar_year"
    )

    def compute_log_baseline(frame_end: int) -> Column:
        frame = course_window.rowsBetween(Window.unboundedPreceding, frame_end)
        weighted_sums = (
            F.sum(col("weight") * col(name)).over(frame) for name in ("log_total", "n")
        )
        return try_divide(*weighted_sums)

    baselines = yearly_totals.withColumn("weight", F.pow(RECENCY_FACTOR, -age)).select(
        "course_num",
        "calendar_year",
        lead("calendar_year").over(course_window).isNull().alias("is_latest"),
        compute_log_baseline(-1).alias("log_usual"),
        compute_log_baseline(Window.currentRow).alias("usual_since"),
    )
    baselines = materialize(baselines, f"{path}/course_sizes")
    return _with_log_capacity(sections).join(
        baselines, ["course_num", "calendar_year"], "left"
    )


def _with_baseline_sizes(sections: DataFrame, path: str) -> DataFrame:
    baselines = sections.sparkSession.read.schema(_COURSE_SIZES_SCHEMA).parquet(
        f"{path}/course_sizes"
    )
    latest_baselines = baselines.where("is_latest").selectExpr(
        "course_num", "usual_since AS log_usual"
    )
    return _with_log_capacity(sections).join(latest_baselines, "course_num", "left")


def _with_log_capacity(sections: DataFrame) -> DataFrame:
    return sections.withColumn("log_capacity", ln("capacity"))


def _with_log_enrolled(sections: DataFrame) -> DataFrame:
    return sections.withColumn("log_enrolled", log1p("enrolled"))


def _build_size_model(family: str, seasons: Sequence[str]) -> RegressionModel:
    """Build a model using baseline size and fill ratio for known courses, capacity for new ones."""
    log_fill_ratio = "log_usual - log_capacity"
    terms = {
        "known course": expr("log_usual IS NOT NULL"),
        "usual size": col("log_usual"),
        "known fill": expr(f"{log_fill_ratio} IS NOT NULL"),
        "low fill": _clip(log_fill_ratio, -1.5, -0.5),
        "high fill": _clip(log_fill_ratio, -0.5, 0),
        "overfill": _clip(log_fill_ratio, 0, 0.5),
        "only capacity known": expr("log_usual IS NULL AND log_capacity IS NOT NULL"),
        "capacity of new course": expr("if(log_usual IS NULL, log_capacity, NULL)"),
    }
    return RegressionModel(
        family,
        ["log_usual", "log_capacity"],
        ["season"],
        terms | _one_hot_seasons(seasons),
    )


def _build_cancellation_model(seasons: Sequence[str]) -> RegressionModel:
    terms = {
        "known size": expr("log_enrolled IS NOT NULL"),
        "tiny": _clip("log_enrolled", 0, 2),
        "small": _clip("log_enrolled", 2, 3),
        "larger": _clip("log_enrolled", 3, 5),
    }
    return RegressionModel(
        "binomial", ["log_enrolled"], ["season"], terms | _one_hot_seasons(seasons)
    )


def _one_hot_seasons(seasons: Sequence[str]) -> dict[str, Column]:
    return {f"season {season}": col("season") == season for season in seasons}


def _clip(value: str, low: float, high: float) -> Column:
    """Clip a SQL expression to `[low, high]`, so a linear model can fit a slope for that range."""
    return expr(
        f"CASE WHEN {value} < {low}D THEN {low}D WHEN {value} > {high}D THEN {high}D"
        f" ELSE {value} END"
    )
