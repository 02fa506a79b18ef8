"""Model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from chalkline.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Round risk scores to this many decimals before ranking to limit the number of ROC curve points.
RISK_DECIMALS = 4


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error and bias of `predicted` where `enrolled` is non-negative."""
    return forecasts.where("enrolled >= 0").agg(
        expr("count(predicted) AS n_rows"),
        expr("avg(enrolled) AS mean_enrolled"),
        expr("avg(abs(predicted - enrolled)) AS mean_absolute_error"),
        expr("avg(predicted - enrolled) AS bias"),
    )


def evaluate_risk_predictions(predictions: DataFrame, label_column: str) -> DataFrame:
    """Compute the mean predicted `risk`, the observed positive rate and the ROC AUC."""
    counts_by_score = (
        predictions.dropna(subset=[label_column, "risk"])
        .groupBy(F.round("risk", RISK_DECIMALS).alias("level"))
        .agg(
            count_if(label_column).alias("hits"),
            count_if(~col(label_column)).alias("misses"),
        )
    )
    # Mann-Whitney U: for each positive, count the lower-scored negatives plus half the tied ones.
    u_statistic = """aggregate(
        sort_array(collect_list(struct(level, hits, misses))),
        struct(0D AS pairs, 0D AS misses),
        (below, here) -> struct(
            below.pairs + here.hits * (below.misses + here.misses / 2) AS pairs,
            below.misses + here.misses AS misses
        )
    ).pairs"""
    return counts_by_score.agg(
        expr("coalesce(sum(hits + misses), 0) AS n_rows"),
        expr("sum(hits) / sum(hits + misses) AS true_rate"),
        expr("sum(level * (hits + misses)) / sum(hits + misses) AS mean_risk"),
        expr(
            f"try_divide({u_statistic}, double(sum(hits)) * sum(misses)) AS area_under_roc"
        ),
    )


def evaluate_department_predictions(courses: DataFrame) -> DataFrame:
    """Compute the accuracy of department predictions on held-out courses."""
    return courses.where("held_out").agg(
        expr("count(*) AS n_rows"),
        expr("avg(int(predicted_dept <=> known_dept)) AS accuracy"),
    )


def report(metrics: DataFrame, path: str) -> None:
    """Write a single row of evaluation metrics to a new directory and log it."""
    logger.info(
        "held-out quality at %s: %s", path, materialize(metrics, path).first().asDict()
    )
