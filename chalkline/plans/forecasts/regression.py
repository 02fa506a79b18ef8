"""Linear and logistic regression with a single pass over the training data.

Inputs are binned on a grid and examples are aggregated per cell. MLlib then iterates over the
weighted cells, whose number does not grow with the data. Integer sums and sorted cells make the
fit deterministic regardless of how the input is partitioned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit, rint

from chalkline.sources.scratch import materialize

GRID_STEP = 0.05
# Keeps the fit well defined with collinear terms, such as the one-hot seasons and the intercept.
RIDGE_PENALTY = 1e-4

_INTERCEPT = "intercept"
_COEFFICIENTS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class RegressionModel:
    """A GLM whose named `terms` are derived from the `logarithms` and `categories` columns.

    All input columns should have low cardinality (after binning, for `logarithms`). Null terms
    are treated as 0.
    """

    family: Literal["gaussian", "binomial"]
    logarithms: Sequence[str]
    categories: Sequence[str]
    terms: Mapping[str, Column]

    def fit(self, examples: DataFrame, path: str) -> None:
        """Fit on examples with a `label` and an integer `weight`, and save the coefficients."""
        cells = materialize(self._cells(examples))
        coefficients = {}
        if not cells.isEmpty():
            feature_columns = [
                coalesce(term.cast("double"), lit(0)) for term in self.terms.values()
            ]
            estimator = GeneralizedLinearRegression(
                family=self.family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
            )
            training_data = cells.withColumn(
                "features", array_to_vector(array(feature_columns))
            )
            model = estimator.fit(training_data.coalesce(1))
            coefficients = {_INTERCEPT: model.intercept} | dict(
                zip(self.terms, model.coefficients)
            )
        table = pa.table(
            {"term": list(coefficients), "coefficient": list(coefficients.values())}
        )
        examples.sparkSession.createDataFrame(table, _COEFFICIENTS_SCHEMA).coalesce(
            1
        ).write.parquet(path)

    def prediction(self, spark: SparkSession, path: str) -> Column:
        """Load the saved model as a column expression, which is null if it had no training data."""
        coefficients = dict(
            spark.read.schema(_COEFFICIENTS_SCHEMA).parquet(path).collect()
        )
        linear_predictor = lit(coefficients.get(_INTERCEPT)).cast("double")
        for name, term in self.terms.items():
            linear_predictor += coalesce(
                term.cast("double"), lit(0)
            ) * coefficients.get(name, 0.0)
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == "binomial"
            else linear_predictor
        )

    def _cells(self, examples: DataFrame) -> DataFrame:
        binned_columns = {
            name: rint(col(name) / GRID_STEP) * GRID_STEP for name in self.logarithms
        }
        by_cell = examples.withColumns(binned_columns).groupBy(
            *binned_columns, *self.categories
        )
        cells = by_cell.agg(
            expr(
                "sum(weight * bigint(rint(label * 1000))) / sum(weight) / 1000 AS label"
            ),
            expr("sum(weight) AS weight"),
        )
        return cells.repartition(1).sortWithinPartitions(
            *binned_columns, *self.categories
        )
