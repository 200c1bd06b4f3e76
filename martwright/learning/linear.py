"""Linear models as expressions over their signals, so that scoring stays in generated code."""

from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

RIDGE_PENALTY = 1e-3


def fit_linear_regression(examples: DataFrame, signals: Collection[str]) -> Column:
    """The least-squares estimate of the examples' `label`."""
    return _build_linear_predictor(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
            _assemble_features(examples, signals)
        ),
        signals,
    )


def fit_logistic_regression(
    examples: DataFrame, signals: Collection[str], max_steps: int = 500
) -> Column:
    """The probability of `label` 1 by logistic regression. A fit that takes `max_steps` fails."""
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4, maxIter=max_steps).fit(
        _assemble_features(examples, signals)
    )
    if model.summary.totalIterations >= max_steps:
        raise RuntimeError(
            f"The logistic regression did not converge in {max_steps} steps."
        )
    return 1 / (1 + exp(-_build_linear_predictor(model, signals)))


def _assemble_features(examples: DataFrame, signals: Collection[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(signals), outputCol="features")
    return assembler.transform(examples).select("features", "label")


def _build_linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, signals: Collection[str]
) -> Column:
    terms = (
        col(name) * float(weight) for name, weight in zip(signals, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
