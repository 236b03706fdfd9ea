"""Shared training utilities: holdout split, model persistence and metric reporting."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, rint, when

from arcmatch.plans.checkpoints import materialize

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """A saved model's predictions and its evaluation metrics on the held-out rows."""

    predictions: DataFrame
    quality: dict[str, float | None]


def is_held_out(id_column: str) -> Column:
    """Flag ids divisible by five as held out: scored, but excluded from training."""
    return col(id_column) % 5 == 0


def assemble_features(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def clip_to_range(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def fit_and_save(estimator: Estimator, examples: DataFrame, path: str) -> Model:
    """Fit a model, overwrite ``path`` with it, and return the reloaded model."""
    model = estimator.fit(examples)
    model.write().overwrite().save(path)
    return type(model).load(path)


def fit_logistic(
    examples: DataFrame,
    rounding_steps: Mapping[str, float],
    path: str,
    intercept: bool = True,
) -> Model | None:
    """Fit and save a logistic regression on ``label``, weighted by ``weight``.

    ``rounding_steps`` maps each feature column to its rounding step. Identical examples are then
    aggregated, so the training table does not grow with the number of pairs. Returns None unless
    both classes are present.
    """
    rounded = (
        (rint(col(name) / step) * step).alias(name)
        for name, step in rounding_steps.items()
    )
    train_df = materialize(
        examples.groupBy(col("label").cast("double").alias("label"), *rounded)
        .agg(F.sum("weight").alias("weight"))
        .select("label", "weight", assemble_features(list(rounding_steps)))
    )
    if train_df.agg(F.min("label"), F.max("label")).first() != (0.0, 1.0):
        return None
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, fitIntercept=intercept
    )
    return fit_and_save(regression.setTol(1e-5), train_df, path)


def linear_score(model: Model, features: Sequence[str]) -> Column:
    """Return a linear model's margin on the given columns as an expression that supports codegen."""
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (expr(feature) * weight for feature, weight in terms), lit(model.intercept)
    )


def report(
    job_name: str, predictions: DataFrame, metrics_df: DataFrame
) -> TrainingResult:
    """Log the single row of holdout metrics and return it with the predictions."""
    metrics = metrics_df.first().asDict()
    log.info("%s, held out: %s", job_name, metrics)
    return TrainingResult(predictions, metrics)
