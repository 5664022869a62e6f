"""Feature columns shared by the models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, col, when

CATEGORICAL_FEATURES = ("gender", "os", "source")

# Ages outside this range are placeholders such as -1, 0 or 999.
VALID_AGE_RANGE = (6, 110)

_COEFFICIENT_DECIMALS = 6


def to_feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric or boolean columns into an MLlib feature vector."""
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def linear_score(model: LogisticRegressionModel, features: Sequence[Column]) -> Column:
    """Return a fitted model's intercept plus its weighted features as a column expression.

    The coefficients are rounded because their last digits depend on task completion order, which
    would otherwise produce different predictions from the same training data.
    """
    intercept, *weights = (
        round(float(w), _COEFFICIENT_DECIMALS)
        for w in (model.intercept, *model.coefficients)
    )
    terms = zip(weights, features, strict=True)
    return intercept + sum(weight * feature.cast("double") for weight, feature in terms)


def clean_age() -> Column:
    """Return ``age``, or null if it is outside ``VALID_AGE_RANGE``."""
    return when(col("age").between(*VALID_AGE_RANGE), col("age"))
