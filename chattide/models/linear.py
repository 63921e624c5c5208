"""Shared model utilities: the train/test split time and linear predictors as column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.workspace import materialize_with_metric

# Models are trained on data before this UTC timestamp and evaluated on data from then on.
DEFAULT_SPLIT = "2025-03-09 00:00:00"

# Round weights for reproducibility, since their last digits depend on task completion order.
_WEIGHT_DECIMALS = 5


def fit_linear_predictor(
    estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column | None:
    """Fit a linear MLlib `estimator` to `label` and return its linear predictor as a column.

    Returns None if the training set is empty or all labels are the same.
    """
    train_df, has_label_variance = materialize_with_metric(
        train_df, F.min("label") < F.max("label")
    )
    if not has_label_variance:
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    weights = [round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients]
    terms = [F.col(name) * weight for name, weight in zip(feature_cols, weights)]
    return sum(terms, F.lit(round(model.intercept, _WEIGHT_DECIMALS)))
