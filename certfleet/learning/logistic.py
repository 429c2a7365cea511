"""Logistic regression on categorical features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.counts import sum_if
from certfleet.sources.workspace import materialize

_NUM_HASHED_FEATURES = 2**14


def feature_cross(*columns: Column | str) -> Column:
    """Cross columns into one categorical feature with a value per combination, including nulls."""
    return F.struct(*columns).cast("string")


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
    regularization: float = 1e-4,
) -> DataFrame:
    """Train on the boolean ``label_col`` and add its predicted probability to ``scoring_df``.

    Identical training rows are first aggregated into one weighted row, so each iteration scans far
    less data than the full log. If the training data does not contain both classes, no model is
    fitted and every row gets the Laplace-smoothed positive rate.
    """
    label = F.col(label_col).cast("double").alias("label")
    # Sort so that floating-point rounding during training does not depend on input order.
    weighted_df = (
        train_df.groupBy(*features, label)
        .count()
        .sortWithinPartitions(*features, "label")
    )
    weighted_df = materialize(weighted_df, "training-cases")
    is_positive = F.col("label") == 1
    weight = F.col("count")
    n_pos, n_neg = weighted_df.agg(
        sum_if(is_positive, weight), sum_if(~is_positive, weight)
    ).first()
    if not (n_pos and n_neg):
        return scoring_df.withColumn(
            output_col, F.lit((n_pos + 1) / (n_pos + n_neg + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    # Disable standardization so that regularization shrinks rare values most towards the mean.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=regularization,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(weighted_df))
    scored = model.transform(hasher.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(output_col)
    )
