"""Error cause classification, trained on manually labelled errors."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.functions.failures import error_template, template_words
from certfleet.functions.hostnames import is_valid_hostname, is_valid_port
from certfleet.functions.times import timestamp_lit
from certfleet.operators.skew import skew_join
from certfleet.operators.verdicts import deduplicate_attempts
from certfleet.sources.workspace import materialize

# The model's only inputs: the error template and whether the hostname and port are valid.
_ERROR_KEY_COLUMNS = ("template", "dialable")


def learn_error_cause(
    attempts: DataFrame, labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the ``predicted_cause`` and dataset split (``role``) of each attempt with an error.

    Labelled attempts before the cutoff form the ``train`` split, later ones are held out as
    ``test``, and the rest are ``unlabelled``. Errors are highly repetitive, so model inputs are
    deduplicated for both training and prediction.
    """
    errors = deduplicate_attempts(
        attempts.filter(F.col("error").isNotNull()),
        "hostname",
        "port",
        "observed_at",
        "error",
    )
    split = (
        F.when(F.col("cause").isNull(), "unlabelled")
        .when(F.col("observed_at") < timestamp_lit(cutoff), "train")
        .otherwise("test")
    )
    dataset = materialize(
        errors.join(labels, "attempt_id", "left").select(
            "attempt_id",
            split.alias("role"),
            F.when(split == "train", F.col("cause")).alias("cause"),
            error_template(F.col("hostname"), F.col("error")).alias("template"),
            (is_valid_hostname(F.col("hostname")) & is_valid_port(F.col("port"))).alias(
                "dialable"
            ),
        ),
        "described-errors",
    )
    train_df = dataset.filter(F.col("role") == "train")
    weighted_df = materialize(
        train_df.groupBy(*_ERROR_KEY_COLUMNS, "cause").count(), "training-cases"
    )
    causes = _predict_causes(
        weighted_df, dataset.select(*_ERROR_KEY_COLUMNS).distinct()
    )
    return skew_join(dataset, materialize(causes, "causes"), _ERROR_KEY_COLUMNS).select(
        "attempt_id", "role", "predicted_cause"
    )


def _predict_causes(weighted_df: DataFrame, errors: DataFrame) -> DataFrame:
    """Predict causes with naive Bayes, which trains in one pass and tolerates some label noise."""
    if weighted_df.isEmpty():
        return errors.withColumn("predicted_cause", F.lit(None).cast("string"))
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="cause", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(inputCol="clues", outputCol="features", numFeatures=2**14),
            NaiveBayes(weightCol="count", smoothing=0.01),
        ]
    ).fit(_with_features(weighted_df))
    cause = F.get(F.lit(model.stages[0].labels), F.col("prediction").cast("int"))
    predictions = model.transform(_with_features(errors))
    return predictions.select(*_ERROR_KEY_COLUMNS, cause.alias("predicted_cause"))


def _with_features(errors: DataFrame) -> DataFrame:
    """Add word tokens to generalize to unseen templates, and exact-match tokens for known ones."""
    exact_tokens = [
        F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
        for name in _ERROR_KEY_COLUMNS
    ]
    words = template_words(F.col("template"))
    return errors.withColumn("clues", F.concat(words, F.array(*exact_tokens)))
