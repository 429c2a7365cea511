"""A quality classifier that ranks documents with a Bradley-Terry model.

Each text has a raw score (the ``merit`` column) that is linear in its features. The log-odds that
one text is preferred to another equal the difference in raw score. Weights are learned from
preference pairs by minimizing logistic loss on the feature differences. A corpus is then
thresholded at a quantile of the raw score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.llm.batches import list_array, map_batches
from certfleet.llm.corpus import select_texts
from certfleet.llm.quality_features import FEATURE_COUNT, extract_text_features
from certfleet.sources.workspace import materialize

# Bin width of the raw score histogram. Features are bounded, so the number of bins stays small.
_RAW_SCORE_STEP = 0.01
_PAIR_BATCH_SIZE = 4096
_MAX_NEWTON_STEPS = 50


class QualityModel(NamedTuple):
    """Feature weights, plus the ``slope`` and ``bias`` mapping raw scores to label 1 log-odds."""

    weights: np.ndarray
    slope: float
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 5_000,
    pairs_per_example: int = 4,
    l2_penalty: float = 10.0,
) -> QualityModel:
    """Fit a model that ranks documents with ``quality`` 1 in ``labels`` above those with 0.

    Samples at most ``examples_per_label`` documents per label by id hash, and collects only their
    features to the driver. Other label values are ignored, and a document with multiple labels uses
    the lowest. If either class has no examples, the model accepts every document.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    doc_labels = materialize(doc_labels, "quality-labels")
    label_counts = dict(doc_labels.groupBy("quality").count().collect())
    if len(label_counts) < 2:
        return QualityModel(np.zeros(FEATURE_COUNT), 0.0, np.inf)

    features, is_positive = _sample_training_examples(
        docs, doc_labels, examples_per_label
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(
            np.resize(np.flatnonzero(mask), pairs_per_example * len(is_positive))
        )
        for mask in (is_positive, ~is_positive)
    )
    weights = fit_bradley_terry(features, winners, losers, l2_penalty)

    # Reuse the solver for Platt scaling: pair each example with a zero row that positives beat.
    inputs = np.vstack(
        [np.column_stack([features @ weights, np.ones(len(is_positive))]), [0.0, 0.0]]
    )
    rows = np.arange(len(is_positive))
    zero_row = len(is_positive)
    slope, bias = fit_bradley_terry(
        inputs,
        np.where(is_positive, rows, zero_row),
        np.where(is_positive, zero_row, rows),
        1e-4,
    )
    oversampling = (is_positive.sum() / label_counts[1]) / (
        (~is_positive).sum() / label_counts[0]
    )
    return QualityModel(weights, float(slope), float(bias - np.log(oversampling)))


def score_quality(
    docs: DataFrame, model: QualityModel, reject_fraction: float | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``merit`` (raw score), ``score`` and ``predicted`` label.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 when it is at least 0.5. A score of 0.5
    corresponds to the ``reject_fraction`` quantile of all raw scores. This defaults to the model's
    expected fraction of low-quality documents, so nothing is rejected from a clean corpus. Equal
    raw scores get the same prediction. Every row is scored regardless of its id, including rows
    with null or empty text.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        raw_scores = (extract_text_features(batch["text"]) * model.weights).sum(axis=1)
        return {"doc_id": batch["doc_id"], "merit": raw_scores}

    scored = materialize(
        map_batches(select_texts(docs), score_batch, "doc_id long, merit double"),
        "merits",
    )
    score = 1 / (
        1
        + F.exp(_find_score_threshold(scored, model, reject_fraction) - F.col("merit"))
    )
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit Bradley-Terry weights to pairs where row ``winners[i]`` is preferred to ``losers[i]``.

    Newton's method minimizes the logistic loss plus ``l2_penalty / 2`` times the squared L2 norm.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for start in range(0, len(winners), _PAIR_BATCH_SIZE):
            pairs = slice(start, start + _PAIR_BATCH_SIZE)
            differences = features[winners[pairs]] - features[losers[pairs]]
            misrank_prob = _sigmoid(-differences @ weights)
            scaled = differences * np.sqrt(misrank_prob * (1 - misrank_prob))[:, None]
            gradient -= misrank_prob @ differences
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and a positive-class mask for up to ``per_label`` documents of each label."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = extract_text_features(batch["text"]).astype(np.float32)
        feature_lists = list_array(
            features.ravel(), np.arange(batch.num_rows + 1) * FEATURE_COUNT
        )
        return {
            "doc_id": batch["doc_id"],
            "good": batch["good"],
            "features": feature_lists,
        }

    negatives, positives = (
        labels.filter(F.col("quality") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        for label in (0, 1)
    )
    sampled = negatives.union(positives).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    featurized = map_batches(
        select_texts(docs).join(F.broadcast(sampled), "doc_id"),
        featurize_batch,
        "doc_id long, good boolean, features array<float>",
    )
    deduplicated = featurized.groupBy("doc_id", "good").agg(
        F.min("features").alias("features")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    return features.astype(float), table["good"].to_numpy()


def _find_score_threshold(
    scored: DataFrame, model: QualityModel, reject_fraction: float | None
) -> float:
    """Return the raw score threshold, midway between bins, that best meets ``reject_fraction``."""
    histogram = sorted(
        scored.groupBy(F.floor(F.col("merit") / _RAW_SCORE_STEP)).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    centers = (bins + 0.5) * _RAW_SCORE_STEP
    if reject_fraction is None:
        reject_fraction = np.average(
            _sigmoid(-model.slope * centers - model.bias), weights=counts
        )
    thresholds = np.concatenate(
        [centers[:1] - 1, (centers[:-1] + centers[1:]) / 2, centers[-1:] + 1]
    )
    fractions_below = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    return float(thresholds[np.abs(fractions_below - reject_fraction).argmin()])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
