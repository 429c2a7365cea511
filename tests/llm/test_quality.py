"""Test Bradley-Terry model fitting, held-out accuracy and quantile thresholding."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from certfleet.llm import queries
from certfleet.llm.corpus import read_table
from certfleet.llm.quality import fit_bradley_terry, fit_quality_model, score_quality
from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    # Simulate low-quality documents by repeating a single word.
    rows = [
        (i, text(random_words(i, 80) if i % 4 else random_words(i, 1) * 80))
        for i in range(200)
    ]
    label_rows = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, rows + rows[:5]), labels(spark, label_rows), 40
    )


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(500, 3))
    left, right = rng.integers(0, 500, (2, 20_000))
    left_wins = (
        rng.logistic(size=20_000) < (features[left] - features[right]) @ true_weights
    )
    fitted_weights = fit_bradley_terry(
        features,
        np.where(left_wins, left, right),
        np.where(left_wins, right, left),
        0.1,
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_id(queries.quality_scores(spark, data_dir))
    assert len(scores) == read_table(spark, data_dir, "documents").count()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    label_rows = read_table(spark, data_dir, "labels").collect()
    held_out_rows = [row for row in label_rows if scores[row.doc_id].held_out]
    for label in (0, 1):
        is_correct = [
            scores[row.doc_id].predicted == label
            for row in held_out_rows
            if row.quality == label
        ]
        assert np.mean(is_correct) > 0.95


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_labels_df = labels_df.withColumn(
        "quality",
        F.when(is_held_out, 1 - labels_df.quality).otherwise(labels_df.quality),
    )
    expected = collect_by_id(queries.score_with_holdout(docs_df, labels_df))
    assert (
        collect_by_id(
            queries.score_with_holdout(docs_df.repartition(5), flipped_labels_df)
        )
        == expected
    )


def test_clean_documents_are_rejected_only_with_explicit_quantile(spark, model):
    clean_df = documents(
        spark,
        [(doc_id, text(random_words(doc_id, 80))) for doc_id in range(1000, 1100)],
    )
    assert score_quality(clean_df, model).filter("predicted = 0").count() == 0
    rejected_count = score_quality(clean_df, model, 0.3).filter("predicted = 0").count()
    assert rejected_count == pytest.approx(30, abs=3)


def test_handles_edge_case_rows(spark, model):
    clean_text = text(random_words(1, 80))
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, clean_text + " spam" * 500_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "merit", "score", "quality"
    )
    scored_rows = sorted(
        score_quality(docs_df, model).collect(), key=lambda row: row.doc_id or 3
    )
    null_row, empty_row, *clean_rows, trailing_spam_row = scored_rows
    assert null_row.score == empty_row.score and 0 <= empty_row.score <= 1
    assert [(row.score, row.predicted) for row in clean_rows] == [
        (clean_rows[0].score, 1)
    ] * 3
    assert trailing_spam_row.predicted == 0


def test_accepts_all_documents_when_a_label_class_is_missing(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    empty_df = documents(spark, [])
    single_class_model = fit_quality_model(docs_df, labels(spark, [(1, 1)]))
    assert [
        row.predicted for row in score_quality(docs_df, single_class_model).collect()
    ] == [1, 1]
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, labels(spark, []))).count()
        == 0
    )
