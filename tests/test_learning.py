"""Tests for model accuracy on held-out data and for data leakage."""

import pandas as pd
import pytest

from certfleet.learning.anomalies import endpoint_anomalies
from certfleet.learning.check_failure import predict_check_failure
from certfleet.learning.error_causes import learn_error_cause
from certfleet.learning.error_families import cluster_error_templates
from certfleet.learning.missed_renewal import predict_missed_renewal
from certfleet.plans import learning as jobs
from certfleet.plans.defaults import RENEWAL_CUTOFF, TRAINING_CUTOFF
from certfleet.sources import schemas
from tests.support.rows import (
    DAY,
    CERT_EXPIRED_ERROR,
    NOW,
    TIMEOUT_ERROR,
    make_attempt,
    create_attempts_df,
    make_certificate,
    create_checks_df,
    create_df,
    make_attempt_history,
    create_hosts_df,
    collect_sorted_rows,
)
from tests.support.sql_comparison import run_reference_query


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def checks(data_dir) -> pd.DataFrame:
    columns = [
        "run_id",
        "endpoint_id",
        "observed_at",
        "is_valid",
        "cert_status",
        "days_to_expiry",
    ]
    return (
        run_reference_query("checks", data_dir)
        .sort_by("check_no")
        .select(columns)
        .to_pandas()
    )


def test_failure_predictions_halve_baseline_brier_score(spark, data_dir, checks):
    predictions = jobs.predict_check_failure(spark, data_dir).toArrow().to_pandas()

    train_mask = checks.observed_at < TRAINING_CUTOFF
    held_out = checks[~train_mask].merge(
        predictions, on=["run_id", "endpoint_id"], validate="1:1"
    )
    assert len(held_out) == len(predictions) == (~train_mask).sum()
    assert (held_out.failed == ~held_out.is_valid).all()
    assert predictions.failure_probability.between(0, 1).all()

    def compute_brier_score(probability) -> float:
        return ((probability - predictions.failed) ** 2).mean()

    base_rate = 1 - checks.is_valid[train_mask].mean()
    assert (
        compute_brier_score(predictions.failure_probability)
        <= compute_brier_score(base_rate) / 2
    )


def test_lapse_predictions_meet_roc_auc_threshold(spark, data_dir, checks):
    predictions = jobs.predict_missed_renewal(spark, data_dir).toArrow().to_pandas()
    predictions = predictions.set_index("endpoint_id")

    latest_checks = (
        checks[checks.observed_at < RENEWAL_CUTOFF].groupby("endpoint_id").tail(1)
    )
    expiring = latest_checks[latest_checks.cert_status == "expiring soon"].set_index(
        "endpoint_id"
    )
    in_horizon = checks.observed_at.between(
        RENEWAL_CUTOFF, RENEWAL_CUTOFF + 18 * DAY, "left"
    )
    lapsed_ids = set(checks[in_horizon & (checks.cert_status == "expired")].endpoint_id)
    assert predictions.days_to_expiry.to_dict() == expiring.days_to_expiry.to_dict()
    assert set(predictions.index[predictions.lapsed]) == lapsed_ids & set(
        expiring.index
    )

    num_positive = predictions.lapsed.sum()
    num_negative = (~predictions.lapsed).sum()
    rank_sum = predictions.lapse_probability.rank()[predictions.lapsed].sum()
    area_under_roc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert area_under_roc >= 0.8


def test_predicted_causes_match_held_out_labels(spark, data_dir):
    predictions = jobs.learn_error_cause(spark, data_dir).toArrow().to_pandas()

    labelled = predictions.merge(
        pd.read_parquet(f"{data_dir}/triage_labels.parquet"), validate="1:1"
    )
    assert len(labelled) == (predictions.role != "unlabelled").sum()
    held_out = labelled[labelled.role == "test"]
    is_correct = held_out.predicted_cause == held_out.cause
    assert is_correct.mean() >= 0.88
    assert is_correct.groupby(held_out.cause).mean().min() >= 0.5


def test_check_outcome_does_not_leak_into_its_prediction(spark):
    def predict(last_outcome: dict | str) -> list[float]:
        healthy_attempts = make_attempt_history(
            [{}] * 5 + [last_outcome], endpoint_id=1
        )
        failing_attempts = make_attempt_history(
            [TIMEOUT_ERROR] * 5 + [last_outcome], endpoint_id=2
        )
        predictions = predict_check_failure(
            create_checks_df(spark, healthy_attempts + failing_attempts), NOW + 5 * DAY
        )
        return [
            probability
            for _, probability in collect_sorted_rows(
                predictions, "endpoint_id", "failure_probability"
            )
        ]

    healthy_score, failing_score = predict({})
    assert healthy_score < 0.5 < failing_score
    assert predict(CERT_EXPIRED_ERROR) == pytest.approx([healthy_score, failing_score])


def test_post_cutoff_data_does_not_leak_into_lapse_predictions(spark):
    def make_expiring_cert(day: int) -> dict:
        return make_certificate(ends=NOW + (day + 1) * DAY)

    def predict(future_outcome: dict | str) -> list[tuple]:
        timely_renewal = make_attempt_history(
            [make_expiring_cert(0), {}, {}, make_expiring_cert(3), future_outcome],
            endpoint_id=1,
        )
        missed_renewal = make_attempt_history(
            [
                make_expiring_cert(0),
                CERT_EXPIRED_ERROR,
                {},
                make_expiring_cert(3),
                future_outcome,
            ],
            endpoint_id=2,
        )
        hosts = create_hosts_df(
            spark, [(1, None, None, "careful"), (2, None, None, "careless")]
        )
        checks = create_checks_df(spark, timely_renewal + missed_renewal)
        predictions = predict_missed_renewal(
            checks, hosts, NOW + 3.5 * DAY, horizon=2 * DAY
        )
        return collect_sorted_rows(
            predictions, "endpoint_id", "lapse_probability", "lapsed"
        )

    _, scores_if_renewed, lapsed = zip(*predict({}))
    assert scores_if_renewed[0] < scores_if_renewed[1] and not any(lapsed)
    _, scores_if_lapsed, lapsed = zip(*predict(CERT_EXPIRED_ERROR))
    assert scores_if_lapsed == pytest.approx(scores_if_renewed) and all(lapsed)


def test_post_cutoff_labels_are_excluded_from_training(spark):
    attempts = create_attempts_df(
        spark,
        [
            make_attempt(1, error="tunnel closed by rule 7", observed_at=NOW - DAY),
            make_attempt(2, error="resolver busy", observed_at=NOW - DAY),
            *(make_attempt(n, error="tunnel closed by rule 12") for n in (3, 4)),
            make_attempt(5, error="the resolver is gone", hostname=None),
        ],
    )
    causes = [(1, "proxy"), (2, "dns"), (3, "network"), (4, "network"), (99, "input")]
    labels = create_df(spark, schemas.TRIAGE_LABELS, causes)

    assert collect_sorted_rows(learn_error_cause(attempts, labels, NOW)) == [
        (1, "train", "proxy"),
        (2, "train", "dns"),
        (3, "test", "proxy"),
        (4, "test", "proxy"),
        (5, "unlabelled", "dns"),
    ]
    untrained_predictions = learn_error_cause(attempts, labels, NOW - 2 * DAY)
    assert (
        collect_sorted_rows(untrained_predictions, "predicted_cause") == [(None,)] * 5
    )


def test_clustering_recovers_synthetic_error_families(spark):
    prefixes = [
        "tunnel closed by gateway rule",
        "no cipher in common with peer",
        "resolver has too many lookups",
        "échange interrompu à cette étape",
    ]
    suffix_counts = {"#": 50, "(north)": 5, "(south)": 5, "again": 1, "today": 1}
    templates = [
        (f"{prefix} {suffix}", count)
        for prefix in prefixes
        for suffix, count in suffix_counts.items()
    ]
    templates_df = create_df(
        spark, "template string, attempts bigint", [*templates, ("", 7)]
    )

    families = cluster_error_templates(templates_df)

    assert collect_sorted_rows(
        families, "template", "family", "family_attempts"
    ) == sorted(
        [
            (f"{prefix} {suffix}", f"{prefix} #", 62)
            for prefix in prefixes
            for suffix in suffix_counts
        ]
        + [("", "", 7)]
    )
    for family, keywords in set(
        collect_sorted_rows(families.where("family <> ''"), "family", "keywords")
    ):
        assert len(set(keywords.split()) & set(family.split())) == 3


def test_injected_anomalies_are_flagged_and_routine_changes_are_not(spark):
    def make_issued_cert(
        days_ago: int, lifetime_days: int = 90, issuer: str = "Acme"
    ) -> dict:
        lifetime = lifetime_days * DAY
        return make_certificate(
            ends=NOW - days_ago * DAY + lifetime, lifetime=lifetime, issuer=issuer
        )

    renewal_due_cert = make_issued_cert(days_ago=55)
    new_cert = make_issued_cert(days_ago=1)
    outcomes_by_endpoint = {
        1: (
            renewal_due_cert,
            make_issued_cert(-5, lifetime_days=2, issuer="Middlebox")
            | {"elapsed_ms": 900},
        ),
        2: (new_cert, renewal_due_cert),
        3: (renewal_due_cert, make_issued_cert(-5)),
        4: (renewal_due_cert, make_issued_cert(-5, issuer="Other")),
        5: (renewal_due_cert, renewal_due_cert | {"elapsed_ms": 900}),
        6: (
            make_issued_cert(55, issuer="Small"),
            make_issued_cert(-5) | {"elapsed_ms": 900},
        ),
        7: (renewal_due_cert, make_issued_cert(-5, issuer="") | {"elapsed_ms": 900}),
        8: (renewal_due_cert, make_issued_cert(-5) | {"issuer": [], "elapsed_ms": 900}),
    }
    attempts = [
        row
        for endpoint_id, (baseline, latest) in outcomes_by_endpoint.items()
        for row in make_attempt_history(
            [baseline] * 4 + [TIMEOUT_ERROR, latest], endpoint_id
        )
    ]

    anomalies = endpoint_anomalies(create_checks_df(spark, attempts))

    assert collect_sorted_rows(
        anomalies, "endpoint_id", "run_id", "suspicion", "signals", "usual_issuer"
    ) == [
        (1, 5, "interception", "new_issuer,unusual_lifetime,slow_handshake", "Acme"),
        (2, 5, "wrong_deployment", "early_replacement,older_certificate", "Acme"),
    ]
