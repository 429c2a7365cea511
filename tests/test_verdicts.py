"""Tests for deriving verdicts from probe attempts."""

from certfleet.operators import verdicts
from tests.support.rows import (
    DAY,
    CERT_EXPIRED_ERROR,
    NOW,
    TIMEOUT_ERROR,
    make_attempt,
    create_attempts_df,
    make_certificate,
    create_checks_df,
    collect_sorted_rows,
)


def test_successful_retry_produces_verdict_without_error(spark):
    checks_df = create_checks_df(
        spark,
        [
            make_attempt(1, error=TIMEOUT_ERROR),
            make_attempt(2, attempt=2, **make_certificate(ends=NOW + 10 * DAY)),
        ],
    )
    assert collect_sorted_rows(checks_df, *verdicts.VERDICT_COLUMNS) == [
        (True, "Acme", "a.example", "2023-08-15", "2024-02-11", 10, "expiring soon")
        + ("SSL_CERT_OK", "", "NO_ALERT")
    ]


def test_verdict_uses_last_error_when_both_attempts_fail(spark):
    checks_df = create_checks_df(
        spark,
        [
            make_attempt(9, error=TIMEOUT_ERROR),
            make_attempt(2, attempt=2, error=CERT_EXPIRED_ERROR),
        ],
    )
    assert collect_sorted_rows(checks_df, *verdicts.VERDICT_COLUMNS) == [
        (False, "N/A", "N/A", "N/A", "N/A", None, "expired")
        + ("SSL_CERT_ERROR", CERT_EXPIRED_ERROR, "INVALID_ALERT")
    ]


def test_fetched_certificate_counts_as_success_despite_expiry_or_malformed_hostname(
    spark,
):
    checks_df = create_checks_df(
        spark, [make_attempt(1, hostname="a_b", **make_certificate(ends=NOW - DAY))]
    )
    assert collect_sorted_rows(
        checks_df, "is_valid", "cert_status", "issue_category", "alert_type"
    ) == [(True, "expired", "SSL_CERT_OK", "NO_ALERT")]


def test_verdict_uses_first_success_or_falls_back_to_last_failure(spark):
    attempts_df = create_attempts_df(
        spark,
        [
            make_attempt(13, endpoint_id=1),
            make_attempt(12, endpoint_id=1),
            make_attempt(11, endpoint_id=1, attempt=2),
            *[make_attempt(21, endpoint_id=2, error="")] * 3,
            make_attempt(31, endpoint_id=3, attempt=2, not_before="soon"),
            make_attempt(-(2**63), endpoint_id=4, error="first"),
            make_attempt(2**63 - 1, endpoint_id=4, error="last"),
        ],
    )
    assert collect_sorted_rows(
        verdicts.resolve_attempts(attempts_df).drop("run_id")
    ) == [
        (1, 12, 1, True, None, 3),
        (2, 21, 1, False, "", 1),
        (3, 31, 2, False, "unparseable certificate date", 1),
        (4, 2**63 - 1, 1, False, "last", 2),
    ]
    assert collect_sorted_rows(verdicts.assess(attempts_df), "attempt_id") == [
        (12,),
        (21,),
        (31,),
        (2**63 - 1,),
    ]


def test_stored_attempts_can_be_reassessed_with_different_expiry_threshold(spark):
    attempts_df = create_attempts_df(
        spark, [make_attempt(1, **make_certificate(ends=NOW + 45 * DAY))]
    )
    statuses = [
        collect_sorted_rows(verdicts.assess(attempts_df, threshold_days), "cert_status")
        for threshold_days in (30, 45)
    ]
    assert statuses == [[("valid",)], [("expiring soon",)]]
