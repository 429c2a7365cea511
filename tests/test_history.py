"""Tests for per-endpoint history operators against hand-computed expected values."""

from datetime import date

from certfleet.operators import history as operators
from certfleet.operators import inventory, renewals
from tests.support.rows import (
    DAY,
    CERT_EXPIRED_ERROR,
    DNS_ERROR,
    NOW,
    TIMEOUT_ERROR,
    make_certificate,
    create_checks_df,
    make_attempt_history,
    create_hosts_df,
    collect_sorted_rows,
)

HEALTHY_CERT = make_certificate(ends=NOW + 90 * DAY, serial="02")
EXPIRING_CERT = make_certificate(ends=NOW + 3 * DAY)


def day(offset: int):
    return NOW + offset * DAY


def test_recurring_status_starts_new_period(spark):
    checks = create_checks_df(
        spark,
        make_attempt_history(
            [HEALTHY_CERT, HEALTHY_CERT, TIMEOUT_ERROR, DNS_ERROR, HEALTHY_CERT]
        ),
    )
    assert collect_sorted_rows(
        operators.build_status_history(checks).drop("endpoint_id")
    ) == [
        (1, "valid", "SSL_CERT_OK", day(0), day(2), 2),
        (2, "invalid", "NETWORK_ERROR", day(2), day(3), 1),
        (3, "invalid", "DATA_INPUT_ERROR", day(3), day(4), 1),
        (4, "valid", "SSL_CERT_OK", day(4), None, 1),
    ]


def test_alerts_are_raised_changed_and_cleared_but_not_repeated(spark):
    checks = create_checks_df(
        spark,
        make_attempt_history(
            [
                HEALTHY_CERT,
                EXPIRING_CERT,
                EXPIRING_CERT,
                CERT_EXPIRED_ERROR,
                HEALTHY_CERT,
            ]
        ),
    )
    alerts = operators.status_alerts(checks)
    assert collect_sorted_rows(alerts, "run_id", "alert") == [
        (1, "raised"),
        (3, "changed"),
        (4, "cleared"),
    ]


def test_timeout_does_not_end_lapse_or_reset_warning_count(spark):
    warning_outcomes = [EXPIRING_CERT, TIMEOUT_ERROR, EXPIRING_CERT]
    lapse_outcomes = [CERT_EXPIRED_ERROR, TIMEOUT_ERROR, make_certificate(ends=day(3))]
    outcomes = [*warning_outcomes, *lapse_outcomes, HEALTHY_CERT, CERT_EXPIRED_ERROR]
    incidents = operators.find_lapse_incidents(
        create_checks_df(spark, make_attempt_history(outcomes))
    )
    assert collect_sorted_rows(incidents.drop("endpoint_id")) == [
        (1, day(3), day(6), 2, 2),
        (2, day(7), None, 1, 0),
    ]


def test_status_duration_is_split_by_month_and_capped_at_one_week(spark):
    checks = create_checks_df(
        spark, make_attempt_history([HEALTHY_CERT, TIMEOUT_ERROR], start=day(-1))
    )
    half_day_s = 43_200
    assert collect_sorted_rows(
        operators.compute_monthly_availability(checks, day(20)).drop("endpoint_id")
    ) == [
        (date(2024, 1, 1), half_day_s, half_day_s, 1.0),
        (date(2024, 2, 1), 15 * half_day_s, half_day_s, 1 / 15),
    ]


def test_flapping_requires_status_changes_within_window(spark):
    frequent_changes = make_attempt_history(
        [HEALTHY_CERT, TIMEOUT_ERROR] * 3, endpoint_id=1
    )
    infrequent_changes = make_attempt_history(
        ([HEALTHY_CERT] * 2 + [TIMEOUT_ERROR] * 2) * 3, endpoint_id=2
    )
    flapping = operators.find_flapping_endpoints(
        create_checks_df(spark, frequent_changes + infrequent_changes), within=3 * DAY
    )
    assert collect_sorted_rows(flapping) == [(1, 6, 5, 4, day(4))]


def test_any_response_resets_unreachable_streak(spark):
    unreachable = make_attempt_history(
        [HEALTHY_CERT] + [TIMEOUT_ERROR] * 4 + [DNS_ERROR], endpoint_id=1
    )
    responded = make_attempt_history(
        [TIMEOUT_ERROR] * 5 + [CERT_EXPIRED_ERROR, TIMEOUT_ERROR], endpoint_id=2
    )
    unlisted = make_attempt_history([TIMEOUT_ERROR] * 5, endpoint_id=3)
    hosts = create_hosts_df(spark, [(1, "as.listed", 1), (2, "b.example", 443)])
    dead_endpoints = operators.find_dead_endpoints(
        create_checks_df(spark, unreachable + responded + unlisted), hosts
    )
    assert collect_sorted_rows(dead_endpoints) == [
        (1, "as.listed", 1, 5, day(1), DNS_ERROR, True)
    ]


def test_renewals_skip_failures_and_include_rollbacks(spark):
    checks = create_checks_df(
        spark,
        make_attempt_history(
            [EXPIRING_CERT, TIMEOUT_ERROR, HEALTHY_CERT, HEALTHY_CERT, EXPIRING_CERT]
        ),
    )
    events = renewals.find_renewal_events(checks)
    assert collect_sorted_rows(
        events, "run_id", "old_serial", "new_serial", "lead_days", "extension_days"
    ) == [
        (2, "01", "02", 1, 87),
        (4, "02", "01", 86, -87),
    ]


def test_last_known_certificate_matches_by_address_without_lookahead(spark):
    failed_attempts = make_attempt_history(
        [CERT_EXPIRED_ERROR, TIMEOUT_ERROR, CERT_EXPIRED_ERROR], endpoint_id=1
    )
    same_address_attempts = make_attempt_history(
        [TIMEOUT_ERROR, EXPIRING_CERT, TIMEOUT_ERROR, HEALTHY_CERT], endpoint_id=2
    )
    last_known = inventory.find_last_known_certificates(
        create_checks_df(spark, failed_attempts + same_address_attempts)
    )
    assert collect_sorted_rows(last_known, "run_id", "known_valid_to", "known_at") == [
        (0, None, None),
        (2, "2024-02-04", day(1)),
    ]
