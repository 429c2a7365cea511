"""End-to-end job tests on small datasets with manually calculated expected results."""

import json
from datetime import date

import pytest

from certfleet.plans import certificates, health, hosts, monitoring, reporting
from tests.support.rows import (
    DAY,
    CERT_EXPIRED_ERROR,
    MICROSECOND,
    MINUTE,
    DNS_ERROR,
    NOW,
    SECOND,
    TIMEOUT_ERROR,
    make_attempt,
    make_certificate,
    format_certificate_date,
    make_attempt_history,
    collect_sorted_rows,
    write_fleet,
)

ONE_RUN = [(1, NOW, NOW)]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a job on the given tables and collects the selected columns as sorted rows."""

    def run_job(job, *columns: str, **tables: list) -> list[tuple]:
        return collect_sorted_rows(
            job(spark, write_fleet(tmp_path_factory.mktemp("fleet"), **tables)),
            *columns
        )

    return run_job


def make_run_attempt(endpoint_id: int, run_id: int = 1, **columns: object) -> dict:
    return make_attempt(
        100 * run_id + endpoint_id, endpoint_id=endpoint_id, run_id=run_id, **columns
    )


def make_certificate_expiring_in(days: float, **overrides: object) -> dict:
    return make_certificate(ends=NOW + days * DAY, **overrides)


def test_scans_preserve_nulls_and_duplicates(run):
    host_rows = [(1, "A.example ", 443), (2, "A.example ", 443), (3, None, None)]
    actual = run(monitoring.scan_hosts, host_list=host_rows)
    assert actual == [(None, None), *[("A.example ", 443)] * 2]
    archive_rows = [{"cert_status": " EXPIRED"}, {"cert_status": " EXPIRED"}, {}]
    for job, status in (
        (reporting.scan_results, " EXPIRED"),
        (reporting.lower_status, " expired"),
    ):
        assert run(job, "cert_status", result_archive=archive_rows) == [
            (None,),
            (status,),
            (status,),
        ]


def test_latest_archived_run_is_global_not_per_host(run):
    early = "2024-01-09 23:00:00"
    late = "2024-01-10 08:00:00"
    host_run_dates = [
        ("old", early),
        ("new", early),
        ("new", late),
        ("new", late),
        ("undated", None),
    ]
    archive_rows = [
        {"hostname": hostname, "run_date": run_date}
        for hostname, run_date in host_run_dates
    ]
    assert run(reporting.latest_run_date, result_archive=archive_rows) == [(late,)]
    assert (
        run(reporting.latest_run_rows, "hostname", result_archive=archive_rows)
        == [("new",)] * 2
    )


def test_report_sections_use_latest_finished_run(run):
    fleet = {
        "probe_runs": [(1, NOW, NOW), (2, NOW, NOW), (3, NOW + DAY, None)],
        "probe_attempts": [
            *(
                make_run_attempt(1, run_id, **make_certificate_expiring_in(5))
                for run_id in (1, 3)
            ),
            *(
                make_run_attempt(endpoint_id, 2, **make_certificate_expiring_in(30.9))
                for endpoint_id in (1, 2)
            ),
            make_run_attempt(3, 2, **make_certificate_expiring_in(31)),
            make_run_attempt(4, 2, **make_certificate(NOW - SECOND)),
            make_run_attempt(5, 2, error=CERT_EXPIRED_ERROR),
            make_run_attempt(6, 2, error=TIMEOUT_ERROR, hostname=None),
        ],
    }
    address = ("a.example", 443)
    assert (
        run(reporting.expiring_report, **fleet)
        == [(*address, "Acme", "2024-03-03", 30)] * 2
    )
    assert run(reporting.expired_report, **fleet) == [
        (*address, "Acme", "2024-02-01"),
        (*address, "N/A", "N/A"),
    ]
    assert run(reporting.invalid_report, **fleet) == [(None, 443, TIMEOUT_ERROR)]


def test_inventory_uses_latest_observation_per_certificate(run):
    attempts = [
        make_run_attempt(1, observed_at=NOW - DAY),
        make_run_attempt(1, 2, hostname="A.EXAMPLE"),
        make_run_attempt(
            2,
            2,
            hostname=None,
            **make_certificate_expiring_in(10, subject="last.example")
        ),
        make_run_attempt(3, **make_certificate(issuer="acme")),
        make_run_attempt(4, **make_certificate(serial=None)),
    ]
    assert run(certificates.certificate_inventory, probe_attempts=attempts) == [
        (
            "Acme",
            "01",
            "last.example",
            "2023-08-15",
            "2024-02-11",
            NOW - DAY,
            NOW,
            3,
            2,
            1,
        ),
        ("acme", "01", "a.example", "2023-11-03", "2024-05-01", NOW, NOW, 1, 1, 1),
    ]


def test_partial_rollouts_detect_one_second_expiry_difference(run):
    attempts = [
        make_run_attempt(1, **make_certificate(NOW + DAY, subject="A.example")),
        *(
            make_run_attempt(
                endpoint_id, **make_certificate(NOW + DAY + SECOND, issuer="Other")
            )
            for endpoint_id in (2, 3)
        ),
        *(
            make_run_attempt(
                endpoint_id, **make_certificate_expiring_in(endpoint_id, subject="")
            )
            for endpoint_id in (4, 5)
        ),
        make_run_attempt(1, 2, **make_certificate_expiring_in(0)),
    ]
    assert run(certificates.partial_rollouts, probe_attempts=attempts) == [
        (1, 1, "a.example", 443, "A.example", "2024-02-02", "2024-02-02", 2)
    ]


def test_expiry_calendar_uses_latest_observations_and_includes_expired_in_running_total(
    run,
):
    attempts = [
        *make_attempt_history(
            [
                make_certificate_expiring_in(-9),
                make_certificate_expiring_in(1),
                TIMEOUT_ERROR,
            ]
        ),
        *(
            make_run_attempt(endpoint_id, **make_certificate_expiring_in(days))
            for endpoint_id, days in {2: 1, 3: -5, 4: 89, 5: 90, 9: 1}.items()
        ),
    ]
    calendar_rows = run(
        certificates.expiry_calendar,
        probe_attempts=attempts,
        host_list=zip(range(1, 7)),
    )
    assert len(calendar_rows) == 90
    assert calendar_rows[:3] + calendar_rows[-1:] == [
        (date(2024, 2, 1), 0, 0, 1),
        (date(2024, 2, 2), 2, 1, 3),
        (date(2024, 2, 3), 0, 0, 3),
        (date(2024, 4, 30), 1, 1, 4),
    ]


def test_issuer_exposure_is_share_of_successfully_checked_endpoints(run):
    attempts = [
        make_run_attempt(1, **make_certificate_expiring_in(30)),
        make_run_attempt(2, **make_certificate_expiring_in(-2)),
        make_run_attempt(3, **make_certificate_expiring_in(50, serial=None)),
    ]
    attempts += [
        make_run_attempt(4, issuer=[]),
        make_run_attempt(5, error=TIMEOUT_ERROR),
    ]
    assert run(certificates.issuer_exposure, probe_attempts=attempts) == [
        (1, "Acme", 3, 1, 1, 1, -2, 0.75),
        (1, "N/A", 1, 1, 0, 0, 90, 0.25),
    ]


def test_higher_threshold_only_reclassifies_valid_as_expiring(run):
    attempts = [
        make_run_attempt(endpoint_id, **make_certificate_expiring_in(days))
        for endpoint_id, days in enumerate([-1, 0, 7.9, 15, 91])
    ]
    assert run(
        health.threshold_sweep,
        probe_attempts=[*attempts, make_run_attempt(9, error="")],
    ) == [
        (1, threshold, 4 - expiring_count, expiring_count, 1, 1)
        for threshold, expiring_count in {
            0: 1,
            7: 2,
            14: 2,
            30: 3,
            60: 3,
            90: 3,
        }.items()
    ]


def test_renewal_priorities_rank_by_endpoint_count_then_days_left_then_certificate_key(
    run,
):
    served_certs = [
        ("W", 20),
        ("W", 25),
        ("W", 25),
        ("b", 5),
        ("B", 5),
        ("Z", -1),
        ("fine", 31),
    ]
    attempts = [
        make_run_attempt(
            endpoint_id, **make_certificate_expiring_in(days, serial=serial)
        )
        for endpoint_id, (serial, days) in enumerate(served_certs)
    ]
    host_rows = [
        {"endpoint_id": endpoint_id, "team": team}
        for endpoint_id, team in {0: "web", 1: "WEB", 3: None}.items()
    ]
    fleet = {"probe_runs": ONE_RUN, "probe_attempts": attempts, "host_list": host_rows}
    assert run(certificates.renewal_priorities, **fleet) == [
        (1, "Acme", "W", 3, 2, 20),
        (2, "Acme", "Z", 1, 0, -1),
        (3, "Acme", "B", 1, 0, 5),
        (4, "Acme", "b", 1, 0, 5),
    ]


def test_run_diff_and_trend_order_runs_by_start_time(run):
    timed_out = {"error": TIMEOUT_ERROR}
    previous_outcomes = {1: {}, 2: {}, 3: timed_out, 4: timed_out, 5: {}}
    latest_outcomes = {
        1: {},
        2: timed_out | {"port": None},
        3: {},
        4: {"error": "odd"},
        6: make_certificate_expiring_in(3),
    }
    fleet = {
        "probe_runs": [
            (9, NOW - DAY, NOW),
            (1, NOW, NOW),
            (2, NOW, NOW),
            (3, NOW + DAY, None),
        ],
        "probe_attempts": [
            make_run_attempt(endpoint_id, run_id, **columns)
            for run_id, outcomes in {
                1: previous_outcomes,
                2: latest_outcomes,
                3: previous_outcomes,
            }.items()
            for endpoint_id, columns in outcomes.items()
        ],
    }
    assert run(
        health.run_diff, "endpoint_id", "port", "change_kind", "old_status", **fleet
    ) == [
        (2, None, "new_finding", "valid"),
        (3, 443, "resolved", "invalid"),
        (4, 443, "changed", "invalid"),
        (5, 443, "dropped", "valid"),
        (6, 443, "added", None),
    ]
    assert run(health.run_trend, **fleet) == [
        (1, 5, 3, 0, 0, 2, 0, 2, 0, 0, 0.4, 2),
        (2, 5, 2, 1, 0, 2, 0, 1, 0, 1, 0.6, 1),
        (9, *[0] * 9, None, None),
    ]


def test_health_rolls_up_to_every_parent_domain(run):
    days_by_hostname = {
        "A.b.example\n": 3,
        "c.example": 40,
        "single": 50,
        "bad_name.example": -1,
    }
    attempts = [
        make_run_attempt(
            endpoint_id,
            hostname=hostname,
            **make_certificate_expiring_in(days_by_hostname[hostname])
        )
        for endpoint_id, hostname in enumerate(days_by_hostname)
    ]
    attempts.append(make_run_attempt(9, hostname="x.test", error=TIMEOUT_ERROR))
    assert run(
        reporting.domain_rollup, probe_runs=ONE_RUN, probe_attempts=attempts
    ) == [
        ("(all)", 0, 5, 2, 1, 1, 1, -1),
        ("(malformed)", 0, 1, 0, 0, 1, 0, -1),
        ("b.example", 2, 1, 0, 1, 0, 0, 3),
        ("example", 1, 2, 1, 1, 0, 0, 3),
        ("test", 1, 1, 0, 0, 0, 1, None),
    ]


def test_retries_are_grouped_by_first_failure_reason(run):
    retry = make_attempt(1, endpoint_id=1, attempt=2, elapsed_ms=70)
    attempts = [
        make_run_attempt(endpoint_id, error=TIMEOUT_ERROR) for endpoint_id in (1, 2, 3)
    ] + [retry, retry, make_run_attempt(5)]
    attempts += [
        make_attempt(2, endpoint_id=2, attempt=2, error="odd", elapsed_ms=None)
    ]
    attempts += [make_run_attempt(4, error=DNS_ERROR)]
    assert run(health.retry_effectiveness, probe_attempts=attempts) == [
        ("Nonexistent Domain", 1, 0, 0, None, 0),
        ("Unreachable", 3, 2, 1, 0.5, 70),
    ]


def test_shared_address_outage_requires_five_checks_and_half_failing(run):
    records = [("a.example", "A", "192.0.2.1"), ("b.example", "CNAME", "A.example.")]
    hostnames = [
        "a.example",
        "B.example",
        "b.example",
        "a.example",
        "a.example",
        "a.example",
    ]
    attempts = [
        make_run_attempt(
            endpoint_id,
            run_id,
            hostname=hostname,
            observed_at=NOW + endpoint_id * MINUTE,
            error=error,
        )
        for run_id, (check_count, failure_count) in {
            1: (6, 3),
            2: (5, 2),
            3: (4, 4),
        }.items()
        for endpoint_id, (hostname, error) in enumerate(
            zip(hostnames[:check_count], [TIMEOUT_ERROR] * failure_count + [None] * 6)
        )
    ]
    assert run(
        health.shared_address_outages, probe_attempts=attempts, dns_records=records
    ) == [(1, "192.0.2.1", 6, 3, 2, NOW, NOW + 2 * MINUTE)]


def test_team_renewal_stats_count_late_renewals_lapses_and_ignored_warnings(run):
    old_cert = make_certificate_expiring_in(1.5)
    new_cert = make_certificate_expiring_in(90, serial="02")
    attempts = [
        *make_attempt_history(
            [old_cert, old_cert, old_cert, TIMEOUT_ERROR, new_cert], endpoint_id=1
        ),
        *make_attempt_history(
            [make_certificate_expiring_in(8), new_cert], endpoint_id=2
        ),
        *make_attempt_history([CERT_EXPIRED_ERROR], endpoint_id=3),
    ]
    host_rows = [
        {"endpoint_id": endpoint_id, "team": team}
        for endpoint_id, team in {1: "web", 2: " Web", 3: ""}.items()
    ]
    assert run(
        reporting.team_renewal_record, probe_attempts=attempts, host_list=host_rows
    ) == [
        ("unassigned", 0, 0, 1, 1, 0, None),
        ("web", 2, 1, 1, 0, 2, 48),
    ]


def test_team_digest_returns_top_ten_by_status_then_days_left_then_endpoint_id(run):
    outcomes = [{"error": TIMEOUT_ERROR}] * 7 + [
        make_certificate_expiring_in(9),
        make_certificate_expiring_in(2),
        make_certificate_expiring_in(2),
        make_certificate_expiring_in(-4),
    ]
    outcomes += [{"error": CERT_EXPIRED_ERROR}, make_certificate_expiring_in(31)]
    attempts = [
        make_run_attempt(endpoint_id, **columns)
        for endpoint_id, columns in enumerate(outcomes)
    ]
    columns = ("urgency_rank", "endpoint_id", "team", "team_findings")
    assert run(
        reporting.team_digest, *columns, probe_runs=ONE_RUN, probe_attempts=attempts
    ) == [
        (rank, endpoint_id, "unassigned", 12)
        for rank, endpoint_id in enumerate([11, 10, 8, 9, 7, 0, 1, 2, 3, 4], 1)
    ]


def test_renewal_groups_link_hostnames_transitively_but_not_through_nulls(run):
    hostname_serial_pairs = [
        ("c", "1"),
        ("B", "1"),
        ("b", "2"),
        ("a", "2"),
        (None, "2"),
        (None, "3"),
        ("z", "3"),
    ]
    attempts = [
        make_run_attempt(endpoint_id, hostname=hostname, serial_number=serial)
        for endpoint_id, (hostname, serial) in enumerate(hostname_serial_pairs)
    ]
    assert run(certificates.renewal_groups, probe_attempts=attempts) == [
        *((hostname, "a", 3, 2) for hostname in "abc"),
        ("z", "z", 1, 1),
    ]


def test_typo_suggestions_match_successful_hostnames_at_edit_distance_one(run):
    errors_by_hostname = dict.fromkeys(["API.example", "app.example"]) | {
        "apt.example": TIMEOUT_ERROR
    }
    errors_by_hostname |= dict.fromkeys(
        ["ap.example", "pai.example", "api.example", "appexample"], DNS_ERROR
    )
    attempts = [
        make_run_attempt(
            endpoint_id, hostname=hostname, error=errors_by_hostname[hostname]
        )
        for endpoint_id, hostname in enumerate(errors_by_hostname)
    ]
    assert run(hosts.hostname_typo_suggestions, probe_attempts=attempts) == [
        ("ap.example", "api.example", 2),
        ("ap.example", "app.example", 2),
        ("appexample", "app.example", 1),
    ]


def test_unknown_error_templates_mask_hostnames_and_numbers(run):
    first_attempt = make_run_attempt(
        1, hostname="N1.example", error=" Proxy 502 for n1.EXAMPLE\n"
    )
    second_attempt = make_run_attempt(
        2, error="proxy  7\tfor a.example", observed_at=NOW - DAY
    )
    attempts = [
        first_attempt,
        first_attempt,
        second_attempt,
        make_run_attempt(3, error=""),
        make_run_attempt(4, error=TIMEOUT_ERROR),
    ]
    assert run(health.unknown_error_templates, probe_attempts=attempts) == [
        ("", 1, 1, NOW, NOW, ""),
        ("proxy # for <host>", 2, 2, NOW - DAY, NOW, first_attempt["error"]),
    ]


def test_runs_with_invalid_settings_are_rejected(run):
    # Synthetic settings, most of them intentionally invalid.
    null_metrics = (None,) * 5
    cases = {
        '{"expiry_threshold": 9.5, "mail": {"a": 1, "a": 2}}': (
            "given",
            9.5,
            1,
            0,
            0,
            0,
        ),
        '{"Expiry_Threshold": 1, "x": {"expiry_threshold": 1}}': (
            "default",
            30,
            0,
            1,
            0,
            0,
        ),
        '{"expiry_threshold": {"a": 1, "a": 2}}': ("not_numeric", *null_metrics),
        '{"expiry_threshold": "14"}': ("not_numeric", *null_metrics),
        '{"expiry_threshold": null}': ("not_numeric", *null_metrics),
        '{"expiry_threshold": 14': ("malformed", *null_metrics),
        "null": ("malformed", *null_metrics),
        None: ("missing", *null_metrics),
    }
    fleet = {
        "probe_runs": [
            (run_id, NOW, NOW, settings) for run_id, settings in enumerate(cases)
        ],
        "probe_attempts": [
            make_run_attempt(1, run_id, **make_certificate_expiring_in(10))
            for run_id in range(len(cases))
        ],
    }
    assert [row[1:] for row in run(health.regrade_with_run_settings, **fleet)] == [
        *cases.values()
    ]


def test_audits_include_listed_endpoint_that_timed_out_in_latest_run(run):
    noncompliant_cert = make_certificate(lifetime=399 * DAY) | {
        "alt_names": ["a.example", "Extra.example"]
    }
    fleet = {
        "host_list": [(1, "a.example", 443), (2, "a.example", 443)],
        "probe_runs": [(day, NOW + day * DAY, NOW + day * DAY) for day in (0, 1)],
        "probe_attempts": [
            *make_attempt_history([noncompliant_cert, TIMEOUT_ERROR], endpoint_id=1),
            *make_attempt_history(
                [noncompliant_cert | {"alt_names": ["replaced.example"]}, {}],
                endpoint_id=2,
            ),
            *make_attempt_history(
                [{}, noncompliant_cert | {"alt_names": ["unlisted.example"]}],
                endpoint_id=3,
            ),
        ],
    }
    columns = ("endpoint_id", "violation", "last_seen")
    assert run(certificates.policy_violations, *columns, **fleet) == [
        (1, "too_long_lived", NOW)
    ]
    assert run(hosts.unmonitored_names, **fleet) == [
        ("extra.example", 1, "2024-05-01", NOW)
    ]


def test_agent_line_matches_nearest_check_with_ties_broken_by_earliest(run):
    def make_agent_line(port: int, not_after=NOW + 90 * DAY) -> tuple:
        # Synthetic agent payload.
        cert = {
            "notBefore": format_certificate_date(NOW - 90 * DAY),
            "notAfter": not_after and format_certificate_date(not_after),
            "issuer": [[["organizationName", "Acme"]]],
            "subject": [[["commonName", "a.example"]]],
        }
        payload = {
            "hostname": "A.example",
            "observed_at": "2024-02-01T12:00:00Z",
            "cert": cert,
        }
        return (port, "east", json.dumps(payload | {"port": port or None}))

    attempts = [
        make_run_attempt(1, port=1, observed_at=NOW + DAY, error=TIMEOUT_ERROR),
        make_run_attempt(2, port=1, observed_at=NOW - DAY),
        make_run_attempt(3, port=1, observed_at=NOW - DAY, error=TIMEOUT_ERROR),
        make_run_attempt(4, port=2, observed_at=NOW + 3 * DAY),
        make_run_attempt(5, port=3, observed_at=NOW - 3 * DAY - MICROSECOND),
        make_run_attempt(6, port=4),
        make_run_attempt(7, port=5, error=TIMEOUT_ERROR),
        make_run_attempt(8, port=6, error=TIMEOUT_ERROR),
        make_run_attempt(9, port=None),
    ]
    agent_lines = [
        make_agent_line(0),
        make_agent_line(1),
        make_agent_line(1),
        make_agent_line(2, NOW + 90 * DAY + SECOND),
        make_agent_line(3),
        make_agent_line(4, None),
    ]
    fleet = {
        "agent_lines": [*agent_lines, make_agent_line(5), make_agent_line(6, None)],
        "probe_attempts": attempts,
    }
    assert run(
        health.reconcile_agent_checks, "line_id", "endpoint_id", "outcome", **fleet
    ) == [
        (0, None, "unmatched"),
        (1, 2, "same_certificate"),
        (2, 4, "other_certificate"),
        (3, None, "unmatched"),
        (4, 6, "agent_failed"),
        (5, 7, "central_failed"),
        (6, 8, "both_failed"),
    ]
