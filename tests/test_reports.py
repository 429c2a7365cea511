"""Tests for report buckets, the daily report archive and per-team reports."""

from datetime import date

from certfleet.operators import ownership, reports
from certfleet.operators.report_archive import ReportArchive
from certfleet.sources import schemas
from tests.support.rows import (
    TIMEOUT_ERROR,
    make_attempt,
    collect_row_counts,
    create_checks_df,
    create_df,
    create_hosts_df,
    collect_sorted_rows,
)


def create_results_df(spark, rows):
    """Create a results DataFrame from ``(run_date, hostname, cert_status, issue_category)`` rows."""
    columns = ("run_date", "hostname", "cert_status", "issue_category")
    return create_df(spark, schemas.RESULTS, [dict(zip(columns, row)) for row in rows])


def test_result_is_assigned_to_zero_one_or_two_buckets(spark):
    cases = {
        ("valid", "SSL_CERT_OK"): [],
        ("expiring soon", "SSL_CERT_OK"): ["expiring"],
        ("EXPIRED", "SSL_CERT_ERROR"): ["expired"],
        ("not expired", "SSL_CERT_OK"): ["expired"],
        ("invalid", "NETWORK_ERROR"): ["invalid"],
        ("valid", "ssl_cert_ok"): ["invalid"],
        ("expiring soon", "NETWORK_ERROR"): ["expiring", "invalid"],
        (None, "NETWORK_ERROR"): [],
        ("invalid", None): [],
    }
    results = create_results_df(spark, [(None, str(case), *case) for case in cases])

    assert collect_sorted_rows(
        reports.label_buckets(results), "hostname", "bucket"
    ) == sorted(
        (str(case), bucket) for case, buckets in cases.items() for bucket in buckets
    )
    assert collect_sorted_rows(reports.compute_summary_counts(results)) == [(2, 2, 3)]


def test_rerun_overwrites_its_date_partition_even_without_findings(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    initial_rows = [
        (f"2024-01-0{day} 08:00:00", "first", "expired") for day in (1, 2, 3)
    ]
    archive.publish_runs(create_results_df(spark, initial_rows))
    reruns = create_results_df(
        spark,
        [
            ("2024-01-02 09:00:00", "second", "expired"),
            ("2024-01-02 23:59:59", "third", "expired"),
            ("2024-01-02 24:00:00", "impossible time", "expired"),
            ("2024-01-03 09:00:00", "second", "valid"),
        ],
    )

    for _ in range(2):
        archive.publish_runs(reruns)
        assert collect_sorted_rows(archive.rows(), "report_date", "hostname") == [
            (date(2024, 1, 1), "first"),
            (date(2024, 1, 2), "third"),
        ]

    assert (tmp_path / "rows" / "report_date=2024-01-02").is_dir()
    expired_counts = collect_sorted_rows(
        archive.headings().filter("section_no = 1"), "report_date", "n"
    )
    assert [n for _, n in expired_counts] == [1, 1, 0]


def test_findings_are_partitioned_by_team(spark, tmp_path):
    teams = ["web"] * 11 + [" WEB ", "../a/b", "", None]
    hosts = create_hosts_df(
        spark, [{"endpoint_id": n, "team": team} for n, team in enumerate(teams)]
    )
    failures = [
        make_attempt(n, endpoint_id=n, error=TIMEOUT_ERROR)
        for n in range(len(teams) + 1)
    ]
    checks = create_checks_df(spark, [*failures, make_attempt(99, endpoint_id=99)])

    findings = ownership.publish_team_findings(checks, hosts, str(tmp_path / "teams"))

    assert len(list(tmp_path.glob("teams/team_folder=*"))) == 3
    web_partition = spark.read.parquet(str(tmp_path / "teams" / "team_folder=web"))
    assert collect_row_counts(web_partition) == collect_row_counts(
        findings.filter("team = 'web'")
    )
    assert collect_sorted_rows(
        ownership.build_team_digest(findings).groupBy("team", "team_findings").count()
    ) == [
        ("../a/b", 1, 1),
        ("unassigned", 3, 3),
        ("web", 12, 10),
    ]
