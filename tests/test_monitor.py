"""End-to-end tests for monitoring runs: probing, storage and reporting."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from certfleet.monitor import Monitor
from certfleet.operators import verdicts as verdict_operators
from certfleet.operators.probing import UNKNOWN_ENDPOINT
from certfleet.operators.report_archive import ReportArchive
from certfleet.plans.health import regrade_with_run_settings, run_diff, run_trend
from certfleet.plans.reporting import rebuild_from_log
from certfleet.settings import MonitorSettings
from certfleet.sources import schemas
from certfleet.sources.tables import column_names, load_table, replace_table
from tests.support.networks import SpyNetwork
from tests.support.rows import (
    DAY,
    CERT_EXPIRED_ERROR,
    NOW,
    TIMEOUT_ERROR,
    make_attempt,
    create_attempts_df,
    collect_row_counts,
    make_certificate,
    create_df,
    create_hosts_df,
    make_reply,
    collect_sorted_rows,
)

HOSTNAMES = [
    "fine.example",
    "soon.example",
    "soon.example",
    "over.example",
    "gone.example",
]
INTERRUPTED_RUN = (1, NOW - DAY, None)


@pytest.fixture
def network(spark) -> SpyNetwork:
    return SpyNetwork(
        spark,
        [
            make_reply("fine.example"),
            make_reply("soon.example", **make_certificate(ends=NOW + 3 * DAY)),
            make_reply("over.example", 2, error=CERT_EXPIRED_ERROR),
        ],
    )


@pytest.fixture
def settings(spark, tmp_path) -> MonitorSettings:
    hosts = create_hosts_df(spark, [(n, name, 443) for n, name in enumerate(HOSTNAMES)])
    replace_table(hosts, str(tmp_path / "hosts"))
    return MonitorSettings.in_folder(str(tmp_path / "hosts"), str(tmp_path))


def test_run_overwrites_results_and_publishes_daily_report(spark, settings, network):
    replace_table(spark.range(3), settings.results_table)
    monitor = Monitor(spark, settings, network)

    report = monitor.run(NOW)

    expiring_row = (
        2,
        "Expiring Soon Certificates",
        "soon.example",
        443,
        "Acme",
        "2024-02-04",
        3,
        None,
    )
    assert collect_sorted_rows(report.rows) == [
        (1, "Expired Certificates", "over.example", 443, "N/A", "N/A", None, None),
        expiring_row,
        expiring_row,
        (
            3,
            "Invalid Certificates",
            "gone.example",
            443,
            None,
            None,
            None,
            UNKNOWN_ENDPOINT,
        ),
    ]
    assert collect_sorted_rows(report.summary) == [(1, 2, 1)]
    assert [bucket.count() for bucket in report.buckets] == [1, 2, 1]
    assert report.location.endswith("report_date=2024-02-01")
    assert collect_row_counts(
        spark.read.parquet(report.location)
    ) == collect_row_counts(report.rows)
    assert collect_row_counts(
        monitor.reports.headings().drop("report_date")
    ) == collect_row_counts(report.headings)

    results = load_table(spark, settings.results_table)
    assert results.columns == column_names(schemas.RESULTS)
    assert collect_sorted_rows(results, "run_date") == [("2024-02-01 12:00:00",)] * len(
        HOSTNAMES
    )
    assert network.probed == sorted(HOSTNAMES)


def test_report_is_idempotent_and_empty_rerun_clears_its_partition(
    spark, settings, network
):
    monitor = Monitor(spark, settings, network)
    monitor.run(NOW - DAY)
    initial_counts = collect_row_counts(monitor.run(NOW).rows)
    assert collect_row_counts(monitor.run(NOW).rows) == initial_counts
    assert monitor.reports.rows().count() == 2 * initial_counts.total()

    replace_table(create_hosts_df(spark, []), settings.hosts_table)
    report = monitor.run(NOW)

    assert collect_sorted_rows(report.headings, "heading", "empty_note") == [
        ("Expired Certificates (Count: 0)", "No expired certificates."),
        ("Expiring Soon Certificates (Count: 0)", "No expiring soon certificates."),
        ("Invalid Certificates (Count: 0)", "No invalid certificates."),
    ]
    assert (
        collect_sorted_rows(monitor.reports.rows(), "report_date")
        == [(date(2024, 1, 31),)] * initial_counts.total()
    )
    logged_ids = collect_sorted_rows(monitor.log.attempts(), "attempt_id")
    assert len(set(logged_ids)) == len(logged_ids) == 3 * 7


def test_csv_report_writes_one_file_per_section_and_escapes_formulas(
    spark, settings, network
):
    hostnames = ["soon.example", '=1+1,"x"', " padded.example"]
    hosts = create_hosts_df(spark, [(n, name, 443) for n, name in enumerate(hostnames)])
    replace_table(hosts, settings.hosts_table)

    report = Monitor(spark, replace(settings, csv_report=True), network).run(NOW)

    def read_csv_rows(section: str) -> list[list[str]]:
        (file,) = Path(report.location, section).glob("*.csv")
        return list(csv.reader(file.read_text().splitlines()))

    assert read_csv_rows("expired") == [["Hostname", "Port", "Issuer", "Expiry Date"]]
    assert read_csv_rows("expiring")[1:] == [
        ["soon.example", "443", "Acme", "2024-02-04", "3"]
    ]
    assert [row[0] for row in read_csv_rows("invalid")[1:]] == [
        " padded.example",
        "'" + hostnames[1],
    ]


def test_supports_catalog_tables_and_hosts_without_ids(
    spark, settings, network, tmp_path
):
    spark.sql(f"CREATE DATABASE monitoring LOCATION '{tmp_path / 'warehouse'}'")
    hosts = create_df(
        spark, "hostname string, port bigint", [("soon.example", 443)] * 2
    )
    replace_table(hosts, "monitoring.hosts")
    replace_table(spark.range(3), "monitoring.results")
    catalog_settings = replace(
        settings,
        hosts_table="monitoring.hosts",
        results_table="monitoring.results",
        expiry_threshold=2,
        table_format="orc",
    )

    Monitor(spark, catalog_settings, network).take_snapshot(NOW)

    stored_rows = collect_sorted_rows(
        spark.table("monitoring.results"), "hostname", "cert_status"
    )
    assert stored_rows == [("soon.example", "valid")] * 2


def test_resume_probes_only_pending_endpoints(spark, settings, network):
    runs = create_df(
        spark,
        schemas.PROBE_RUNS,
        [INTERRUPTED_RUN, (0, NOW - 2 * DAY, None), (2, NOW, NOW)],
    )
    logged_attempts = create_attempts_df(
        spark,
        [
            *[make_attempt(10, endpoint_id=4)] * 2,
            make_attempt(11, endpoint_id=0, attempt=2, error=TIMEOUT_ERROR),
            make_attempt(12, endpoint_id=1, error=TIMEOUT_ERROR),
            make_attempt(13, endpoint_id=99),
            make_attempt(500, endpoint_id=3, run_id=2),
        ],
    )
    monitor = Monitor(spark, settings, network)

    verdicts = monitor.resume(runs, logged_attempts, NOW)

    assert collect_sorted_rows(
        verdicts, "endpoint_id", "hostname", "origin", "cert_status"
    ) == [
        (0, "fine.example", "kept", "invalid"),
        (1, "soon.example", "probed", "expiring soon"),
        (2, "soon.example", "probed", "expiring soon"),
        (3, "over.example", "probed", "expired"),
        (4, "gone.example", "kept", "valid"),
    ]
    assert load_table(spark, settings.results_table).count() == len(HOSTNAMES)
    ids = [
        attempt_id
        for (attempt_id,) in collect_sorted_rows(monitor.log.attempts(), "attempt_id")
    ]
    assert ids[:4] == [10, 11, 12, 13] and len(ids) == 8 and min(ids[4:]) > 500

    rerun_verdicts = monitor.resume(runs, logged_attempts, NOW)

    assert collect_sorted_rows(rerun_verdicts, "origin") == [("kept",)] * len(HOSTNAMES)
    assert collect_row_counts(rerun_verdicts.drop("origin")) == collect_row_counts(
        verdicts.drop("origin")
    )
    assert network.probed == ["over.example", "soon.example", "soon.example"]


def test_interrupted_run_preserves_completed_batches(spark, settings, network):
    hostnames = HOSTNAMES * 10
    hosts = create_hosts_df(spark, [(n, name, 443) for n, name in enumerate(hostnames)])
    replace_table(hosts, settings.hosts_table)
    monitor = Monitor(spark, replace(settings, waves=3, expiry_threshold=2), network)
    network.calls_until_down = 2
    with pytest.raises(ConnectionError):
        monitor.run(NOW)
    assert 0 < len(network.probed) < len(hostnames)
    assert run_trend(spark, settings.log_dir).isEmpty()

    network.calls_until_down = 3
    monitor.resume(monitor.log.runs(), monitor.log.attempts(), NOW)

    assert sorted(network.probed) == sorted(hostnames)
    assert len(set(collect_sorted_rows(monitor.log.attempts(), "attempt_id"))) == 70
    assert collect_sorted_rows(monitor.log.runs(), "started_at") == [(NOW,)]
    assert collect_sorted_rows(run_trend(spark, settings.log_dir), "checks") == [
        (len(hostnames),)
    ]
    regraded = regrade_with_run_settings(spark, settings.log_dir)
    assert collect_sorted_rows(regraded.drop("run_id")) == [("given", 2, 30, 0, 10, 10)]


def test_noop_or_failed_resume_preserves_results(spark, settings, network):
    replace_table(spark.range(3), settings.results_table)
    monitor = Monitor(spark, settings, network)
    logged_attempts = create_attempts_df(spark, [make_attempt(1)])
    network.calls_until_down = 0

    assert monitor.resume(
        create_df(spark, schemas.PROBE_RUNS, [(1, NOW, NOW)]), logged_attempts, NOW
    ).isEmpty()
    with pytest.raises(ConnectionError):
        monitor.resume(
            create_df(spark, schemas.PROBE_RUNS, [INTERRUPTED_RUN]),
            logged_attempts,
            NOW,
        )

    assert collect_sorted_rows(load_table(spark, settings.results_table)) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_write_preserves_old_results_and_resumes_without_probing(
    spark, settings, network, tmp_path, in_catalog
):
    if in_catalog:
        spark.sql(f"CREATE DATABASE swapping LOCATION '{tmp_path / 'warehouse'}'")
        settings = replace(settings, results_table="swapping.results")
    monitor = Monitor(spark, settings, network)
    old_results = collect_row_counts(monitor.run(NOW - DAY).results)

    def stamp_and_fail(df, _run_at):
        failing_expr = F.when(
            df.hostname == "over.example", F.raise_error("made-up failure")
        )
        return df.withColumn("run_date", failing_expr.otherwise("half written"))

    with mock.patch.object(verdict_operators, "stamp_run", stamp_and_fail):
        with pytest.raises(Exception, match="made-up failure"):
            monitor.run(NOW)
    assert collect_row_counts(load_table(spark, settings.results_table)) == old_results

    monitor.resume(monitor.log.runs(), monitor.log.attempts(), NOW)

    results = load_table(spark, settings.results_table)
    assert collect_sorted_rows(results, "run_date") == [("2024-02-01 12:00:00",)] * len(
        HOSTNAMES
    )
    assert monitor.reports.rows().filter("report_date = '2024-02-01'").count() == 4
    assert monitor.log.runs().filter("finished_at is null").isEmpty()
    assert network.probed == sorted(HOSTNAMES) * 2


def test_run_is_marked_finished_only_after_report_is_published(
    spark, settings, network
):
    monitor = Monitor(spark, settings, network)
    with mock.patch.object(
        ReportArchive, "publish", side_effect=OSError
    ), pytest.raises(OSError):
        monitor.run(NOW)
    assert collect_sorted_rows(monitor.log.runs(), "finished_at") == [(None,)]


def test_run_assigns_unique_ids_without_reading_older_attempts(
    spark, settings, network
):
    monitor = Monitor(spark, settings, network)
    ids_by_run = [
        collect_sorted_rows(monitor.probe(NOW - days * DAY), "attempt_id")
        for days in (3, 2, 1)
    ]
    # Corrupt the existing files so that reading any of them fails.
    for file in Path(settings.log_dir).glob("probe_attempts.parquet/*/*.parquet"):
        file.write_text("no longer Parquet")

    network.calls_until_down = 1
    ids_by_run.append(collect_sorted_rows(monitor.probe(NOW), "attempt_id"))
    with pytest.raises(ConnectionError):
        monitor.run(NOW + DAY)
    network.calls_until_down = 1

    assert monitor.resume(
        monitor.log.runs(), monitor.log.attempts(), NOW
    ).count() == len(HOSTNAMES)
    assert (
        len({attempt_id for attempt_ids in ids_by_run for attempt_id in attempt_ids})
        == 4 * 7
    )


def test_resume_handles_reordered_host_list_without_ids(spark, settings, network):
    def write_hosts(hostnames: list[str]) -> None:
        hosts = create_df(
            spark, "hostname string, port int", [(name, 443) for name in hostnames]
        )
        replace_table(hosts, settings.hosts_table)

    monitor = Monitor(spark, replace(settings, waves=2), network)
    write_hosts(HOSTNAMES)
    monitor.run(NOW - DAY)
    write_hosts(HOSTNAMES[::-1])
    network.calls_until_down = 1
    with pytest.raises(ConnectionError):
        monitor.run(NOW)

    network.calls_until_down = 2
    monitor.resume(monitor.log.runs(), monitor.log.attempts(), NOW)

    assert sorted(network.probed) == sorted(HOSTNAMES * 2)
    assert (
        collect_sorted_rows(run_trend(spark, settings.log_dir), "checks")
        == [(len(HOSTNAMES),)] * 2
    )
    assert run_diff(spark, settings.log_dir).isEmpty()


def test_rebuilds_results_and_reports_with_new_threshold(spark, settings, network):
    monitor = Monitor(spark, settings, network)
    log_dir = settings.log_dir
    for run_at in (NOW - DAY, NOW - DAY / 4, NOW):
        monitor.run(run_at)
    probed_before_rebuild = list(network.probed)
    with mock.patch.object(ReportArchive, "publish_days", side_effect=OSError):
        with pytest.raises(OSError):
            rebuild_from_log(spark, log_dir, expiry_threshold=2, output_dir=log_dir)
    assert not Path(settings.report_dir, "published").exists()

    report_rows = rebuild_from_log(
        spark, log_dir, expiry_threshold=2, output_dir=log_dir
    )

    run_dates = ("2024-01-31 12:00:00", "2024-02-01 12:00:00")
    expected = [
        (run_date, name) for run_date in run_dates for name in sorted(HOSTNAMES[3:])
    ]
    assert collect_sorted_rows(report_rows, "run_date", "hostname") == expected
    assert collect_sorted_rows(
        monitor.reports.headings().filter("section_no = 2"), "n"
    ) == [(0,), (0,)]
    assert collect_sorted_rows(monitor.report(NOW).summary) == [(1, 0, 1)]
    published = spark.read.parquet(f"{settings.report_dir}/published")
    assert collect_sorted_rows(published, "run_date", "expiry_threshold") == [
        (run_date, 2) for run_date in run_dates
    ]
    assert network.probed == probed_before_rebuild
