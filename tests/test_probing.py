"""Tests for probing with RecordedNetwork, and with LiveNetwork using mocked connections."""

import os
import ssl
import time
from unittest import mock

import pytest

from certfleet.operators.probing import LiveNetwork, RecordedNetwork
from certfleet.operators.verdicts import assess
from certfleet.plans.monitoring import probe_endpoints_live
from certfleet.sources import schemas, tls
from certfleet.sources.fleet import Fleet
from tests.support.rows import (
    NOW,
    create_df,
    create_hosts_df,
    make_reply,
    collect_sorted_rows,
    write_fleet,
)

# Synthetic certificate in the format returned by ssl.SSLSocket.getpeercert().
PEER_CERTIFICATE = {
    "subject": ((("commonName", "up.example"),),),
    "issuer": ((("countryName", "XA"),), (("organizationName", "Acme"),)),
    "serialNumber": "0A1B",
    "notBefore": "Jan  1 00:00:00 2024 GMT",
    "notAfter": "Dec 31 23:59:59 9999 GMT",
    "subjectAltName": (("DNS", "up.example"), ("DirName", ((("commonName", "x"),),))),
}


def test_recorded_network_retries_once_and_only_on_failure(spark):
    replies = [
        *[make_reply("up.example")] * 2,
        make_reply("up.example", 2, error="never needed"),
        make_reply("just.example", delay_ms=5000),
        make_reply("slow.example", delay_ms=5001),
        make_reply("slow.example", 2),
        make_reply("garbled.example", not_after="soon"),
    ]
    hostnames = [
        "up.example",
        "up.example",
        "UP.example",
        "just.example",
        "slow.example",
    ]
    hostnames += ["garbled.example", None]
    hosts = create_hosts_df(spark, [(n, name, 443) for n, name in enumerate(hostnames)])

    attempts = RecordedNetwork(
        create_df(spark, schemas.ENDPOINT_REPLIES, replies), NOW
    ).probe(hosts)

    dns_error = "Name or service not known"
    outcomes = attempts.withColumn("has_dates", attempts.not_after.isNotNull())
    assert collect_sorted_rows(
        outcomes, "endpoint_id", "attempt", "has_dates", "error"
    ) == [
        (0, 1, True, None),
        (1, 1, True, None),
        (2, 1, False, dns_error),
        (2, 2, False, dns_error),
        (3, 1, True, None),
        (4, 1, False, "timed out"),
        (4, 2, True, None),
        (5, 1, True, None),
        (5, 2, False, dns_error),
        (6, 1, False, "missing hostname"),
        (6, 2, False, "missing hostname"),
    ]


def test_live_probes_record_every_outcome_and_connect_once_per_attempt(spark, tmp_path):
    connection_log = tmp_path / "dialled.txt"
    peer_cert = PEER_CERTIFICATE

    def fetch(context, hostname, port, timeout_s):
        assert (context.check_hostname, context.verify_mode) == (
            True,
            ssl.CERT_REQUIRED,
        )
        assert (port, timeout_s) == (443, 5)
        with connection_log.open("a") as log:
            log.write(f"{hostname}\n")
        if hostname == "down.example":
            raise ConnectionRefusedError(111, "Connection refused")
        if (
            hostname == "flaky.example"
            and connection_log.read_text().count(hostname) == 1
        ):
            raise TimeoutError("timed out")
        return peer_cert | (
            {"notAfter": "soon"} if hostname == "garbled.example" else {}
        )

    hostnames = ["up.example", "flaky.example", "down.example", "garbled.example"]
    data_dir = write_fleet(
        tmp_path, host_list=[(n, name, 443) for n, name in enumerate(hostnames)]
    )
    network = LiveNetwork(tasks=2, fetch=fetch)

    graded_attempts = probe_endpoints_live(
        spark, data_dir, network=network, output_dir=f"{tmp_path}/out"
    )

    attempts = Fleet(spark, f"{tmp_path}/out").attempts()
    assert collect_sorted_rows(
        assess(attempts), "hostname", "attempt", "issue_category", "cert_issuer"
    ) == [
        ("down.example", 2, "NETWORK_ERROR", "N/A"),
        ("flaky.example", 2, "SSL_CERT_OK", "Acme"),
        ("garbled.example", 2, "UNKNOWN_ERROR", "N/A"),
        ("up.example", 1, "SSL_CERT_OK", "Acme"),
    ]
    assert collect_sorted_rows(
        attempts.filter("endpoint_id = 0"), "serial_number", "alt_names"
    ) == [("0A1B", ["up.example"])]
    assert (
        len(connection_log.read_text().splitlines())
        == graded_attempts.count()
        == attempts.count()
        == 7
    )


def test_task_retry_after_worker_crash_logs_each_attempt_once(spark, tmp_path):
    crash_marker = tmp_path / "has-died"
    peer_cert = PEER_CERTIFICATE

    def crash_once(context, hostname, port, timeout_s):
        if port == 25 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return peer_cert

    data_dir = write_fleet(
        tmp_path, host_list=[(port, "up.example", port) for port in range(50)]
    )
    attempts = probe_endpoints_live(
        spark, data_dir, network=LiveNetwork(tasks=2, fetch=crash_once)
    )

    assert crash_marker.exists()
    assert collect_sorted_rows(attempts, "endpoint_id", "is_valid") == [
        (port, True) for port in range(50)
    ]


def test_single_task_probes_endpoints_concurrently(spark):
    def simulate_timeout(context, hostname, port, timeout_s):
        time.sleep(timeout_s)
        raise TimeoutError("timed out")

    hosts = create_hosts_df(spark, [(n, "silent.example", 443) for n in range(100)])
    attempts = LiveNetwork(timeout_ms=250, tasks=1, fetch=simulate_timeout).probe(hosts)

    timestamps = [
        observed_at for (observed_at,) in collect_sorted_rows(attempts, "observed_at")
    ]
    sequential_duration_s = len(timestamps) * 0.25
    assert len(timestamps) == 200
    assert (timestamps[-1] - timestamps[0]).total_seconds() < sequential_duration_s / 5


def test_per_host_connection_limit_is_enforced_across_tasks(spark):
    def record_connection_interval(context, hostname, port, timeout_s):
        opened_at = time.time()
        time.sleep(0.02)
        raise TimeoutError(f"{opened_at} {time.time()}")

    hostnames = ["gateway.example", "GATEWAY.example."]
    hosts = create_hosts_df(
        spark, [(n, hostnames[n % 2], 443 + n % 3) for n in range(60)]
    )
    attempts = LiveNetwork(
        connections_per_host=3, tasks=4, fetch=record_connection_interval
    ).probe(hosts)

    intervals = [
        tuple(map(float, error.split()))
        for (error,) in collect_sorted_rows(attempts, "error")
    ]
    assert len(intervals) == 120
    assert (
        max(
            sum(
                opened_at <= timestamp < closed_at for opened_at, closed_at in intervals
            )
            for timestamp, _ in intervals
        )
        <= 3
    )


def test_invalid_addresses_fail_without_connecting(spark):
    hosts = create_hosts_df(
        spark, [(1, None, 443), (2, "a.invalid", None), (3, "a.invalid", 65_536)]
    )
    attempts = LiveNetwork(tasks=1).probe(hosts)
    assert collect_sorted_rows(
        attempts.filter("attempt = 2"), "endpoint_id", "error"
    ) == [
        (1, "missing hostname"),
        (2, "unusable port None"),
        (3, "unusable port 65536"),
    ]


@pytest.mark.parametrize("failure", [None, ssl.SSLCertVerificationError("made up")])
def test_handshake_sets_sni_hostname_and_always_closes_socket(failure):
    context = mock.MagicMock()
    context.wrap_socket.side_effect = failure
    tls_socket = context.wrap_socket.return_value.__enter__.return_value
    tls_socket.getpeercert.return_value = PEER_CERTIFICATE

    with mock.patch("socket.create_connection") as mock_connect:
        if failure:
            with pytest.raises(ssl.SSLCertVerificationError):
                tls.fetch_certificate(context, "up.example", 8443, 5.0)
        else:
            assert (
                tls.fetch_certificate(context, "up.example", 8443, 5.0)
                == PEER_CERTIFICATE
            )

    mock_connect.assert_called_once_with(("up.example", 8443), 5.0)
    assert context.wrap_socket.call_args.kwargs == {"server_hostname": "up.example"}
    mock_connect.return_value.__exit__.assert_called_once()
