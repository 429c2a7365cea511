"""Live TLS probing, the only Python code that monitoring runs on executors.

This module imports nothing else from the package and is pickled by value, so the package does not
need to be installed on executors.
"""

import socket
import ssl
import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa

MISSING_HOSTNAME = "missing hostname"

Fetch = Callable[[ssl.SSLContext, str, int, float], dict]


def fetch_certificate(
    context: ssl.SSLContext, hostname: str, port: int, timeout_s: float
) -> dict:
    """Perform a TLS handshake with an endpoint and return its verified certificate."""
    # The resolver would treat a missing hostname as localhost and wrap an out-of-range port.
    if hostname is None:
        raise ValueError(MISSING_HOSTNAME)
    if port is None or not 0 < port < 2**16:
        raise ValueError(f"unusable port {port}")
    with (
        socket.create_connection((hostname, port), timeout_s) as sock,
        context.wrap_socket(sock, server_hostname=hostname) as tls_sock,
    ):
        return tls_sock.getpeercert()


@dataclass(frozen=True)
class BatchProber:
    """Concurrent prober that maps Arrow batches of endpoints to batches of attempts."""

    schema: pa.Schema
    fetch: Fetch
    timeout_s: float
    max_attempts: int
    connections: int

    def probe_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Probe one partition. Endpoints with the same ``lane`` are probed sequentially."""
        # The default context verifies both the certificate chain and the hostname.
        context = ssl.create_default_context()

        def probe_lane(endpoints: list[dict]) -> list[dict]:
            return [
                attempt
                for endpoint in endpoints
                for attempt in self._probe(context, endpoint)
            ]

        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                lanes = defaultdict(list)
                for endpoint in batch.to_pylist():
                    lanes[endpoint.pop("lane")].append(endpoint)
                attempts = [
                    row for rows in pool.map(probe_lane, lanes.values()) for row in rows
                ]
                yield pa.RecordBatch.from_pylist(attempts, self.schema)

    def _probe(self, context: ssl.SSLContext, endpoint: dict) -> Iterator[dict]:
        for attempt_number in range(1, self.max_attempts + 1):
            start_time = time.monotonic()
            outcome = self._attempt(context, endpoint)
            yield {
                **endpoint,
                **outcome,
                "attempt": attempt_number,
                "observed_at": datetime.now(timezone.utc),
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            }
            if "error" not in outcome:
                return

    def _attempt(self, context: ssl.SSLContext, endpoint: dict) -> dict:
        """Probe an endpoint once, recording any exception as a result so the job does not fail."""
        try:
            return _certificate_columns(
                self.fetch(
                    context, endpoint["hostname"], endpoint["port"], self.timeout_s
                )
            )
        except Exception as exc:
            return {"error": str(exc)}


def _certificate_columns(certificate: dict) -> dict:
    return {
        "not_before": _validate_date(certificate["notBefore"]),
        "not_after": _validate_date(certificate["notAfter"]),
        "issuer": certificate.get("issuer"),
        "subject": certificate.get("subject"),
        "serial_number": certificate.get("serialNumber"),
        "alt_names": [
            name
            for san_type, name in certificate.get("subjectAltName", ())
            if san_type in ("DNS", "IP Address")
        ],
    }


def _validate_date(text: str) -> str:
    """Return a date string unchanged, or raise if it is unparsable so the attempt is retried."""
    ssl.cert_time_to_seconds(text)
    return text
