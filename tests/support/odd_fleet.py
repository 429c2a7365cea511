"""A small random fleet dataset with many ties, boundary values, nulls, duplicates and hot keys.

All data is synthetic, including the deliberately malformed dates and JSON.
"""

import json
from datetime import datetime
from pathlib import Path
from random import Random

from tests.support.rows import (
    DAY,
    CERT_EXPIRED_ERROR,
    MICROSECOND,
    MINUTE,
    DNS_ERROR,
    NOW,
    SECOND,
    TIMEOUT_ERROR,
    format_certificate_date,
    name,
    write_fleet,
)

GATEWAY = "gw.edge.example"
HOSTNAMES = [
    *(
        "a.shop.example",
        "b.shop.example",
        "A.Shop.Example",
        "shop.example",
        "x.a.shop.example",
    ),
    *(
        "mail.corp.test",
        "vpn.corp.test",
        "corp.test\n",
        "corp.test.",
        "refused.corp.test",
        "box",
    ),
    *(
        "10.0.0.7",
        "*.shop.example",
        ".shop.example",
        "ü.shop.example",
        " vpn.corp.test\t",
    ),
    *(
        "HTTPS://mail.corp.test:8443/a/b",
        "box:99999",
        "2001:db8::1",
        "w" * 300,
        "",
        None,
    ),
]
MISTYPED_HOSTNAMES = [
    "mai.corp.test",
    "maill.corp.test",
    "mial.corp.test",
    "🔒.shop.example",
    "bo",
    "w" * 299,
]
PORTS = [443, 443, 443, 443, 8443, 0, 70000, None]
TEAMS = ["web", "web", "web", " WEB ", "007", "a/b=c", "équipe", "t" * 300, "", None]
ERRORS = [
    *[TIMEOUT_ERROR] * 4,
    *[CERT_EXPIRED_ERROR] * 3,
    DNS_ERROR,
    "Connection REFUSED",
    "certificate verify failed: self signed",
    "certificate verify failed: self-signed",
    "certificate verify failed: Hostname mismatch",
    f"peer {GATEWAY.upper()}  hung up\tafter 12 bytes\n",
    f"peer {GATEWAY} hung up after 345 bytes",
    "name doesn’t match",
    "",
]
EDGE_CASE_DATES = [
    *(
        "Feb 30 00:00:00 2024 GMT",
        "Feb  1 24:00:00 2024 GMT",
        "Feb  1 12:00:00 2024 GMT ",
        "",
    ),
    *(
        None,
        "feb 9 1:2:3 2024 utc",
        "MAR  3  11:59:59  2024  GMT",
        "Dec 31 23:59:59 9999 GMT",
    ),
]
# Attempt offsets from the run start, on and around every time window boundary.
OFFSETS = [
    step * MINUTE + micros * MICROSECOND
    for step in (0, 1, 5, 6, 11, 30)
    for micros in (0, 0, 1)
]
SETTINGS = [
    *(
        '{"expiry_threshold": 7.5}',
        '{"expiry_threshold": -1}',
        '{"expiry_threshold": 1e1}',
        "{}",
    ),
    *(
        '{"expiry_threshold": "30"}',
        '{"expiry_threshold": null}',
        '{"expiry_threshold": true}',
    ),
    *(
        '{"expiry_threshold": 3} x',
        "{'expiry_threshold': 3}",
        '{"a": {"expiry_threshold": 3}}',
    ),
    *('[{"expiry_threshold": 3}]', '{"expiry_threshold": 3', "", None),
]
AUTHORITIES = [
    name(organizationName=org, commonName=unit) for org in "AaBé" for unit in "123"
]
ENDPOINT_IDS = range(-3, 70)


def write_edge_case_fleet(data_dir: Path, seed: int) -> str:
    """Generate all fleet tables deterministically from the seed and write them to data_dir."""
    rng = Random(seed)
    addresses = {endpoint_id: _generate_address(rng) for endpoint_id in ENDPOINT_IDS}
    runs = _runs(rng)
    attempts = _attempts(rng, addresses, runs)
    tables = {
        "probe_attempts": attempts + [rng.choice(attempts)] * 400,
        "endpoint_replies": _generate_replies(rng),
        "host_changes": _generate_host_changes(rng),
        "result_archive": _generate_results(rng),
        "agent_lines": _generate_agent_lines(rng),
        "dns_records": _generate_dns_records(rng),
    }
    return write_fleet(
        data_dir,
        host_list=_hosts(rng, addresses, runs),
        probe_runs=runs[1:],
        ca_certs=_generate_ca_certs(rng),
        triage_labels=[
            (row["attempt_id"], rng.choice(["dns", "proxy"])) for row in attempts[::3]
        ],
        **{table: _duplicate_and_shuffle(rng, rows) for table, rows in tables.items()},
    )


def _duplicate_and_shuffle(rng: Random, rows: list) -> list:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_address(rng: Random) -> dict:
    hostname = (
        GATEWAY if rng.random() < 1 / 3 else rng.choice(HOSTNAMES + MISTYPED_HOSTNAMES)
    )
    return {"hostname": hostname, "port": rng.choice(PORTS)}


def _runs(rng: Random) -> list[dict]:
    starts = [
        NOW - days * DAY
        for days in (66, 63, 42, 33, 30, 28, 21, 21, 14, 9, 7, 7, 0, -1)
    ]
    return [
        {
            "run_id": run_id,
            "started_at": start,
            "finished_at": (
                None if start >= NOW or rng.random() < 0.1 else start + 60 * MINUTE
            ),
            "settings_json": settings,
        }
        for run_id, start, settings in zip(
            rng.sample(range(100), len(starts)),
            starts,
            rng.sample(SETTINGS, len(starts)),
        )
    ]


def _hosts(rng: Random, addresses: dict, runs: list[dict]) -> list[dict]:
    added_times = [None, NOW + 9 * DAY, *(run["started_at"] for run in runs)]
    return [
        {
            "endpoint_id": endpoint_id,
            "team": rng.choice(TEAMS),
            "added_at": rng.choice(added_times),
        }
        | addresses[endpoint_id]
        for endpoint_id in ENDPOINT_IDS[5:]
    ]


def _generate_outcome(
    rng: Random, hostname: str | None, reference_time: datetime
) -> dict:
    if hostname in MISTYPED_HOSTNAMES:
        return {"error": DNS_ERROR}
    if rng.random() < 0.5:
        return {"error": rng.choice(ERRORS)}
    expires_at = reference_time + rng.choice([-1, 0, 1, 7, 15, 31, 31, 60, 97]) * DAY
    expires_at += rng.choice([-1, 0, 1]) * SECOND
    edge_case_issuers = [
        None,
        [],
        [None, []],
        [[("x", "y"), ("organizationName", "B")]],
    ]
    alt_names = [
        "*.shop.example",
        "*.EDGE.example",
        "*.example",
        "*.",
        GATEWAY,
        *HOSTNAMES,
    ]
    alt_names += ["unlisted.example", "Unlisted.Example."]
    shared_serial = str(len(hostname or ""))
    return {
        "not_before": rng.choice(
            [format_certificate_date(NOW - 200 * DAY)] * 80 + EDGE_CASE_DATES
        ),
        "not_after": rng.choice(
            [format_certificate_date(expires_at)] * 50 + EDGE_CASE_DATES
        ),
        "issuer": rng.choice(AUTHORITIES * 2 + edge_case_issuers),
        "subject": name(
            commonName=rng.choice(["*.shop.example", "*.SHOP.example", hostname])
        ),
        "serial_number": rng.choice([None, shared_serial, f"{rng.randrange(300):X}"]),
        "alt_names": rng.choice(
            [None, *(rng.choices(alt_names, k=6) for _ in range(2))]
        ),
    }


def _attempts(rng: Random, addresses: dict, runs: list[dict]) -> list[dict]:
    attempt_ids = iter(rng.sample(range(-1000, 100_000), 10_000))
    rows = []
    for run in runs[:2] + runs[3:]:
        for endpoint_id in ENDPOINT_IDS[:-4]:
            for attempt_no in rng.choice(
                [[], [1], [1], [1, 2], [1, 2], [2], [1, 1, 2, 2], [1, 3]]
            ):
                observed_at = run["started_at"] + rng.choice(OFFSETS)
                address = (
                    addresses[endpoint_id]
                    if rng.random() < 0.95
                    else _generate_address(rng)
                )
                row = {
                    "attempt_id": next(attempt_ids),
                    "run_id": run["run_id"],
                    "endpoint_id": endpoint_id,
                    "attempt": attempt_no,
                    "observed_at": observed_at,
                    "logged_at": observed_at + rng.choice([SECOND, DAY / 2, 5 * DAY]),
                    "elapsed_ms": rng.choice(
                        [None, -1, 0, 2**31 - 1, rng.randrange(5000)]
                    ),
                }
                outcome = _generate_outcome(rng, address["hostname"], run["started_at"])
                in_outage = run is runs[4] and rng.random() < 0.7
                rows.append(
                    row | address | ({"error": TIMEOUT_ERROR} if in_outage else outcome)
                )
    return rows


def _generate_replies(rng: Random) -> list[dict]:
    return [
        {"hostname": hostname, "port": port, "attempt": attempt_no}
        | {"delay_ms": rng.choice([5, 5, 5000, 5001])}
        | _generate_outcome(rng, hostname, NOW)
        for hostname in [GATEWAY, *HOSTNAMES[:-1]]
        for port in (443, 8443, 0)
        for attempt_no in (1, 2, 3)
        if rng.random() < 0.85
    ]


def _generate_host_changes(rng: Random) -> list[dict]:
    change_types = [
        "upsert",
        "upsert",
        " UPSERT ",
        "delete",
        "Delete",
        "upsert\t",
        "rename",
        None,
    ]
    return [
        {
            "change_id": change_id,
            "endpoint_id": rng.randrange(55, 80),
            "change_type": rng.choice(change_types),
            "team": rng.choice(TEAMS),
            "changed_at": NOW - rng.randrange(3) * MINUTE,
        }
        | _generate_address(rng)
        for change_id in range(80)
    ]


def _generate_results(rng: Random) -> list[dict]:
    dates = ["2024-01-31"] * 9 + [
        "9999-12-31",
        "N/A",
        "2023-02-30",
        "2024-1-5",
        "",
        None,
    ]
    statuses = [
        "valid",
        "INVALID",
        " Expired ",
        "expiring or expired",
        "Expiring",
        "",
        None,
    ]
    choices = {
        "is_valid": [True, False, None],
        "cert_issuer": ["A", "N/A", "n/a", None],
        "cert_subject": ["a.example", "N/A", ""],
        "valid_from": dates,
        "valid_to": dates,
        "days_to_expiry": [-1, 12, None],
        "cert_status": statuses,
        "issue_category": [
            "SSL_CERT_OK",
            "SSL_CERT_OK",
            "NETWORK_ERROR",
            "ssl_cert_ok",
            None,
        ],
        "error_message": ["", TIMEOUT_ERROR, None],
        "alert_type": ["NO_ALERT", None],
        "run_date": [
            *("2023-11-01 00:00:00", "2023-11-01 23:59:59", "2023-11-02 08:00:00"),
            *("2023-11-03 08:00:00", "2023-11-03 24:00:00", "2023-11-31 08:00:00"),
            *("2023-11-03 9:00:00", "2023-11-03", None),
        ],
    }
    rows = [
        _generate_address(rng)
        | {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(400)
    ]
    healthy_rerun = {"cert_status": "valid", "issue_category": "SSL_CERT_OK"}
    return [*rows, healthy_rerun | {"run_date": "2023-11-02 09:00:00"}]


def _generate_agent_lines(rng: Random) -> list[tuple]:
    def generate_fields(**choices: tuple[list, list]) -> dict:
        """Generate fields that are usually valid and occasionally invalid or missing."""
        return {
            field: rng.choice(valid_values if rng.random() < 0.9 else invalid_values)
            for field, (valid_values, invalid_values) in choices.items()
            if rng.random() < 0.9
        }

    texts = (["a.example", 'ü\n"', "", "443", None], [443, True, ["a"], {"a": 1}])
    names = (
        [
            [
                [["organizationName", "A"]],
                [["commonName", "a"]],
                [["organizationName", "B"]],
            ],
            [[], None, [["x", "y"], ["commonName", "a"]], [["organizationName", None]]],
            [],
            None,
        ],
        ["A", {}, ["A"], [["a", "b"]], [[["a"]]], [[["a", "b", "c"]]], [[["a", 1]]]],
    )
    timestamps = (
        ["2024-01-30T08:15:00Z", "2024-02-29T23:59:59Z"],
        [
            "2023-02-29T08:15:00Z",
            "2024-01-30 08:15:00",
            "2024-01-30T08:15:00+00:00",
            17,
            None,
        ],
    )
    payloads = [None, "", "null", "7", '"text"', "{}", "{'port': 1}", '{"port": 01}']
    for _ in range(300):
        cert = generate_fields(
            notBefore=texts, notAfter=texts, issuer=names, subject=names
        )
        record = generate_fields(
            hostname=texts,
            error=texts,
            observed_at=timestamps,
            port=([443, -1, 2**31 - 1, None], ["443", 443.0, 2**31, 10**30, True]),
            cert=([cert, cert, {}, None], ["{}", [cert], 1]),
            extra=([{"port": "x"}], [1]),
        )
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        malformed = [
            text[:-1],
            text + "x",
            text + text,
            f"{text},{text}",
            f"[{text}]",
            text + "]",
        ]
        payloads.append(rng.choice([text] * 30 + [f" {text}\r\n", *malformed]))
    return [(line_id, "agent-a", payload) for line_id, payload in enumerate(payloads)]


def _generate_ca_certs(rng: Random) -> list[tuple]:
    start_dates = [
        format_certificate_date(ts)
        for ts in [NOW - 900 * DAY] * 12 + [NOW, NOW + SECOND]
    ]
    expiry_dates = [
        format_certificate_date(NOW + days * DAY)
        for days in (0, 8, 24, 53, 400, 900, 901, 902, -1)
    ]
    return [
        (
            ca_id,
            rng.choice(AUTHORITIES),
            rng.choice(AUTHORITIES),
            rng.choice(start_dates),
            rng.choice(expiry_dates * 3 + ["never"]),
            rng.random() < 0.2,
        )
        for ca_id in range(26)
    ]


def _generate_dns_records(rng: Random) -> list[tuple]:
    relays = [f"relay{i}.example" for i in range(8)]
    names = [GATEWAY, *HOSTNAMES[:-1], *relays]
    formatters = (str, str, str.upper, "{}.".format)

    def pick_name_variant(candidates: list[str]) -> str:
        return rng.choice(formatters)(rng.choice(candidates))

    record_types = ["A", "A", "AAAA", "a", "TXT"]
    addresses = ["10.0.0.1", "10.0.0.10", "10.0.0.2", "2001:DB8::1", None]
    return [
        *(
            (
                pick_name_variant(names[1:]),
                "CNAME",
                pick_name_variant(relays * 3 + names),
            )
            for _ in range(30)
        ),
        *(
            (pick_name_variant(names), rng.choice(record_types), rng.choice(addresses))
            for _ in range(40)
        ),
        (GATEWAY, "CNAME", "hop0.example"),
        *((f"hop{hop}.example", "CNAME", f"hop{hop + 1}.example") for hop in range(40)),
        ("hop40.example", "A", "10.0.0.1"),
        ("hop40.example", "CNAME", None),
    ]
