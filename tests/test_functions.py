"""Table-driven tests for the hostname, error, date and distinguished name column functions."""

from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from certfleet.functions import certificates, failures, hostnames, strict_json, times
from certfleet.sources.schemas import DISTINGUISHED_NAME
from tests.support.rows import (
    DAY,
    MICROSECOND,
    NOW,
    SECOND,
    format_certificate_date,
    create_df,
    collect_sorted_rows,
)

VERIFY_ERROR_PREFIX = "[SSL: CERTIFICATE_VERIFY_FAILED] certificate verify failed: "


def evaluate(spark, column_fn, values, value_type="string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"position int, value {value_type}", enumerate(values))
    result_df = df.withColumn("value", column_fn(F.col("value")))
    return [result for _, result in collect_sorted_rows(result_df)]


def assert_maps(spark, column_fn, cases: dict, value_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, value_type))) == cases


def to_unix_timestamp(*parts: int) -> int:
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp())


def test_hostname_validation(spark):
    well_formed = [
        *(
            "example.com",
            "EXAMPLE.com",
            "localhost",
            "192.0.2.1",
            "xn--bcher-kva.example",
        ),
        "a" * 63 + ".example",
        ".".join(["a" * 63] * 3 + ["a" * 61]),
        ".".join(["a" * 63] * 3 + ["a" * 61]) + "\n",
        "example.com\n",
    ]
    malformed = [
        *(
            "",
            None,
            "\n",
            "-a.example",
            "a-.example",
            "a..example",
            "example.com.",
            "a_b.example",
        ),
        *(
            "*.example.com",
            "bücher.example",
            "::1",
            "https://example.com",
            " example.com",
        ),
        *("example.com\r", "example.com\n\n", "a\n.example"),
        "a" * 64 + ".example",
        ".".join(["a" * 63] * 3 + ["a" * 62]),
        "a." * 100_000 + "a",
    ]
    cases = dict.fromkeys(well_formed, True) | dict.fromkeys(malformed, False)
    assert_maps(spark, hostnames.is_valid_hostname, cases)


def test_wildcard_matches_exactly_one_label(spark):
    cases = {
        "a.b.example": "*.b.example",
        "a.": "*.",
        "box": None,
        ".example": None,
        None: None,
    }
    assert_maps(spark, hostnames.covering_wildcard, cases)


def test_classifies_failure_by_first_matching_rule(spark):
    cases = {
        "[Errno -2] Name or service not known": "DATA_INPUT_ERROR/Nonexistent Domain/invalid",
        "TIMED OUT": "NETWORK_ERROR/Unreachable/invalid",
        "[Errno 111] Connection refused": "NETWORK_ERROR/Unreachable/invalid",
        VERIFY_ERROR_PREFIX
        + "Hostname mismatch for 'refused.example'": "NETWORK_ERROR/Unreachable/invalid",
        VERIFY_ERROR_PREFIX
        + "certificate has expired": "SSL_CERT_ERROR/Expired/expired",
        VERIFY_ERROR_PREFIX
        + "self signed, certificate has expired": "SSL_CERT_ERROR/Expired/expired",
        VERIFY_ERROR_PREFIX
        + "self signed certificate": "SSL_CERT_ERROR/Self-signed/invalid",
        VERIFY_ERROR_PREFIX
        + "self-signed certificate": "SSL_CERT_ERROR/Untrusted Root/invalid",
        VERIFY_ERROR_PREFIX
        + "Hostname mismatch": "SSL_CERT_ERROR/Wrong Hostname/invalid",
        "'a.example' doesn't match 'b.example'": "SSL_CERT_ERROR/Wrong Hostname/invalid",
        "'a.example' doesn’t match 'b.example'": "UNKNOWN_ERROR/Fetch Failed/invalid",
        VERIFY_ERROR_PREFIX
        + "certificate is not yet valid": "SSL_CERT_ERROR/Untrusted Root/invalid",
        "[Errno 101] Network is unreachable": "UNKNOWN_ERROR/Fetch Failed/invalid",
        "x" * 50_000 + " timed out": "NETWORK_ERROR/Unreachable/invalid",
        "": "UNKNOWN_ERROR/Fetch Failed/invalid",
        None: "UNKNOWN_ERROR/Fetch Failed/invalid",
    }

    def classify_error(error):
        reason = failures.failure_reason(F.lit("a.example"), F.lower(error))
        category = failures.failure_category(reason)
        status = failures.failure_status(reason)
        return F.concat_ws("/", category, reason, status)

    assert_maps(spark, classify_error, cases)


def test_malformed_hostname_takes_precedence_over_error_message(spark):
    cases = dict.fromkeys(["a_b.example", "", None], "Invalid Hostname")
    error = F.lit("certificate has expired")
    assert_maps(spark, lambda hostname: failures.failure_reason(hostname, error), cases)


def test_normalizes_free_text_to_four_statuses(spark):
    cases = {
        " Valid ": "valid",
        "Invalid Hostname": "invalid",
        "expired and invalid": "invalid",
        "expiring or EXPIRED": "expired",
        "valid but expiring": "expiring soon",
        "Untrusted Root": "invalid",
        "": "invalid",
        None: "invalid",
    }
    assert_maps(spark, failures.standard_status, cases)


def test_error_template_masks_hostname_and_numbers_and_normalizes_whitespace(spark):
    cases = {
        " Peer A1.Example\t\r\n hung up at 10.0.0.12 ": "peer <host> hung up at #.#.#.#",
        "a1xexample": "a#xexample",
        "": "",
    }
    assert_maps(
        spark, lambda error: failures.error_template(F.lit("a1.EXAMPLE"), error), cases
    )


def test_certificate_date_parsing(spark):
    valid_dates = {
        "Feb  1 12:00:00 2024 GMT": to_unix_timestamp(2024, 2, 1, 12),
        "Feb 01 12:00:00 2024 GMT": to_unix_timestamp(2024, 2, 1, 12),
        "Feb 29 00:00:00 2024 UTC": to_unix_timestamp(2024, 2, 29),
        "sEP   9  1:2:3   2024  gmt": to_unix_timestamp(2024, 9, 9, 1, 2, 3),
        "Dec 31 23:59:59 9999 GMT": to_unix_timestamp(9999, 12, 31, 23, 59, 59),
        "Dec 31 23:59:59 1969 GMT": -1,
        "Oct 10 00:00:00 1582 GMT": to_unix_timestamp(1582, 10, 10),
        "Jan  1 00:00:00 0001 GMT": to_unix_timestamp(1, 1, 1),
    }
    invalid_dates = [
        *(
            "Feb 30 12:00:00 2024 GMT",
            "Feb 29 12:00:00 2023 GMT",
            "feb 30 12:00:00 2024 GMT",
        ),
        *(
            "Feb  1 24:00:00 2024 GMT",
            "feb 1 24:0:0 2024 GMT",
            "Feb  1 12:00:60 2024 GMT",
        ),
        *(
            "Feb  0 12:00:00 2024 GMT",
            "Foo  1 12:00:00 2024 GMT",
            "Feb  1 12:00:00 0000 GMT",
        ),
        *(
            " Feb  1 12:00:00 2024 GMT",
            "Feb  1 12:00:00 2024 GMT ",
            "Feb  1 12:00:00 2024 GMT\n",
        ),
        *(
            "Feb  1 12:00:00 2024 CET",
            "Feb  1 12:00:00 24 GMT",
            "February 1 12:00:00 2024 GMT",
        ),
        *("Feb\t1 12:00:00 2024 GMT", "20240201120000Z", "", None),
    ]
    assert_maps(
        spark,
        certificates.parse_certificate_date,
        valid_dates | dict.fromkeys(invalid_dates),
    )


def test_date_parsing_matches_strptime_on_fuzzed_input(spark):
    rng = Random(1)

    def generate_fuzzed_date() -> str:
        """Generate a random date string with one character inserted, deleted or replaced."""
        text = format_certificate_date(NOW + rng.randrange(-(10**9), 10**9) * SECOND)
        pos = rng.randrange(len(text))
        inserted = rng.choice(["", *"0123569  :T+-.a"])
        num_deleted = rng.randrange(2)
        return text[:pos] + inserted + text[pos + num_deleted :]

    def parse_with_strptime(text: str) -> int | None:
        try:
            return to_unix_timestamp(
                *datetime.strptime(text, "%b %d %H:%M:%S %Y GMT").timetuple()[:6]
            )
        except ValueError:
            return None

    texts = [generate_fuzzed_date() for _ in range(5000)]
    assert_maps(
        spark,
        certificates.parse_certificate_date,
        {text: parse_with_strptime(text) for text in texts},
    )


@pytest.mark.parametrize(
    ("threshold", "cases"),
    [
        (
            30,
            {
                -DAY - SECOND: "-2 expired",
                -MICROSECOND: "-1 expired",
                0 * DAY: "0 expiring soon",
                31 * DAY - MICROSECOND: "30 expiring soon",
                31 * DAY: "31 valid",
            },
        ),
        (0, {DAY - SECOND: "0 expiring soon", DAY: "1 valid"}),
        (7.5, {7.9 * DAY: "7 expiring soon", 8 * DAY: "8 valid"}),
    ],
)
def test_days_round_down_and_threshold_is_inclusive(spark, threshold, cases):
    def classify_expiry(observed_at):
        days = certificates.days_until_expiry(
            F.lit(NOW.timestamp()).cast("long"), observed_at
        )
        return F.concat_ws(" ", days, certificates.expiry_status(days, threshold))

    observed_times = [NOW - time_left for time_left in cases]
    assert evaluate(spark, classify_expiry, observed_times, "timestamp") == list(
        cases.values()
    )


def test_days_until_expiry_keeps_microsecond_precision_for_year_9999(spark):
    expires_at = F.lit(to_unix_timestamp(9999, 12, 31, 12))
    cases = {NOW: 2_913_142, NOW + MICROSECOND: 2_913_141}
    assert_maps(
        spark,
        lambda ts: certificates.days_until_expiry(expires_at, ts),
        cases,
        "timestamp",
    )


@pytest.mark.parametrize("threshold", ["30", None, True, float("nan"), [30]])
def test_rejects_non_numeric_threshold(threshold):
    with pytest.raises(ValueError, match="expiry_threshold"):
        certificates.validate_threshold(threshold)


def test_issuer_organization_reads_first_attribute_per_rdn_and_returns_last_match(
    spark,
):
    key = "organizationName"
    country = ("countryName", "XA")
    cases = [
        ([[country], [(key, "A")]], "A"),
        ([[(key, "A")], [(key, "B")]], "B"),
        ([[country, (key, "A")]], "N/A"),
        ([None, [], [None], [(key, " Ä ")]], " Ä "),
        ([[(key, "A")], [(key, None)]], "N/A"),
        ([[(key, "")]], ""),
        ([[(key.upper(), "A")]], "N/A"),
        ([], "N/A"),
        (None, "N/A"),
    ]
    names, expected = zip(*cases)
    actual = evaluate(
        spark, certificates.issuer_organization, names, DISTINGUISHED_NAME
    )
    assert actual == list(expected)


def test_stored_dates_and_timestamps_are_parsed_strictly(spark):
    invalid_dates = [
        "2023-02-30",
        "2024-2-1",
        "2024-02-01 ",
        "2024",
        "0000-01-01",
        "N/A",
        None,
    ]
    date_cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert_maps(spark, times.parse_date, date_cases)

    invalid_timestamps = [
        "2024-02-01 24:00:00",
        "2024-02-01 12:00:60",
        "2024-02-01T12:00:00",
        "2024-02-01",
    ]
    timestamp_cases = {"2024-02-01 12:00:00": NOW} | dict.fromkeys(invalid_timestamps)
    assert_maps(spark, times.parse_utc_time, timestamp_cases)


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        to_unix_timestamp(2024, 2, 1, 23, 59, 59): "2024-02-01",
        -1: "1969-12-31",
        None: None,
    }
    assert_maps(spark, times.utc_date_text, cases, "bigint")


def test_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.as_utc(datetime(2024, 2, 1))


def test_strict_json_requires_single_complete_object(spark):
    expected_types = {
        '{"a": 1}': "BIGINT",
        ' {"a": "1"}\n': "STRING",
        '{"a": 1, "a": true}': "BOOLEAN",
        '{"\\u0061": [1]}': "ARRAY<BIGINT>",
        '{"A": 1, "b": {"a": 1}}': "VOID",
    }
    # Synthetic payloads that are deliberately not valid JSON objects.
    invalid_payloads = [
        *(
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            '{"a": 1},{"a": 2}',
            '{"a": 1}]',
            '{"a": 1',
            '{"a": "',
        ),
        *("{'a': 1}", '{"a": NaN}', '{"a": 1,}', '[{"a": 1}]', "null", "1", "", None),
        '{"a": 1},{"_end_of_text": 0}] x',
    ]

    def get_field_type(text):
        parsed = strict_json.parse_fields(text, "a variant")
        return F.when(
            strict_json.is_json_object(text), strict_json.json_type(parsed["a"])
        )

    assert_maps(spark, get_field_type, expected_types | dict.fromkeys(invalid_payloads))
