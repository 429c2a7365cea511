"""Test approximate aggregations, sampling and batch planning against exact results."""

from collections import Counter

import pytest

from certfleet.operators import estimates
from certfleet.plans import estimates as jobs
from certfleet.plans import sql
from certfleet.plans.hosts import plan_probe_batches
from tests.support.odd_fleet import write_edge_case_fleet
from tests.support.rows import (
    DAY,
    NOW,
    make_attempt,
    create_attempts_df,
    create_df,
    collect_sorted_rows,
)
from tests.support.sql_comparison import connect


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "odd":
        return write_edge_case_fleet(tmp_path_factory.mktemp("odd"), seed=2)
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def exact(data_dir):
    """Yield a function that runs SQL against the fleet tables and the assessed attempts."""
    with connect(data_dir) as connection:
        for name in ("logged_attempts", "latest_run_checks"):
            connection.execute(f"CREATE TABLE {name} AS {sql.build_statement(name)}")
        yield lambda query: connection.sql(query).fetchall()


def assert_quantiles(
    values: list[int], estimated: dict[float, int], rank_error: float
) -> None:
    for rank, estimate in estimated.items():
        assert estimate in values
        assert sum(value < estimate for value in values) <= (rank + rank_error) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (rank - rank_error) * len(
            values
        )


def test_issuer_reach_is_within_five_percent(spark, data_dir, exact):
    exact_counts = exact("""
        WITH served AS (
            SELECT DISTINCT cert_issuer, observed_at::DATE AS day, lower(hostname) AS name
            FROM logged_attempts WHERE is_valid AND hostname IS NOT NULL
        )
        SELECT cert_issuer, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT name)
        FROM (SELECT DISTINCT cert_issuer, day FROM served) d JOIN served s USING (cert_issuer)
        WHERE s.day BETWEEN d.day - 29 AND d.day GROUP BY ALL ORDER BY ALL
    """)
    estimated = collect_sorted_rows(jobs.approx_issuer_reach(spark, data_dir))

    assert [row[:2] for row in estimated] == [row[:2] for row in exact_counts]
    for estimate, expected in zip(estimated, exact_counts):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_expiry_quantile_rank_error_is_within_one_percent(spark, data_dir, exact):
    groups = exact("""
        SELECT run_id, cert_issuer, list(days_to_expiry) FROM logged_attempts
        WHERE decides AND is_valid GROUP BY ALL ORDER BY ALL
    """)
    estimated = collect_sorted_rows(jobs.approx_expiry_quantiles(spark, data_dir))

    assert [row[:3] for row in estimated] == [
        (*key, len(days)) for *key, days in groups
    ]
    for row, (*_, days) in zip(estimated, groups):
        assert_quantiles(days, dict(zip((0.05, 0.5, 0.95), row[3:])), 0.01)


def test_handshake_quantile_rank_error_is_within_half_a_percent(spark, data_dir, exact):
    hosts = exact("""
        SELECT lower(hostname), list(elapsed_ms) FROM logged_attempts
        WHERE error IS NULL AND hostname IS NOT NULL AND elapsed_ms IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """)
    estimated = collect_sorted_rows(jobs.approx_handshake_quantiles(spark, data_dir))

    assert [(*row[:2], row[5]) for row in estimated] == [
        (hostname, len(latencies), max(latencies)) for hostname, latencies in hosts
    ]
    for row, (_, latencies) in zip(estimated, hosts):
        assert_quantiles(latencies, dict(zip((0.5, 0.9, 0.99), row[2:5])), 0.005)


def test_finds_all_frequent_errors_with_exact_counts(spark, data_dir, exact):
    assert collect_sorted_rows(jobs.approx_frequent_errors(spark, data_dir)) == exact(
        """
        SELECT error, count(*) AS n, sum(n) OVER () AS total FROM logged_attempts
        WHERE error IS NOT NULL GROUP BY error QUALIFY 100 * n >= total ORDER BY error
    """
    )


def test_samples_up_to_twenty_checks_per_stratum(spark, data_dir, exact):
    checks = exact("""
        SELECT endpoint_id, hostname, port, cert_status, issue_category,
            count(*) OVER (PARTITION BY cert_status, issue_category)
        FROM latest_run_checks
    """)
    sample = collect_sorted_rows(jobs.recheck_sample(spark, data_dir))

    assert len(set(sample) & set(checks)) == len(sample)
    assert Counter(row[3:] for row in sample) == {
        row[3:]: min(row[5], 20) for row in checks
    }


def test_probe_batches_are_balanced_to_within_one_endpoint(
    cramped_spark, data_dir, exact
):
    plan = collect_sorted_rows(plan_probe_batches(cramped_spark, data_dir))

    assert [row[:2] for row in plan] == exact("""
        SELECT endpoint_id, coalesce(wait, 10000) FROM host_list LEFT JOIN (
            SELECT endpoint_id, sum(if(elapsed_ms >= 0, elapsed_ms, 5000)) // count(DISTINCT run_id)
            FROM logged_attempts GROUP BY endpoint_id
        ) waits(endpoint_id, wait) USING (endpoint_id) ORDER BY endpoint_id
    """)
    totals = Counter()
    for _, expected_ms, batch_no in plan:
        totals[batch_no] += expected_ms
    assert sorted(totals) == list(range(32))
    assert max(totals.values()) - min(totals.values()) <= max(row[1] for row in plan)


def test_sampling_is_deterministic_per_seed_and_unbiased(spark):
    schema = "endpoint_id int, hostname string, port int, cert_status string, issue_category string"
    rows = [(n, "a.example", 443, "valid", "SSL_CERT_OK") for n in range(4000)]

    def sample_endpoint_ids(rows: list[tuple], seed: int) -> set[int]:
        sample_df = estimates.sample_for_recheck(
            create_df(spark, schema, rows), per_stratum=2000, seed=seed
        )
        return {
            endpoint_id
            for (endpoint_id,) in collect_sorted_rows(sample_df, "endpoint_id")
        }

    first = sample_endpoint_ids(rows, seed=1)
    second = sample_endpoint_ids(rows, seed=2)
    assert sample_endpoint_ids(rows[::-1], seed=1) == first
    assert len(first & second) == pytest.approx(1000, abs=100)
    assert sum(n < 2000 for n in first) == pytest.approx(1000, abs=100)


def test_sketches_handle_late_and_duplicate_attempts(spark, tmp_path):
    sketches = estimates.IssuerHostnameSketches(spark, str(tmp_path))
    current_rows = [make_attempt(1, hostname="a.example"), make_attempt(2, hostname="")]
    late_rows = [
        make_attempt(n, hostname=f"{n}.example", observed_at=NOW - n * DAY)
        for n in (29, 30)
    ]

    sketches.add(create_attempts_df(spark, current_rows))
    sketches.add(
        create_attempts_df(
            spark, [*current_rows, make_attempt(3, hostname="A.example"), *late_rows]
        )
    )

    assert [row[2:] for row in collect_sorted_rows(sketches.estimates())] == [
        (1, 1),
        (1, 2),
        (2, 3),
    ]
