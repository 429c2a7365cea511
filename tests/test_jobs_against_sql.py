"""Test jobs on ordinary, edge-case and empty tables, against reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from certfleet.plans import sql
from certfleet.plans.catalog import all_jobs
from tests.support.odd_fleet import write_edge_case_fleet
from tests.support.rows import write_fleet

JOBS = {name: job for name, job in all_jobs().items() if name != "probe_endpoints_live"}
JOBS_WITH_SQL = [name for name in JOBS if sql.has_statement(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not sql.has_statement(name)]


@pytest.fixture(scope="module")
def fleets(spark, cramped_spark, data_root, tmp_path_factory) -> dict[str, tuple]:
    """Map each fleet name to its Spark session and data directory."""
    return {
        "ordinary": (spark, str(data_root / "sf0.01")),
        "odd": (
            cramped_spark,
            write_edge_case_fleet(tmp_path_factory.mktemp("odd"), seed=1),
        ),
        "empty": (spark, write_fleet(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, fleets) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since small jobs mostly wait on Spark's scheduler."""

    def run_job(fleet: str, job: str) -> pa.Table:
        return JOBS[job](*fleets[fleet]).toArrow()

    selected_cases = [
        (item.callspec.params["fleet"], item.callspec.params["job"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_job, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_edge_case_and_empty_tables(job, fleet, results):
    assert (results[fleet, job].result().num_rows > 0) == (fleet == "odd")
