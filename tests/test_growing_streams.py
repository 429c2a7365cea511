"""Restart each streaming job in the same directory as its source grows from one file to four."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from certfleet.plans.catalog import all_jobs
from tests.support.sql_comparison import diff_tables, run_reference_query

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
INCREMENTAL_TABLES = ("probe_attempts.parquet", "host_changes.parquet")

# Deliver the third quarter of each table before the second so that many rows arrive very late.
MICRO_BATCHES = ([0], [2], [1, 3])


@pytest.fixture(scope="module")
def findings(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job with its diff against the reference SQL after each batch."""
    sample_dir = data_root / "sf0.001"

    def run_incrementally(name: str, data_dir: Path) -> list[str]:
        for table in sample_dir.glob("*.parquet"):
            if table.name in INCREMENTAL_TABLES:
                (data_dir / table.name).mkdir()
            else:
                (data_dir / table.name).symlink_to(table)
        diffs = []
        for batch_parts in MICRO_BATCHES:
            for table in INCREMENTAL_TABLES:
                source = pq.read_table(sample_dir / table)
                part_size = source.num_rows // 4 + 1
                for part in batch_parts:
                    pq.write_table(
                        source.slice(part * part_size, part_size),
                        data_dir / table / f"{part}.parquet",
                    )
            result_df = STREAMING_JOBS[name](
                spark, str(data_dir), output_dir=str(data_dir / "job")
            )
            diffs.append(
                diff_tables(
                    result_df.toArrow(), run_reference_query(name, str(data_dir))
                )
            )
        return diffs

    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        yield {
            name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
            for name in (item.callspec.params["name"] for item in items)
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_matches_reference_query_after_each_batch(findings, name):
    assert findings[name].result() == [""] * len(MICRO_BATCHES)
