"""Tests that every operator returns the same rows when tasks fail midway and are retried."""

import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from certfleet.llm import queries
from certfleet.llm.corpus import read_table


def fail_tasks_once(df: DataFrame, marker: Path) -> DataFrame:
    """Pass rows through unchanged, but kill each task's first attempt after half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                marker.touch()
                os._exit(1)
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.exact_copies,
        queries.near_copies,
        queries.document_shards,
        queries.quality_scores,
        queries.url_verdicts,
        queries.unrepeated_texts,
        queries.piece_ids,
        queries.nearest_vectors,
        queries.packed_sequences,
    ],
)
def test_task_retries_do_not_change_results(spark, data_root, tmp_path, query):
    data_dir = str(data_root / "sf0.001")
    marker = tmp_path / "killed"
    expected = sorted(query(spark, data_dir).collect())

    with mock.patch.object(
        queries, "read_table", lambda *args: fail_tasks_once(read_table(*args), marker)
    ):
        actual = sorted(query(spark, data_dir).collect())

    assert marker.exists()
    assert expected and actual == expected
