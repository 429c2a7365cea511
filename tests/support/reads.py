"""Measure how many input rows Spark reads while a block of code runs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the number of rows each stage read from files."""
    sc = spark.sparkContext._jsc.sc()
    input_counts = []
    first_stage_id = _get_next_stage_id(spark)
    yield input_counts
    for stage_id in range(first_stage_id, _get_next_stage_id(spark)):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            input_counts.append(
                sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


def _get_next_stage_id(spark: SparkSession) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.dagScheduler().nextStageId()
