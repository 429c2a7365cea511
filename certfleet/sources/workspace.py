"""Shared checkpoint storage for intermediate tables that must survive executor loss."""

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep Arrow batches small: sending one to Python holds several copies of it, all off-heap.
_ARROW_BATCH_BYTES = 4 << 20

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process. On a
    cluster no such folder is visible to every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="certfleet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, truncating its lineage.

    Unlike ``checkpoint()``, Parquet allows downstream column pruning and gives the planner accurate
    size statistics. Upstream shuffle files are cleaned up after the write. Arrow batches sent to
    Python are limited to 4 MB, unless the session configures its own limit.
    """
    path = new_scratch_path(rows.sparkSession, label)
    stored_df = _write_and_read_back(rows, path)
    _materialized_paths.get([]).append(path)
    return stored_df


def materialize_partitioned(rows: DataFrame, label: str, flag_col: str) -> DataFrame:
    """Materialize a DataFrame partitioned by a boolean column, to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    # A task falls back to sorting at the open-writer limit. True, false and null need only three.
    with _override_conf(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true", _OPEN_FILES_SETTING: "4"}
    ):
        rows.write.partitionBy(flag_col).parquet(path, mode="errorifexists")
    _materialized_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize a step's result, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with tidy_workspace(spark):
        stored_df = _write_and_read_back(step(), path)
    _materialized_paths.get([]).append(path)
    return stored_df


def run_or_resume_step(
    spark: SparkSession, step: Callable[[], DataFrame], folder: str
) -> DataFrame:
    """Return a step's stored result, running the step only if no earlier attempt completed.

    Each attempt writes to a new subdirectory, so partial output is never read and cannot block
    a retry.
    """
    if success_markers := find_paths(spark, f"{folder}/*/_SUCCESS"):
        return spark.read.parquet(min(success_markers).removesuffix("/_SUCCESS"))
    with tidy_workspace(spark):
        return _write_and_read_back(step(), f"{folder}/{uuid.uuid4().hex}")


def fingerprint_tables(*dfs: DataFrame) -> str:
    """Hash the path, size and mtime of the tables' non-empty data files, for change detection."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{k}" for k in ("path", "size", "modification_time"))
    )
    hashes_df = reduce(
        DataFrame.union, (df.select(file_hash.alias("file")) for df in dfs)
    )
    return hashes_df.distinct().agg(F.hex(F.bit_xor("file"))).first()[0] or "empty"


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with its row count (key ``rows``) and other metrics.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session
    unserializable, which breaks MLlib models that have a training summary.
    """
    stored_df = materialize(rows, label)
    agg_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return stored_df, stored_df.agg(*agg_exprs).first().asDict()


@contextmanager
def tidy_workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were materialized within this context.

    Lazy DataFrames may still depend on those tables, so write out results before exiting.
    """
    created_paths: list[str] = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in created_paths:
            remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. The caller must have created it during the current run."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories. Fails if the file already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob, on any file system that Spark can read."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob, keyed by path."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(path) or ()
    }


def set_increasing_mtimes(spark: SparkSession, files: Sequence[str]) -> None:
    """Assign increasing modification times to files, if the file system supports it."""
    now_ms = time.time_ns() // 1_000_000
    for index, file in enumerate(files):
        fs, path = _get_filesystem_and_path(spark, file)
        fs.setTimes(path, now_ms - len(files) + index, -1)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    batch_bytes = spark.conf.get(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    with _override_conf(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true", _ARROW_BATCH_SETTING: batch_bytes}
    ):
        rows.write.parquet(path, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
