"""Backfill and incrementally update a streaming job's tables from a stored table."""

import math

from pyspark.sql import DataFrame

from certfleet.sources.tables import ParquetTable
from certfleet.sources.workspace import (
    set_increasing_mtimes,
    get_file_sizes,
    find_paths,
    materialize,
    tidy_workspace,
)
from certfleet.streaming.job import StreamJob

_SOURCE_FILES_SCHEMA = "path string, length bigint, modificationTime timestamp"
_MAX_ROWS_PER_FILE = 2_000_000


def backfill(
    job: StreamJob,
    path: str,
    schema: str,
    batches: int = 3,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream new data from a Parquet table through a job and return the job's result.

    The job's input columns are copied from new or modified files to a staging directory, which is
    the stream's only source. New rows are processed in roughly ``batches`` micro-batches, or more
    if needed to keep each within ``batch_bytes``, which limits reprocessing after a failure.
    """
    stage_dir = f"{job.folder}/inbox"
    with tidy_workspace(job.spark):
        num_staged = _stage_new_files(job, path, schema, stage_dir, batches)

    sizes = get_file_sizes(job.spark, f"{stage_dir}/part-*")
    files_per_batch = min(
        math.ceil((num_staged or len(sizes)) / batches),
        max(batch_bytes // max(sizes.values()), 1),
    )
    reader = job.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return job.catch_up(reader.parquet(stage_dir))


def _stage_new_files(
    job: StreamJob, path: str, schema: str, stage_dir: str, batches: int
) -> int:
    """Stage new or modified source files and return the number of files written.

    Files are added to the manifest only after they are copied. A failure in between stages them
    again, which is safe because redelivered rows do not affect any job's result.
    """
    spark = job.spark
    stage_glob = f"{stage_dir}/part-*"
    manifest = ParquetTable(spark, f"{job.folder}/staged", _SOURCE_FILES_SCHEMA)
    known_df = manifest.read()
    listing_df = spark.read.load(path, "binaryFile").select(*known_df.columns)
    new_df = materialize(
        listing_df.join(known_df, known_df.columns, "left_anti"), "fresh-files"
    )
    # Safe to collect: one small row per file, like the file listing Spark keeps for any scan.
    paths = sorted(row.path for row in new_df.collect())
    staged = get_file_sizes(spark, stage_glob)
    if staged and not paths:
        return 0

    # Set basePath for partitioned tables to retain the columns encoded in directory names.
    read_options = {"basePath": path} if find_paths(spark, f"{path}/*=*") else {}
    source_df = spark.read.schema(schema).options(**read_options).parquet(*paths)
    target_num_files = batches * spark.sparkContext.defaultParallelism
    rows_per_file = min(
        math.ceil(source_df.count() / target_num_files), _MAX_ROWS_PER_FILE
    )
    writer = source_df.select(*job.input_columns).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(stage_dir, mode="append")
    # Streams read the oldest files first. Preserving source order means far fewer rows to update.
    newly_staged = sorted(get_file_sizes(spark, stage_glob).keys() - staged.keys())
    set_increasing_mtimes(spark, newly_staged)
    manifest.append(new_df)
    return len(newly_staged)
