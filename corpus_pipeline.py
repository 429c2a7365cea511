"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of name. Null text is treated as
empty, long text is not truncated, ties go to the smaller ID, and empty input yields empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.llm.corpus import filter_kept_documents, read_table
from certfleet.llm.exact_dedup import find_exact_duplicates
from certfleet.llm.near_dedup import cluster_near_duplicates
from certfleet.llm.passage_dedup import remove_duplicate_passages
from certfleet.llm.queries import build_packing_plan, score_with_holdout
from certfleet.sources.workspace import (
    materialize_step,
    run_or_resume_step,
    fingerprint_tables,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop IDs whose text is rejected by the quality classifier, and rows with a null ID."""
    scored = score_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    accepted_ids = scored.filter(F.col("predicted") == 1).select("doc_id")
    return docs.join(accepted_ids, "doc_id", "left_semi").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID from each cluster of near-duplicates."""
    return filter_kept_documents(docs, cluster_near_duplicates(docs))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Rows with nothing removed are left unchanged.
    """
    deduplicated = remove_duplicate_passages(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    updated_row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("removed_words") == 0
    return (
        deduplicated.filter(is_unchanged | (F.col("text") != ""))
        .select(
            F.when(is_unchanged, F.col("given")).otherwise(updated_row).alias("kept")
        )
        .select("kept.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_shared_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def run_or_resume(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``output_dir`` so an interrupted run can resume.

    Results are keyed by a fingerprint of the input tables: if any file in ``documents`` or
    ``labels`` changes, every stage reruns. Use a new directory after changing a stage's code.
    """
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = fingerprint_tables(docs, read_table(spark, sf_dir, "labels"))
    for name, stage in STAGES:
        step = partial(stage, spark, docs, sf_dir)
        docs = run_or_resume_step(spark, step, f"{output_dir}/{fingerprint}/{name}")
    return docs
