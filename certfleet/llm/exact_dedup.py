"""Exact deduplication against a minimal perfect hash index of previously seen texts.

The history index has one slot per distinct digest, storing the full digest and the id of the
canonical document (``winner``). Each incoming digest is hashed to a slot and compared with the
stored digest. Digests missing from the index are deduplicated among themselves. Finally, canonical
texts are fetched by id, and a duplicate is removed only if its normalized text matches the
canonical one byte for byte.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.llm.batches import flatten_bytes, run_start_mask
from certfleet.llm.corpus import select_texts_with_id, get_shuffle_partitions
from certfleet.llm.perfect_hash import PerfectHash, build_levels
from certfleet.operators.skew import skew_join, skew_join_with_counts
from certfleet.sources.workspace import materialize, materialize_with_metrics

_SLOT_DTYPE = np.dtype([("digest", "<u8", 4), ("winner", "<i8")])

# Each index shard is built and probed by a single task and takes about 10 MB.
SLOTS_PER_SHARD = 250_000


def build_digest_index(
    history: DataFrame, slots_per_shard: int = SLOTS_PER_SHARD
) -> DataFrame:
    """Build an index of the distinct texts in ``history`` that can be saved as a table.

    Each row is one shard: its ``shard`` id, the ``shard_count``, the ``levels`` of its perfect
    hash, and its ``slots``. The canonical document for a text has the smallest ``doc_id``.
    """
    digests, metrics = materialize_with_metrics(_compute_digests(history), "digests")
    return _build_index(digests, metrics["rows"], slots_per_shard)


def deduplicate_against_index(
    docs: DataFrame, index: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Deduplicate documents against an index of earlier documents and against each other.

    Texts are compared after collapsing each run of ASCII whitespace to one space, and null is
    treated as empty. For each row with an id, the output has: ``doc_id``; ``keep_id``, the
    canonical id from the index or else the smallest id with that text; ``group_size``, the number
    of rows in ``docs`` with that text; ``kept``; ``text_sha256``; and ``in_history``. Identical
    input rows are each counted and get the same result.

    If the indexed documents are passed as ``history``, full texts are also compared, so no document
    is dropped in favor of one that has since been modified or deleted. Otherwise only digests are
    compared and no text is shuffled.

    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    shard_count = index.agg(F.max("shard_count")).first()[0] or get_shuffle_partitions(
        docs
    )
    assignments = _lookup_digests(
        materialize(_compute_digests(docs), "digests"), index, shard_count
    )
    if history is not None:
        assignments = _verify_duplicates(
            assignments, select_texts_with_id(docs).union(select_texts_with_id(history))
        )
    return _to_dedup_decisions(assignments)


def find_exact_duplicates(
    docs: DataFrame, slots_per_shard: int = SLOTS_PER_SHARD
) -> DataFrame:
    """Find exact duplicates in a corpus with no existing index, keeping the smallest id per text.

    Documents with ids up to the mean id are indexed as the history, and every document is looked up
    in that index. See ``deduplicate_against_index`` for the matching rules and output columns.
    """
    mean_id = F.floor(F.avg(F.col("doc_id").cast("decimal(20, 0)"))).cast("long")
    digests, metrics = materialize_with_metrics(
        _compute_digests(docs), "digests", mean_id=mean_id
    )
    history = digests.filter(F.col("doc_id") <= F.lit(metrics["mean_id"]))
    index = _build_index(history, metrics["rows"], slots_per_shard)
    assignments = _lookup_digests(
        digests, index, _shard_count(docs, metrics["rows"], slots_per_shard)
    )
    return _to_dedup_decisions(
        _verify_duplicates(assignments, select_texts_with_id(docs))
    )


def _normalized_text() -> Column:
    # The pattern skips single spaces to avoid a replacement after nearly every word.
    return F.regexp_replace("text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")


def _digest(normalized_text: Column) -> Column:
    return F.unhex(F.sha2(normalized_text, 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return select_texts_with_id(docs).select(
        "doc_id", _digest(_normalized_text()).alias("digest")
    )


def _shard_count(rows: DataFrame, max_slots: int, slots_per_shard: int) -> int:
    return max(math.ceil(max_slots / slots_per_shard), get_shuffle_partitions(rows))


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count)).cast("int")


def _build_index(digests: DataFrame, max_slots: int, slots_per_shard: int) -> DataFrame:
    shard_count = _shard_count(digests, max_slots, slots_per_shard)
    return (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("winner"))
        .withColumn("shard", _shard_id(shard_count))
        .repartitionById(get_shuffle_partitions(digests), "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard, "shard int, levels array<binary>, slots binary")
        .withColumn("shard_count", F.lit(shard_count))
    )


def _lookup_digests(
    digests: DataFrame, index: DataFrame, shard_count: int
) -> DataFrame:
    """Look up each distinct digest once, then join the result back to all rows with that digest."""
    probes = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
        .withColumn("shard", _shard_id(shard_count))
    )
    groups = (
        probes.unionByName(
            index.select("shard", "levels", "slots"), allowMissingColumns=True
        )
        .repartitionById(get_shuffle_partitions(digests), "shard")
        .sortWithinPartitions("shard", F.col("slots").isNull())
        .mapInArrow(
            _probe, "digest binary, keep_id long, group_size long, in_history boolean"
        )
    )
    groups = materialize(groups, "digest-groups")
    return skew_join_with_counts(digests, groups, ["digest"], "group_size", "inner")


def _verify_duplicates(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each duplicate with its canonical text and regroup mismatches by their own text."""
    assignments = materialize(assignments, "found")
    join_keys = ["doc_id", "digest"]
    duplicates = assignments.filter(F.col("doc_id") != F.col("keep_id")).select(
        *join_keys, "keep_id"
    )
    ids_to_fetch = duplicates.select(
        F.explode(F.array("doc_id", "keep_id")).alias("doc_id")
    )
    fetched_texts = (
        texts.join(ids_to_fetch.groupBy("doc_id").count(), "doc_id")
        .withColumn("text", _normalized_text())
        .withColumn("digest", _digest(F.col("text")))
    )
    fetched_texts = materialize(fetched_texts, "repeated-texts")
    canonical_texts = fetched_texts.withColumnsRenamed(
        {"doc_id": "keep_id", "text": "winning_text"}
    )
    duplicate_texts = duplicates.join(fetched_texts.drop("count"), join_keys)
    text_pairs = skew_join_with_counts(
        duplicate_texts, canonical_texts, ["keep_id", "digest"], "count"
    )
    mismatched_pairs = text_pairs.filter(
        ~F.col("text").eqNullSafe(F.col("winning_text"))
    )
    mismatches, metrics = materialize_with_metrics(
        mismatched_pairs.select(*join_keys, "text").distinct(), "strangers"
    )
    if not metrics["rows"]:
        return assignments

    min_ids = mismatches.groupBy("text").agg(F.min("doc_id").alias("first_id"))
    reassignments = skew_join(mismatches, min_ids, ["text"]).drop("text")
    regrouped = assignments.join(reassignments, join_keys, "left").select(
        *join_keys,
        F.coalesce("first_id", "keep_id").alias("keep_id"),
        (F.col("in_history") & F.col("first_id").isNull()).alias("in_history"),
    )
    group_sizes = regrouped.groupBy("keep_id", "digest").agg(
        F.count("*").alias("group_size")
    )
    return skew_join(regrouped, group_sizes, ["keep_id", "digest"])


def _to_dedup_decisions(assignments: DataFrame) -> DataFrame:
    return assignments.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "in_history",
    )


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _digests_to_keys(winners["digest"].combine_chunks())
    levels = build_levels(keys)
    slot_indices = PerfectHash(levels).slots(keys)
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slots["digest"][slot_indices] = keys
    slots["winner"][slot_indices] = winners["winner"].to_numpy()
    return pa.table(
        {"shard": winners["shard"][:1], "levels": [levels], "slots": [slots.tobytes()]}
    )


def _probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up digests in their index shard. A shard's index row, if any, must come first."""
    loaded_shard = perfect_hash = slots = None
    for batch in _split_by_shard(batches):
        shard = batch["shard"][0].as_py()
        if batch["slots"][0].is_valid:
            loaded_shard = shard
            perfect_hash = PerfectHash(batch["levels"][0].as_py())
            slots = np.frombuffer(batch["slots"][0].as_py(), _SLOT_DTYPE)
            batch = batch.slice(1)
        keep_ids = batch["first_id"].to_numpy()
        in_history = np.zeros(batch.num_rows, bool)
        if shard == loaded_shard:
            keys = _digests_to_keys(batch["digest"])
            entries = slots[perfect_hash.slots(keys)]
            in_history = (entries["digest"] == keys).all(axis=1)
            keep_ids = np.where(in_history, entries["winner"], keep_ids)
        yield pa.record_batch(
            [batch["digest"], keep_ids, batch["group_size"], in_history],
            ["digest", "keep_id", "group_size", "in_history"],
        )


def _split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy()))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return flatten_bytes(digests)[0].view("<u8").reshape(-1, 4)
