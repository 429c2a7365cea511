"""Cross-document passage deduplication using a sparse suffix array.

Every window of ``min_words`` words selects an anchor (minimizer): its shingle with the smallest
hash. Equal windows select the same anchor, and adjacent windows usually do, so anchors are sparse.
Suffixes at anchors shared by multiple documents are sorted, and adjacent suffixes are compared to
the right. Matches are then extended to the left, word by word, until they cover a window.

A skewed anchor's suffixes are split across tasks, and each task forwards the suffixes that contain
its first occurrence of a window. These are globally sorted by right context, and any still
unresolved by left context. This resolves every window unless both of its contexts span a partition
boundary; a final aggregation keeps the first occurrence of those windows, so the result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    map_batches,
)
from certfleet.llm.corpus import select_texts_with_id, null_to_empty
from certfleet.llm.sparse_suffixes import (
    CLAIM_SCHEMA,
    MATCH_SCHEMA,
    SUFFIX_SCHEMA,
    Anchors,
    SortedSuffixes,
)
from certfleet.llm.words import word_spans
from certfleet.operators.skew import skew_join_with_counts
from certfleet.sources.workspace import materialize

_SPAN_REMOVAL_SCHEMA = (
    "text string, spans array<struct<start: long, stop: long>>, removed_words long"
)
_SUFFIXES_PER_SLICE = 1_000


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared case-sensitively by hash. Returns the rows with
    their remaining ``text``, and adds ``spans`` (the removed word ranges, as zero-based ``start``
    and ``stop``) and ``removed_words``. Existing columns with those names are overwritten; other
    columns pass through.

    The first document keeps its passage, and repeats within one document are preserved. Texts with
    nothing to remove, including nulls, are unchanged; a full duplicate becomes empty. Rows with a
    null id are dropped, and duplicate rows get the same edits. ``anchor_words`` affects only
    performance.

    Texts of any length are read in full, and empty input returns no rows.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    duplicate_spans = _find_duplicate_spans(
        select_texts_with_id(docs), min_words, anchor_words
    )
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("version", "start", "stop")).alias("found")
    )
    passthrough_cols = docs.drop("spans", "removed_words").columns
    versioned_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.struct(*passthrough_cols).alias("row"),
        F.hash(null_to_empty("text")).alias("version"),
    )
    row_spans = F.filter("found", lambda span: span.version == F.col("version"))
    remove_spans_udf = F.arrow_udf(_remove_spans, _SPAN_REMOVAL_SCHEMA)
    # Texts without duplicate passages never leave the JVM.
    deduplicated = versioned_docs.join(spans_by_doc, "doc_id", "left").select(
        "row",
        remove_spans_udf(
            F.when(F.col("found").isNotNull(), F.col("row.text")), row_spans
        ).alias("cut"),
    )
    updated_row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    return deduplicated.withColumn("row", updated_row).select(
        "row.*", "cut.spans", "cut.removed_words"
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the word ranges to remove, which may overlap.

    ``version`` distinguishes texts that share an id.
    """

    def extract_suffixes(batch: pa.RecordBatch) -> dict:
        return Anchors(batch["text"], min_words, anchor_words).suffixes(batch)

    def match_suffixes(batch: pa.RecordBatch) -> dict:
        return SortedSuffixes(batch, min_words, anchor_words).matches()

    def match_by_right(batch: pa.RecordBatch) -> dict:
        return SortedSuffixes(batch, min_words, anchor_words, "suffix").matches()

    def match_by_left(batch: pa.RecordBatch) -> dict:
        return SortedSuffixes(batch, min_words, anchor_words, "before").claims()

    anchored = texts.join(
        _find_shared_anchors(texts, min_words, anchor_words), "doc_id"
    )
    suffix_array = (
        map_batches(
            anchored.withColumn("version", F.hash("text")),
            extract_suffixes,
            SUFFIX_SCHEMA,
        )
        .repartition("anchor", F.pmod(F.xxhash64("doc_id", "position"), "slices"))
        .sortWithinPartitions("anchor", "suffix")
    )
    matches = materialize(
        map_batches(suffix_array, match_suffixes, MATCH_SCHEMA), "matches"
    )
    right_matches = map_batches(
        _sort_unresolved_suffixes(matches, "suffix", "before"),
        match_by_right,
        MATCH_SCHEMA,
    )
    right_matches = materialize(right_matches, "matches-by-right")
    left_matches = map_batches(
        _sort_unresolved_suffixes(right_matches, "before", "suffix"),
        match_by_left,
        CLAIM_SCHEMA,
    )
    left_matches = materialize(left_matches, "matches-by-left")

    candidates = left_matches.filter(F.col("window").isNotNull())
    first_occurrences = (
        candidates.groupBy("window")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    first_occurrences = materialize(first_occurrences, "first-claims")
    candidates = skew_join_with_counts(
        candidates, first_occurrences, ["window"], "count", "inner"
    )
    duplicates = candidates.filter(F.col("doc_id") > F.col("first_id")).select(
        *left_matches.columns
    )
    resolved = (
        matches.union(right_matches)
        .filter(F.col("stop") > F.col("start"))
        .drop("unsettled")
    )
    return resolved.union(
        left_matches.filter(F.col("window").isNull()).union(duplicates).drop("window")
    )


def _sort_unresolved_suffixes(matches: DataFrame, *context_cols: str) -> DataFrame:
    """Globally sort the unresolved suffixes. Even equal suffixes may span partitions."""
    sort_cols = ["anchor", *context_cols, "doc_id", "position"]
    return (
        matches.filter(F.col("unsettled").isNotNull())
        .select("doc_id", "version", "unsettled.*")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def _find_shared_anchors(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the anchors each document shares with others, with their slice counts for sorting."""

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        rows, hashes, counts = Anchors(
            batch["text"], min_words, anchor_words
        ).distinct()
        return {
            "doc_id": batch["doc_id"].take(rows),
            "anchor": hashes,
            "suffixes": counts,
        }

    anchors = map_batches(
        texts, extract_anchors, "doc_id long, anchor long, suffixes long"
    )
    anchors = materialize(anchors, "anchors")
    num_slices = F.ceil(F.sum("suffixes") / _SUFFIXES_PER_SLICE).alias("slices")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("count"), num_slices)
        .filter("count > 1")
    )
    shared = materialize(shared, "shared-anchors")
    return (
        skew_join_with_counts(anchors, shared, ["anchor"], "count", "inner")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("anchor", "slices")).alias("shared"))
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge and remove each text's word ranges. The output text is null if there are no ranges."""
    spans = found.flatten()
    starts = spans.field("start").to_numpy()
    stops = spans.field("stop").to_numpy()
    rows = np.repeat(
        np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy()
    )
    starts = np.sort(rows << 32 | starts)
    stops = np.sort(rows << 32 | stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    (rows, starts), stops = np.divmod(starts[is_gap[:-1]], 1 << 32), stops[
        is_gap[1:]
    ] % (1 << 32)

    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(found)))
    cleaned_texts: list[bytes | None] = [None] * len(found)
    for row in np.unique(rows):
        row_slice = slice(offsets[row], offsets[row + 1])
        cleaned_texts[row] = _remove_word_ranges(
            texts.slice(row, 1), starts[row_slice], stops[row_slice]
        )
    merged_spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    removed_counts = np.bincount(rows, stops - starts, len(found)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.string()),
            list_array(merged_spans, offsets),
            removed_counts,
        ],
        ["text", "spans", "removed_words"],
    )


def _remove_word_ranges(text: pa.Array, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove each word range and its trailing whitespace.

    A range at the end of the text also has its leading whitespace removed.
    """
    data, offsets = flatten_bytes(text)
    word_starts = np.append(word_spans(data, offsets)[0], len(data))
    retained_ranges = zip([0, *word_starts[stops]], [*word_starts[starts], len(data)])
    cleaned_text = b"".join(
        data[start:stop].tobytes() for start, stop in retained_ranges
    )
    return (
        cleaned_text.rstrip() if word_starts[stops[-1]] == len(data) else cleaned_text
    )
