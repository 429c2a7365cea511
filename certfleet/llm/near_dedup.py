"""Near-duplicate clustering with Order MinHash, avoiding all-pairs comparison within a bucket.

1. Texts with identical words are deduplicated, keeping the smallest id as the representative.
2. Texts with an equal sketch share a bucket. Each is compared with its bucket's first text, the
   pivot. This links a group of near duplicates of any size with a few comparisons per text.
3. A bucket whose non-pivot texts still span several classes may contain more links. These are found
   by exact prefix filtering: two near duplicates must share one of their rarest shingles, so texts
   that only share a common passage are never paired. A text is first compared with one delegate of
   a larger class, and with the rest of that class only if it has not been merged into it.

Every candidate pair is verified by banded alignment, and classes (duplicate clusters) are the
connected components of the links. A single bucket, class or shingle may cover much of the corpus,
so every join on one of these keys is salted.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.llm.batches import list_array, map_batches
from certfleet.llm.corpus import select_texts_with_id
from certfleet.llm.order_minhash import EPSILON, ShingledTexts, SimilarityConfig
from certfleet.operators.graphs import connected_components
from certfleet.operators.skew import (
    first_per_group,
    skew_join,
    skew_join_with_counts,
    skew_join_each,
    get_rows_per_slice,
)
from certfleet.sources.workspace import materialize, materialize_with_metrics

_SKETCH_SCHEMA = (
    "doc_id long, content binary, size long, buckets array<long>, parity array<long>"
)
_PAIR_SIDES = ("left", "right")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning one row per ``doc_id`` with ``class_id`` and ``kept``.

    A class contains texts linked as near duplicates, directly or transitively, and its ``class_id``
    is its smallest id. Texts shorter than a shingle match only texts with the same words, so null,
    empty and blank texts form one class. Rows with a null id are dropped. A duplicate id gets one
    row, with the smallest ``class_id`` among its texts.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts_with_id(docs)
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    members = _find_shared_buckets(sketches)
    candidate_texts = texts.join(members, "doc_id", "left_semi")
    verifier = _PairVerifier(
        materialize(candidate_texts, "candidate-texts"), sketches, similarity
    )

    non_pivots = members.filter(F.col("doc_id") != F.col("pivot"))
    classes = _connected_components(
        verifier.links(non_pivots.select("pivot", "doc_id"))
    )

    unresolved_texts = verifier.texts.join(
        _find_unresolved_docs(non_pivots, classes), "doc_id"
    )
    prefixes = _prefixes(unresolved_texts, similarity)
    outside_largest = _find_cross_class_shingles(prefixes).filter("outside")
    classes = _merge_classes(
        classes, verifier.links(outside_largest.select("delegate", "doc_id"))
    )

    prefixes = materialize(_with_class_id(prefixes, classes), "prefixes")
    classes = _merge_classes(
        classes, verifier.links(_prefix_filter_pairs(prefixes, similarity))
    )

    content_hashes = sketches.select("doc_id", "content")
    representatives = content_hashes.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
    )
    representatives = materialize(
        _with_class_id(representatives, classes).drop("doc_id"), "content-classes"
    )
    return (
        skew_join_with_counts(
            content_hashes, representatives, ["content"], "count", "inner"
        )
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


class _PairVerifier:
    """Verifies candidate pairs, joining texts only to pairs that pass a cheap overlap bound."""

    def __init__(
        self, texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
    ):
        self.texts, self._similarity = texts, similarity
        signatures = sketches.join(texts, "doc_id", "left_semi").select(
            "doc_id", "size", "parity"
        )
        self._outlines = materialize(signatures, "outlines")

    def links(self, candidates: DataFrame) -> DataFrame:
        similarity = self._similarity

        def verify_batch(batch: pa.RecordBatch) -> dict:
            left, right = (
                ShingledTexts(batch[f"{side}_text"], similarity) for side in _PAIR_SIDES
            )
            is_match = [left.linked(row, right) for row in range(batch.num_rows)]
            return {side: batch[side].filter(is_match) for side in _PAIR_SIDES}

        pairs = _join_pair_sides(
            candidates.toDF(*_PAIR_SIDES).distinct(), self._outlines
        )
        filtered = pairs.filter(_passes_overlap_bound(similarity)).select(*_PAIR_SIDES)
        links = map_batches(
            _join_pair_sides(filtered, self.texts),
            verify_batch,
            "left long, right long",
        )
        return materialize(links, "links")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingled = ShingledTexts(batch["text"], similarity)
        return {
            "doc_id": batch["doc_id"],
            "content": shingled.contents(),
            "size": shingled.sizes,
            "buckets": shingled.buckets(),
            "parity": shingled.parities(),
        }

    return map_batches(texts, sketch_batch, _SKETCH_SCHEMA)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``pivot`` for buckets with multiple distinct texts."""
    deduplicated = first_per_group(sketches, ["content"], ["doc_id"])
    entries = deduplicated.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    members = skew_join_with_counts(
        entries, materialize(shared_buckets, "buckets"), ["bucket"], "count", "inner"
    )
    return materialize(members.drop("count"), "bucket-members")


def _find_unresolved_docs(non_pivots: DataFrame, classes: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for texts that share a bucket with another class."""
    members = _with_class_id(non_pivots, classes)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            (F.min("class_id") < F.max("class_id")).alias("mixed"),
            F.count("*").alias("count"),
        )
        .filter("mixed")
    )
    joined = skew_join_with_counts(
        members, materialize(mixed_buckets, "mixed"), ["bucket"], "count", "inner"
    )
    return joined.select("doc_id", "class_id").distinct()


def _prefix_filter_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-class pairs that could meet the threshold, using exact prefix filtering.

    With shingles ordered rarest first, a pair's overlap is bounded by each text's ``remains``: its
    shingle count from the first shared shingle onward. The self-join is salted: rows of a frequent
    shingle are hashed into slices, and only those outside its largest class are replicated to
    every slice.
    """
    cross_class = materialize(
        _find_cross_class_shingles(prefixes).drop("delegate"), "contested-prefixes"
    )
    num_slices = F.ceil(F.col("count") / get_rows_per_slice(prefixes.sparkSession))
    all_slices = F.explode(F.sequence(F.lit(0), num_slices - 1))
    replicated = cross_class.filter("outside").withColumn("slice", all_slices)
    salted = cross_class.withColumn("slice", F.pmod(F.xxhash64("doc_id"), num_slices))
    min_overlap = _min_overlap(F.col("one.size"), F.col("other.size"), similarity)
    return (
        replicated.alias("one")
        .join(salted.alias("other"), ["label", "slice"])
        .filter(F.col("one.class_id") != F.col("other.class_id"))
        .filter(F.least("one.remains", "other.remains") >= min_overlap)
        .select(
            F.least("one.doc_id", "other.doc_id"),
            F.greatest("one.doc_id", "other.doc_id"),
        )
    )


def _find_cross_class_shingles(prefixes: DataFrame) -> DataFrame:
    """Return the rows whose shingle occurs in multiple classes, with that shingle's ``count``.

    ``outside`` flags texts that are not in the shingle's largest class. ``delegate`` is the text in
    that class with the highest ratio of ``remains`` to ``size``, so the likeliest to match others.
    """
    priority = F.struct(F.col("remains") / F.col("size"), "doc_id")
    largest_class = F.max(F.struct("count", "class_id", "delegate")).alias("largest")
    cross_class = (
        prefixes.groupBy("label", "class_id")
        .agg(
            F.count("*").alias("count"), F.max_by("doc_id", priority).alias("delegate")
        )
        .groupBy("label")
        .agg(largest_class, F.sum("count").alias("count"))
        .filter(F.col("largest.count") < F.col("count"))
    )
    cross_class = materialize(cross_class, "contested")
    joined = skew_join_with_counts(prefixes, cross_class, ["label"], "count", "inner")
    is_outside = F.col("class_id") != F.col("largest.class_id")
    return joined.select(
        *prefixes.columns, "count", "largest.delegate", is_outside.alias("outside")
    )


def _prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's rarest labelled shingles, excluding those unique to that text."""

    def label_shingles(batch: pa.RecordBatch) -> dict:
        shingled = ShingledTexts(batch["text"], similarity)
        labels = list_array(shingled.labels.view("int64"), shingled.bounds)
        return {
            "doc_id": batch["doc_id"],
            "class_id": batch["class_id"],
            "labels": labels,
        }

    labelled = map_batches(
        texts, label_shingles, "doc_id long, class_id long, labels array<long>"
    )
    entries = materialize(
        labelled.withColumn("size", F.size("labels")), "labels"
    ).select("doc_id", "class_id", "size", F.explode("labels").alias("label"))
    counts = materialize(
        entries.groupBy("label").count().filter("count > 1"), "shingle-counts"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "label")
    prefixes = (
        skew_join_with_counts(entries, counts, ["label"], "count", "inner")
        .withColumn("remains", F.row_number().over(frequency_window))
        .filter(F.col("remains") >= (similarity.threshold - EPSILON) * F.col("size"))
    )
    return materialize(prefixes.drop("count"), "prefixes")


def _join_pair_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a lookup table's columns onto both sides of each pair.

    Either join key may be skewed: a pivot is always on the left, but a text paired with a whole
    class can be on either side, depending on its id.
    """
    pairs, metrics = materialize_with_metrics(pairs, "pairs")
    lookup_by_side = {
        side: lookup.toDF(side, *(f"{side}_{column}" for column in lookup.columns[1:]))
        for side in _PAIR_SIDES
    }
    return skew_join_each(pairs, lookup_by_side, "inner", metrics["rows"])


def _min_overlap(
    size: Column, other_size: Column, similarity: SimilarityConfig
) -> Column:
    return (size + other_size) * (
        similarity.threshold / (1 + similarity.threshold) - EPSILON
    )


def _passes_overlap_bound(similarity: SimilarityConfig) -> Column:
    """Check whether a pair's sizes and parity bitmaps allow the minimum shingle overlap.

    This uses an upper bound on the overlap, so there are no false negatives.
    """
    left = F.col("left_parity")
    right = F.col("right_parity")
    min_width = F.least(F.size(left), F.size(right))
    total_width = F.size(left) + F.size(right)

    def get_bitmap_word(index: Column) -> Column:
        return F.coalesce(F.get(left, index), F.get(right, index - F.size(left)))

    def add_bit_diffs(total: Column, start: Column) -> Column:
        folded = F.aggregate(
            F.sequence(start, total_width - 1, min_width),
            F.lit(0).cast("long"),
            lambda acc, index: acc.bitwiseXOR(get_bitmap_word(index)),
        )
        return total + F.bit_count(folded)

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), min_width - 1), F.lit(0), add_bit_diffs
    )
    sizes = F.col("left_size"), F.col("right_size")
    max_overlap = F.least(*sizes, (sizes[0] + sizes[1] - hamming_distance) / 2)
    return max_overlap >= _min_overlap(*sizes, similarity)


def _connected_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every linked text except the first in its class."""
    return connected_components(links).toDF("doc_id", "class_id")


def _merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes connected by new links and return the updated assignments."""
    for side in _PAIR_SIDES:
        links = _relabel(links, side, classes)
    merges = _connected_components(links)
    return materialize(_relabel(classes, "class_id", merges).union(merges), "classes")


def _relabel(df: DataFrame, column: str, classes: DataFrame) -> DataFrame:
    """Replace the ids in a possibly skewed column with their class ids."""
    joined = skew_join(df, classes.toDF(column, "merged_into"), [column])
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Set ``class_id`` by joining on ``doc_id``, which, unlike ``class_id``, is never skewed."""
    joined = df.drop("class_id").join(classes, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))
