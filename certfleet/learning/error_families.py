"""Clustering of similar errors into families, as candidates for new classification rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.functions.failures import template_words
from certfleet.operators.graphs import resolve_roots
from certfleet.operators.skew import first_per_group, skew_join, top_n_per_group
from certfleet.sources.workspace import materialize

_NUM_KEYWORDS = 3
# Shorter words, such as "to" and "of", would link unrelated errors.
_MIN_WORD_LENGTH = 3


def cluster_error_templates(
    templates: DataFrame, min_similarity: float = 0.25
) -> DataFrame:
    """Cluster the templates from ``group_unknown_errors`` by word similarity.

    Uses mode seeking, so the number of clusters is inferred from the data. Each word is represented
    by the most frequent template containing it. Each template links to the representative of its
    words with the highest cosine similarity, if that is at least ``min_similarity``. Links lead to
    increasingly frequent templates, and the root template names the ``family``. Its ``keywords``
    are candidate terms for a classification rule.
    """
    words = F.filter(
        template_words(F.col("template")), lambda w: F.length(w) >= _MIN_WORD_LENGTH
    )
    # Templates can be very long, so key them by hash to avoid repeating the text for every word.
    tokenized = materialize(
        templates.withColumns({"node": F.sha2("template", 256), "words": words}),
        "templates",
    )
    members = materialize(
        tokenized.join(
            resolve_roots(_find_mode_shifts(tokenized, min_similarity)), "node", "left"
        ).withColumn("root", F.coalesce("root", "node")),
        "family-members",
    )
    families = (
        members.groupBy("root")
        .agg(
            F.max_by("template", F.col("node") == F.col("root")).alias("family"),
            F.count("*").alias("family_templates"),
            F.sum("attempts").alias("family_attempts"),
        )
        .join(_extract_keywords(members), "root", "left")
    )
    return skew_join(members, families, ["root"]).select(
        "family", "keywords", "family_templates", "family_attempts", *templates.columns
    )


def _find_mode_shifts(tokenized: DataFrame, min_similarity: float) -> DataFrame:
    """Find each template's link target, comparing one candidate per word instead of all pairs."""
    node_words = tokenized.select("node", "attempts", F.explode("words").alias("word"))
    representatives = node_words.groupBy("word").agg(
        F.max_by("node", F.struct("attempts", "node")).alias("target")
    )
    pairs = (
        skew_join(node_words, representatives, ["word"], "inner")
        .filter(F.col("node") != F.col("target"))
        .select("node", "target")
        .distinct()
    )
    word_sets = tokenized.select("node", "words")
    overlap = F.array_size(F.array_intersect("words", "target_words"))
    cosine = overlap / F.sqrt(
        F.array_size("words").cast("long") * F.array_size("target_words")
    )
    matches = (
        skew_join(
            materialize(pairs, "pairs"),
            word_sets.toDF("target", "target_words"),
            ["target"],
        )
        .join(word_sets, "node")
        .select("node", "target", cosine.alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )
    return first_per_group(matches, ["node"], [F.desc("similarity"), "target"]).drop(
        "similarity"
    )


def _extract_keywords(members: DataFrame) -> DataFrame:
    """Return each family's top keywords: words frequent in its attempts and rare in others."""
    family_counts = (
        members.withColumn("word", F.explode("words"))
        .groupBy("root", "word")
        .agg(F.sum("attempts").alias("inside"))
    )
    total_counts = family_counts.groupBy("word").agg(F.sum("inside").alias("overall"))
    score = F.col("inside") * (F.col("inside") / F.col("overall"))
    order = [score.desc(), F.length("word").desc(), "word"]
    ranked_words = F.array_sort(F.collect_list(F.struct("rank", "word")))["word"]
    return (
        top_n_per_group(
            skew_join(family_counts, total_counts, ["word"]),
            ["root"],
            order,
            _NUM_KEYWORDS,
            "rank",
        )
        .groupBy("root")
        .agg(F.array_join(ranked_words, " ").alias("keywords"))
    )
