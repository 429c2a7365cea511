"""Suggest working hostnames as corrections for likely typos."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.vocabulary import INPUT_ERROR
from certfleet.sources.workspace import materialize


def suggest_typo_corrections(graded_attempts: DataFrame) -> DataFrame:
    """Match hostnames with an input error and no successes to working ones at edit distance 1."""
    hostnames = materialize(
        graded_attempts.filter(F.col("hostname") != "")
        .groupBy(F.lower("hostname").alias("name"))
        .agg(
            F.bool_or("is_valid").alias("works"),
            F.bool_or(F.col("issue_category") == INPUT_ERROR).alias("had_input_error"),
        ),
        "hostnames",
    )
    likely_typos = hostnames.filter(~F.col("works") & F.col("had_input_error"))
    pairs = find_one_edit_pairs(
        likely_typos.select("name"), hostnames.filter("works").select("name")
    )
    # Matches per hostname are bounded by its length times the alphabet size, not by fleet size.
    suggestion_count = F.count("*").over(Window.partitionBy("hostname"))
    return pairs.toDF("hostname", "suggestion").withColumn(
        "suggestions", suggestion_count
    )


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all ``(left, right)`` pairs of ``name`` values at Levenshtein distance 1.

    The join keys are patterns: a name with a one-character wildcard, or a full name. Two names
    share a pattern only if they are at most one edit apart, so the join yields about as many rows
    as there are matches, however similar the names are. Only hashes are shuffled, and every match
    is verified. The right side emits a third as many patterns, so it should be the larger one.
    """
    # UTF-32 uses four bytes per character, so names can be sliced by offset without scanning.
    code_points = F.col("code_points")
    length = F.length("name")

    def get_prefix(position: Column) -> Column:
        return F.substring(code_points, 1, 4 * position)

    def get_suffix(position: Column) -> Column:
        return F.substr(code_points, 4 * position + 1)

    def map_positions(
        num_positions: Column, pattern_fn: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), num_positions - 1), pattern_fn)

    substitutions = map_positions(
        length, lambda i: F.xxhash64(i, get_prefix(i), get_suffix(i + 1))
    )
    insertions = map_positions(
        length + 1, lambda i: F.xxhash64(i, get_prefix(i), get_suffix(i))
    )
    deletions = map_positions(
        length, lambda i: F.xxhash64(F.concat(get_prefix(i), get_suffix(i + 1)))
    )
    full_name = F.array(F.xxhash64(code_points))

    left_patterns = _explode_patterns(
        left, right, "left_hash", substitutions, insertions, deletions
    )
    right_patterns = _explode_patterns(
        right, left, "right_hash", substitutions, full_name
    )
    # Force a sort-merge join: Spark underestimates the exploded patterns and might broadcast them.
    return (
        left_patterns.join(right_patterns.hint("merge"), "pattern")
        .join(left.toDF("left"), F.col("left_hash") == F.xxhash64("left"))
        .join(right.toDF("right"), F.col("right_hash") == F.xxhash64("right"))
        .filter(F.levenshtein("left", "right", 1) == 1)
        .select("left", "right")
        .distinct()
    )


def _explode_patterns(
    names: DataFrame, other_names: DataFrame, hash_column: str, *pattern_arrays: Column
) -> DataFrame:
    """Return one row per name hash and pattern."""
    pattern = F.explode(F.array_distinct(F.concat(*pattern_arrays)))
    return (
        _filter_similar_length(names, other_names)
        .withColumn("code_points", F.encode("name", "UTF-32"))
        .select(F.xxhash64("name").alias(hash_column), pattern.alias("pattern"))
    )


def _filter_similar_length(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Drop names whose length rules out a match; long malformed values are costly to explode."""
    length = F.length("name")
    # Safe to broadcast: n distinct lengths need n * n / 2 characters, so 1 TB has under two million.
    candidate_lengths = other_names.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    return names.join(
        F.broadcast(candidate_lengths.distinct()),
        length == F.col("length"),
        "left_semi",
    )
