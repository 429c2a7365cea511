"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(length)]


def text(*parts: Iterable[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
