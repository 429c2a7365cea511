"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates and queries are partitioned into blocks of bounded size, and each pair of blocks is
processed by one task. A task sorts its candidates once per dimension and scans each sorted list
from its highest-contributing end, scoring every new row. The values at the current depth give an
upper bound on the score of all unseen rows, and a query terminates early once that bound cannot
beat its k-th result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.operators.skew import top_n_per_group

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_QUERY_BATCH_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain null or non-finite values are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    return embeddings.filter(F.forall(values, lambda x: F.abs(x) < math.inf)).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


def top_k_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_size: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; rows with a null in either are dropped.
    A query never matches its own id, and gets fewer rows if there are fewer candidates. Ties are
    broken by the smaller id, and duplicate rows count once. Shorter vectors are zero-padded.
    Scores are exact, except that values outside the int64 range are clipped to it.

    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_search_blocks(query_block, candidate_block, k)), _MATCH_SCHEMA
        )

    num_query_blocks = max(math.ceil(queries.count() / block_size), 1)
    num_candidate_blocks = max(math.ceil(candidates.count() / block_size), 1)
    matches = (
        _replicate_across_blocks(queries, num_query_blocks, num_candidate_blocks)
        .groupBy("own_block", "other_block")
        .cogroup(
            _replicate_across_blocks(
                candidates, num_candidate_blocks, num_query_blocks
            ).groupBy("other_block", "own_block")
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    top_matches = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Index of candidates ordered by id, with row indices sorted by value for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[list[dict], int]:
        """Return the top ``k`` matches per query and the number of candidates scored.

        All queries scan the lists together, so scoring is a single matrix product. Matches are
        ranked by the sort key ``score * count - row``, which breaks ties by the smaller id.
        """
        count = len(self._ids)
        top_keys = np.full((len(queries), k), -math.inf, queries.dtype)
        unseen = np.ones(count, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            next_depth = min(2 * depth + 1, count)
            high_rows = self._rows[
                count - next_depth : count - depth, (weights >= 0).any(axis=0)
            ]
            low_rows = self._rows[depth:next_depth, (weights < 0).any(axis=0)]
            new_rows = np.union1d(high_rows, low_rows)
            new_rows = new_rows[unseen[new_rows]]
            depth = next_depth
            unseen[new_rows] = False

            keys = (
                _clip_to_int64(weights @ self._vectors[new_rows].T) * count - new_rows
            )
            keys[ids[active, None] == self._ids[new_rows]] = -math.inf
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]

            frontier = np.where(
                weights >= 0, self._values[count - depth], self._values[depth - 1]
            )
            bound = _clip_to_int64((weights * frontier).sum(axis=1)) * count - int(
                unseen.argmax()
            )
            active = active[bound > top_keys[active].min(axis=1)]

        matches = []
        for query_idx, match_idx in zip(*np.nonzero(top_keys > -math.inf)):
            neg_score, row = divmod(-int(top_keys[query_idx, match_idx]), count)
            matches.append(
                {
                    "query_id": ids[query_idx],
                    "vec_id": self._ids[row],
                    "score": -neg_score,
                }
            )
        return matches, count - int(unseen.sum())


def _replicate_across_blocks(
    df: DataFrame, num_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash-partition rows into blocks by id, replicating them for each block of the other table."""
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias("own_block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            "other_block"
        ),
    )


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> Iterator[dict]:
    if not query_block.num_rows or not candidate_block.num_rows:
        return
    query_ids, queries = _deduplicate_vectors(query_block)
    candidate_ids, vectors = _deduplicate_vectors(candidate_block)
    num_dims = min(queries.shape[1], vectors.shape[1])
    queries = queries[:, :num_dims]
    vectors = vectors[:, :num_dims]

    # Doubles multiply fast and are exact up to 2**53. Fall back to Python integers beyond that.
    max_score = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(vectors.astype(float)).max()
    )
    dtype = float if (max_score + 1) * len(candidate_ids) < 2**52 else object
    index = SortedLists(candidate_ids, vectors.astype(dtype))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        yield from index.search(
            query_ids[batch_slice], queries[batch_slice].astype(dtype), k
        )[0]


def _deduplicate_vectors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and zero-padded vector matrix of the distinct rows, sorted by id."""
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    value_mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = vectors.flatten().to_numpy()
    unique_rows = np.unique(
        np.column_stack([block["vec_id"].to_numpy(), matrix]), axis=0
    )
    return unique_rows[:, 0], unique_rows[:, 1:]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
