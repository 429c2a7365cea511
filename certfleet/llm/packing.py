"""Best-fit vector bin packing of document pieces into training sequences.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its squared
piece lengths). Pieces are packed longest first. Among the sequences where a piece fits within all
three limits, it is assigned to the one with the smallest weighted norm of remaining capacity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from certfleet.llm.corpus import get_shuffle_partitions
from certfleet.sources.workspace import materialize_with_metrics


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. The defaults let any mix of pieces fill 2048 tokens.

    ``weights`` gives the weight of each limit's unused fraction in the best-fit norm.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_pool: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Pieces have a ``doc_id``, a ``piece`` number and a ``length``. Other columns pass through, but
    an existing ``sequence_id`` or ``offset`` is overwritten. Pieces are hash-partitioned into pools
    that are packed independently, at a cost of about one partially filled sequence per pool.
    Duplicate rows and rows with a null id are all packed. Raises ValueError if a piece does not fit
    in an empty sequence.

    Ties in length are broken by id, and empty input returns no rows.
    """
    materialized, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"), "pieces", longest=F.max("length")
    )
    max_length = metrics["longest"] or 0
    if (
        max_length > capacity.tokens
        or max_length**2 > capacity.attention
        or capacity.documents < 1
    ):
        raise ValueError(f"a piece of {max_length} tokens does not fit {capacity}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["row"]).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = best_fit(rows["length"].fill_null(0).to_numpy(), capacity)
        sequence_ids = (pool["pool"][0].as_py() << 32) + sequences
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    num_pools = max(math.ceil(metrics["rows"] / pieces_per_pool), 1)
    pool_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_pools)).cast(
        "int"
    )
    schema = (
        StructType(list(materialized.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        materialized.select(pool_id.alias("pool"), F.struct("*").alias("row"))
        .repartitionById(min(num_pools, get_shuffle_partitions(materialized)), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their zero-based sequence indices and offsets."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scales = np.array(capacity.weights) / limits**2
    available = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_open = 0
    for idx, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length], float)
        candidates = np.flatnonzero(available[0, :num_open] >= length)
        residual = available[:, candidates] - demand[:, None]
        fits = (residual >= 0).all(axis=0)
        if fits.any():
            selected = candidates[np.where(fits, scales @ residual**2, np.inf).argmin()]
        else:
            selected, num_open = num_open, num_open + 1
        sequences[idx], offsets[idx] = (
            selected,
            capacity.tokens - available[0, selected],
        )
        available[:, selected] -= demand
    return sequences, offsets
