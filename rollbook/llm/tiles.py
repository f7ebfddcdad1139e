"""Exhaustive vector search over size-bounded tiles.

Queries and candidates are each hash-partitioned into blocks, and a task processes one block of
each. Neither side is broadcast, since both grow with the table. Identical vectors are distributed
like any other rows, so they do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import padded, concat_ranges
from rollbook.llm.tasks import ship_library
from rollbook.workspace import stage

# Limits a task's in-memory matrices to this many queries by one block of candidates.
_QUERIES_PER_BATCH = 128

# Takes query vectors and a mask of allowed pairs. Returns the query indices, candidate indices and
# exact scores of a subset of pairs that includes each query's top matches.
SearchFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TilingConfig:
    """Average block sizes. These affect memory use and shuffle volume, but never the result."""

    queries: int = 16_384
    candidates: int = 8_192


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return a column of each row's ``k``-th largest value, or its minimum if it has fewer."""
    kth_idx = max(values.shape[1] - k, 0)
    return np.partition(values, kth_idx, axis=1)[:, [kth_idx]]


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products of the given pairs, summing in component order so equal vectors tie."""
    total = np.zeros(len(left_idx), left.dtype)
    for a, b in zip(left.T, right.T):
        total += a[left_idx] * b[right_idx]
    return total


def top_k_per_tile(
    vectors: DataFrame,
    build_index: Callable[[np.ndarray], SearchFn],
    k: int,
    score_type: str,
    tiling: TilingConfig,
) -> DataFrame:
    """Find each query's top ``k`` candidates per tile, ordered by descending score, then by id.

    ``vectors`` must have ``id``, ``vector`` and ``is_query`` columns. ``build_index`` creates the
    search function for a block of candidates. Returns ``query_id`` with the array columns ``ids``
    and ``scores``.
    """
    ship_library(vectors.sparkSession)
    vectors = stage(vectors.filter("id IS NOT NULL").distinct(), "vectors")
    n_candidates, n_queries = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks = {
        "query_block": max(1, math.ceil(n_queries / tiling.queries)),
        "candidate_block": max(1, math.ceil(n_candidates / tiling.candidates)),
    }

    def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "id",
            "vector",
            F.lit(hash_col == "query_block").alias("asks"),
            F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks[hash_col]))
            .cast("int")
            .alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replica_col] - 1))).alias(
                replica_col
            ),
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        ids = tile["id"].to_numpy()
        matrix = padded(tile["vector"])
        is_query = tile["asks"].to_numpy()
        if is_query.all() or not is_query.any():
            return
        candidate_ids = ids[~is_query]
        search = build_index(matrix[~is_query])
        query_idx = np.flatnonzero(is_query)
        for batch_idx in np.array_split(
            query_idx, math.ceil(len(query_idx) / _QUERIES_PER_BATCH)
        ):
            rows, columns, scores = search(
                matrix[batch_idx], ids[batch_idx, None] != candidate_ids
            )
            yield _build_top_k_batch(
                ids[batch_idx], rows, candidate_ids[columns], scores, k
            )

    return (
        assign_tiles(vectors.filter("is_query"), "query_block", "candidate_block")
        .unionByName(assign_tiles(vectors, "candidate_block", "query_block"))
        .groupBy(*n_blocks)
        .applyInArrow(
            search_tile, f"query_id long, ids array<long>, scores array<{score_type}>"
        )
    )


def _build_top_k_batch(
    query_ids: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    order = np.lexsort((ids, -scores, query_idx))
    match_counts = np.bincount(query_idx, minlength=len(query_ids))
    top_k_counts = np.minimum(match_counts, k)
    top_k_idx = order[
        concat_ranges(np.cumsum(match_counts) - match_counts, top_k_counts)
    ]
    offsets = pa.array([0, *np.cumsum(top_k_counts)], pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[top_k_idx]) for values in (ids, scores)
    ]
    return pa.record_batch(
        [pa.array(query_ids), *list_arrays], ["query_id", "ids", "scores"]
    )
