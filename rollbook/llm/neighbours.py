"""Nearest neighbours by inner product, as a block matrix join of int8-quantised vectors.

In each tile, the product of the int8 codes estimates every score, and the quantisation error bounds
the estimate's error. A pair is pruned if its upper bound is below the query's k-th lower bound.
Only the remaining pairs are rescored from the original vectors, and a heap per query merges the
per-tile results. The bounds are guaranteed, so no true neighbour is pruned.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import quoted_col
from rollbook.llm.tiles import (
    TilingConfig,
    top_k_per_tile,
    is_finite,
    kth_largest,
    paired_dot_products,
)

# float32 can sum this many products of two int8 codes exactly, and has a fast matmul kernel.
_MAX_EXACT_DIMENSIONS = 1024
_ROWS_PER_BATCH = 10_000
_RESULT_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """For each row that satisfies ``is_query``, find the top ``k`` other rows by inner product.

    Returns only ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision. Ties go to the smaller id, and a query with fewer than
    ``k`` candidates returns them all.

    A row is excluded if its id or vector is null, if its vector is zero, or if a component is null
    or not finite. Duplicate rows count once. Different vectors with the same id are separate
    candidates, and as queries share one ranking. Shorter vectors are zero-padded. Empty input
    returns no rows.
    """
    is_valid = is_finite(quoted_col(vector)) & F.exists(
        quoted_col(vector), lambda x: x != 0
    )
    valid_vectors = vectors.filter(is_valid).select(
        quoted_col(key).cast("long").alias("id"),
        quoted_col(vector).alias("vector"),
        is_query.alias("is_query"),
    )
    return (
        top_k_per_tile(valid_vectors, partial(CodeBlock, k=k), k, "double", tiling)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_top_k, k=k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


class CodeBlock:
    """Vectors quantised to int8 with a per-vector scale. Call it with queries to search them."""

    def __init__(self, vectors: np.ndarray, k: int):
        self.k = k
        self.vectors = np.asfortranarray(vectors, float)
        self.steps = np.maximum(
            np.abs(self.vectors).max(axis=1) / 127, np.finfo(float).tiny
        )
        scaled = self.vectors / self.steps[:, None]
        self.codes = np.rint(scaled).astype(np.int8)
        self.lengths = np.linalg.norm(scaled, axis=1) * self.steps
        # The small extra term covers double-precision rounding error.
        quantisation_errors = np.linalg.norm(scaled - self.codes, axis=1) * self.steps
        self.errors = quantisation_errors + 1e-10 * self.lengths

    def bounds(self, queries: "CodeBlock") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query with each vector."""
        estimate = np.zeros((len(queries.codes), len(self.codes)))
        for start in range(0, self.codes.shape[1], _MAX_EXACT_DIMENSIONS):
            left, right = (
                block.codes[:, start : start + _MAX_EXACT_DIMENSIONS]
                for block in (queries, self)
            )
            estimate += left.astype(np.float32) @ right.astype(np.float32).T
        estimate *= np.outer(queries.steps, self.steps)
        # With Q and X for the quantised q and x: |q.x - Q.X| <= |q - Q| |x| + |Q| |x - X|.
        query_terms = np.column_stack(
            [queries.errors, queries.lengths + queries.errors]
        )
        error = query_terms @ np.stack([self.lengths, self.errors])
        return estimate - error, estimate + error

    def __call__(self, vectors: np.ndarray, allowed: np.ndarray):
        queries = CodeBlock(vectors, self.k)
        lower, upper = self.bounds(queries)
        lower[~allowed] = -np.inf
        rows, columns = np.nonzero(allowed & (upper >= kth_largest(lower, self.k)))
        return (
            rows,
            columns,
            paired_dot_products(queries.vectors, self.vectors, rows, columns),
        )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge top-k lists that are sorted by query, holding one heap of ``k`` pairs at a time."""

    def iter_ranked_rows() -> Iterator[tuple]:
        tile_results = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, query_results in groupby(tile_results, itemgetter(0)):
            heap = []
            for _, ids, scores in query_results:
                for pair in zip(scores, (-vec_id for vec_id in ids)):
                    if len(heap) < k:
                        heapq.heappush(heap, pair)
                    elif heapq.heappushpop(heap, pair) is pair:
                        break
            for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1):
                yield query_id, rank, -negated_id, score

    rows = iter_ranked_rows()
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _RESULT_TYPE))
