"""Exact top-k search using the no-random-access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). A block of
candidates is indexed as one list per component, sorted by descending magnitude so that the same
lists work for positive and negative weights. The lists are scanned in lockstep from the top. No
unread entry is larger in magnitude than the next one in its list, which gives lower and upper
bounds on every score. A query stops scanning once no candidate outside its top k has an upper bound
that reaches its k-th lower bound. Only then are exact scores computed.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import quoted_col
from rollbook.llm.tiles import (
    TilingConfig,
    top_k_per_tile,
    is_finite,
    kth_largest,
    paired_dot_products,
)


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    *,
    scale: float = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """For each row matching ``is_query``, return the ``k`` highest-scoring other rows.

    Each component ``x`` is quantised to ``floor(scale * x)``, and scores are integer dot products.
    Returns only ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by the
    smaller id, and a query with fewer than ``k`` candidates returns all of them.

    A row is dropped if its id or vector is null, if a component is null or non-finite, or if its
    scaled L2 norm exceeds three billion, beyond which scores overflow. Rows are deduplicated.
    Different vectors with the same id are separate candidates, but share one ranking as queries.
    Shorter vectors are zero-padded. Empty input gives empty output.
    """
    scaled = F.transform(quoted_col(vector), lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    quantised_df = vectors.filter(
        is_finite(quoted_col(vector)) & (squared_norm <= 9e18)
    ).select(
        quoted_col(key).cast("long").alias("id"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
        is_query.alias("is_query"),
    )
    tile_results_df = top_k_per_tile(
        quantised_df, partial(SortedListIndex, k=k), k, "long", tiling
    )
    matches_df = tile_results_df.select(
        "query_id", F.inline(F.arrays_zip("ids", "scores"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches_df.toDF("query_id", "vec_id", "score")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class SortedListIndex:
    """Per-component sorted lists for one candidate block. Call it to search a batch of queries."""

    def __init__(self, candidates: np.ndarray, k: int):
        self.k = k
        self.owners = np.argsort(-np.abs(candidates), axis=0, kind="stable")
        self.entries = np.take_along_axis(candidates, self.owners, axis=0)

    def __call__(self, queries: np.ndarray, allowed_mask: np.ndarray):
        rows, columns = np.nonzero(self.contenders(queries, allowed_mask)[0])
        candidate_idx, inverse = np.unique(columns, return_inverse=True)
        entries = self._read(0, len(self.entries), candidate_idx)[0]
        return rows, columns, paired_dot_products(queries, entries, rows, inverse)

    def contenders(
        self, queries: np.ndarray, allowed_mask: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return a mask of the top-k pairs, including ties, and the scan depth reached."""
        n_candidates, n_dims = self.entries.shape
        weights = queries.astype(float)
        # Bounds are doubles. The tolerance is 0 as long as they represent integers exactly.
        tolerance = np.floor(
            np.abs(weights) @ np.abs(self.entries[0]) * (n_dims + 64) * 2.0**-51
        )
        top_k_mask = np.zeros_like(allowed_mask)
        rows = np.arange(len(queries))
        columns = np.arange(n_candidates)
        partial_scores = np.where(allowed_mask, 0.0, -np.inf)
        unread_mask = np.ones((n_candidates, n_dims), bool)
        depth = 0
        while len(rows):
            end = (depth + n_candidates + 1) // 2
            entries, read_mask = self._read(depth, end, columns)
            partial_scores += weights[rows] @ entries.T.astype(float)
            unread_mask &= ~read_mask
            depth = end

            frontier = np.abs(self.entries[depth]) if depth < n_candidates else 0
            slack = np.abs(weights[rows]) @ (unread_mask * frontier).T.astype(float)
            slack += tolerance[rows, None]
            threshold = np.maximum(
                kth_largest(partial_scores - slack, self.k), np.finfo(float).min
            )
            qualifies = partial_scores + slack >= threshold

            is_done = (qualifies.sum(axis=1) <= self.k) | (depth == n_candidates)
            top_k_mask[np.ix_(rows[is_done], columns)] = qualifies[is_done]
            is_active = qualifies[~is_done].any(axis=0)
            rows = rows[~is_done]
            columns = columns[is_active]
            unread_mask = unread_mask[is_active]
            partial_scores = partial_scores[np.ix_(~is_done, is_active)]
        return top_k_mask, depth

    def _read(
        self, start: int, end: int, candidate_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan ``start:end`` of every list and return the candidates' entries and a read mask."""
        n_candidates, n_dims = self.entries.shape
        # Entries of all other candidates are written to an extra row, which is then discarded.
        output_rows = np.full(n_candidates, len(candidate_idx))
        output_rows[candidate_idx] = np.arange(len(candidate_idx))
        scatter_idx = output_rows[self.owners[start:end]], np.arange(n_dims)
        entries = np.zeros((len(candidate_idx) + 1, n_dims), self.entries.dtype)
        read_mask = np.zeros(entries.shape, bool)
        entries[scatter_idx], read_mask[scatter_idx] = self.entries[start:end], True
        return entries[:-1], read_mask[:-1]
