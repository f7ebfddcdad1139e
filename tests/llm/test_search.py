"""Tests comparing both vector search implementations with a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries, sql
from rollbook.llm.neighbours import CodeBlock, nearest_neighbours
from rollbook.llm.tiles import TilingConfig
from rollbook.llm.top_k import SortedListIndex, exact_top_k
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import get_physical_plan

SEARCH_FUNCTIONS = [exact_top_k, nearest_neighbours]
SCHEMA = "vec_id long, embedding array<float>, score string, vector string"


def build_edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-40, 40, (150, 6)) / 64).tolist()
    # Make a third of the vectors identical to produce many tied scores.
    vectors[50:100] = [vectors[0]] * 50
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-2.0, 3.0],
        [2.0**21] * 6,
    ]
    for index, vector in enumerate(edge_cases * 2):
        vectors[100 + 5 * (index // 2) + index % 2] = vector
    return [*enumerate(vectors), (5, vectors[5]), (10, vectors[11]), (None, vectors[1])]


def search_by_brute_force(rows: list[tuple], search, k: int) -> list[tuple]:
    valid_rows = {
        (
            vec_id,
            tuple(math.floor(256 * x) if search is exact_top_k else x for x in vector),
        )
        for vec_id, vector in rows
        if vec_id is not None and vector is not None
        if all(x is not None and math.isfinite(x) for x in vector)
        if search is exact_top_k or any(vector)
    }
    zero = 0 if search is exact_top_k else 0.0
    matches = []
    for query_id in {vec_id for vec_id, _ in valid_rows if vec_id % 5 == 0}:
        scores = sorted(
            (-sum((a * b for a, b in zip(query_vector, vector)), zero), vec_id)
            for query_vector in (
                vector for vec_id, vector in valid_rows if vec_id == query_id
            )
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return matches


def run_search(spark, search, rows: list[tuple], k: int, **options):
    vectors_df = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return search(vectors_df, F.col("vec_id") % 5 == 0, k, **options)


@pytest.mark.parametrize("search", SEARCH_FUNCTIONS)
@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(queries=9, candidates=12)]
)
def test_handles_edge_cases_ties_and_duplicates_for_any_tiling(spark, search, tiling):
    result_df = run_search(spark, search, build_edge_case_vectors(), 7, tiling=tiling)
    assert_rows(result_df, search_by_brute_force(build_edge_case_vectors(), search, 7))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


@pytest.mark.parametrize("search", SEARCH_FUNCTIONS)
@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, search, size):
    rows = build_edge_case_vectors()[:size]
    assert_rows(
        run_search(spark, search, rows, 5), search_by_brute_force(rows, search, 5)
    )


def test_excludes_vectors_whose_scores_could_overflow(spark):
    rows = [(0, [1.0]), (1, [1e30]), (2, [2.0**23]), (5, [2.0**23])]
    expected = [(0, 1, 2, 2**39), (5, 1, 2, 2**62)]
    assert_rows(run_search(spark, exact_top_k, rows, 1), expected)


def test_index_scan_stops_early_once_top_match_is_determined():
    candidates = np.random.default_rng(0).integers(-9, 10, (1000, 8))
    candidates[77] = [200, -200] * 4
    candidate_mask, scan_depth = SortedListIndex(candidates, k=1).contenders(
        candidates[[77]], np.ones((1, 1000), bool)
    )
    assert np.flatnonzero(candidate_mask).tolist() == [77] and scan_depth == 500


@pytest.mark.parametrize("width", [1, 64, 2500])
def test_quantized_dot_product_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    left, right = rng.normal(size=(2, 60, width)) * 10.0 ** rng.integers(
        -30, 30, (2, 60, 1)
    )
    lower, upper = CodeBlock(right, 1).bounds(CodeBlock(left, 1))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    norm_products = np.outer(*np.linalg.norm([left, right], axis=2))
    assert (upper - lower < 0.06 * norm_products).all()


def test_search_queries_match_sql_on_sample_data(spark, large_dir):
    assert_matches_sql(
        queries.top_matches(spark, large_dir), sql.TOP_MATCHES, large_dir
    )
    result_df = queries.embedding_neighbours(spark, large_dir)
    assert_matches_sql(result_df, sql.EMBEDDING_NEIGHBOURS, large_dir)
