"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import crowds, minhash, queries, sql
from rollbook.llm.jaccard import JaccardJoin
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import documents, generate_prose


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_corpus() -> list[str | None]:
    """Build near-duplicate clusters, an edit chain, exact duplicates and short or empty texts."""
    rng = Random(2)
    texts = [
        None,
        "",
        " \n",
        "one two",
        "One  TWO",
        "two one",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    for size in (2, 3, 8, 70):
        original = generate_prose(rng, 150)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(size)
        ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    long_text = generate_prose(rng, 30_000)
    shared_prefix = generate_prose(rng, 60)
    texts += [long_text, apply_random_edits(rng, long_text, 100), *[texts[9]] * 40]
    return texts + [f"{shared_prefix} {generate_prose(rng, 25)}" for _ in range(30)]


def cluster_by_brute_force(texts: list[str | None], threshold: float) -> list[tuple]:
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized_texts
    ]
    class_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, degrees))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(block_texts=9, block_bytes=100_000)]
)
def test_clusters_and_degrees_are_independent_of_block_size(spark, join):
    assert_rows(
        join.classes(documents(spark, build_corpus())),
        cluster_by_brute_force(build_corpus(), 0.8),
    )


def build_overlapping_corpus() -> list[str]:
    """Build two overlapping near-duplicate groups of varying similarity, plus exact duplicates."""
    rng = Random(5)
    base_text = generate_prose(rng, 250)
    originals = [base_text] * 150 + [apply_random_edits(rng, base_text, 6)] * 60
    texts = [
        apply_random_edits(rng, text, rng.choice([1, 1, 1, 2, 2, 3, 5, 9]))
        for text in originals
    ]
    return texts + texts[:20]


def test_dense_cluster_optimization_preserves_degrees_and_representatives(spark):
    docs_df = documents(spark, build_overlapping_corpus())
    expected = cluster_by_brute_force(build_overlapping_corpus(), 0.8)
    join = JaccardJoin(block_texts=20)
    assert_rows(join.classes(docs_df), expected)
    assert_rows(
        join.representatives(docs_df).select("doc_id"),
        list({(row[1],) for row in expected}),
    )


@pytest.mark.parametrize("jurors", [1, 2, 5, crowds.REFERENCE_SAMPLE_SIZE])
def test_reference_sample_checks_have_no_false_positives(jurors):
    texts = build_overlapping_corpus()
    reference_indices = np.arange(jurors)
    shingles = minhash.ShingleSets(*minhash.hash_shingles(pa.array(texts), 5))
    similar = [
        texts[i]
        for i in np.flatnonzero(crowds.all_similar(shingles, reference_indices, 0.8))
    ]
    connected = [
        texts[i]
        for i in np.flatnonzero(crowds.all_connected(shingles, reference_indices, 0.8))
    ]
    assert all(
        degree == len(similar) - 1
        for _, _, degree in cluster_by_brute_force(similar, 0.8)
    )
    assert {class_id for _, class_id, _ in cluster_by_brute_force(connected, 0.8)} == {
        0
    }
    if jurors == crowds.REFERENCE_SAMPLE_SIZE:
        assert 90 < len(similar) < len(connected)


def test_isolated_clique_skips_pairwise_verification(spark, monkeypatch):
    base_text = generate_prose(Random(6), 200)
    original_verify = JaccardJoin._verify
    member_counts = []

    def verify_spy(self, members, candidates):
        member_counts.append(members.count())
        return original_verify(self, members, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    docs_df = documents(spark, [f"{base_text} page{doc_id}" for doc_id in range(3000)])
    assert_rows(
        JaccardJoin().classes(docs_df), [(doc_id, 0, 2999) for doc_id in range(3000)]
    )
    assert member_counts == [0]


def test_low_threshold_shortens_prefixes_to_preserve_recall(spark):
    assert minhash.collision_probability(0.5, minhash.DIGITS) < 0.25
    result_df = JaccardJoin(threshold=0.5).classes(documents(spark, build_corpus()))
    assert_rows(result_df, cluster_by_brute_force(build_corpus(), 0.5))


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.depth_for_recall(0.1, 0.9999)


def test_minhash_collision_rate_tracks_jaccard_similarity():
    rng = Random(3)
    originals = [generate_prose(rng, 200) for _ in range(200)]
    texts = pa.array(
        [*originals, *(apply_random_edits(rng, text, 5) for text in originals)]
    )
    shingles = minhash.hash_shingles(texts, 5)
    indices = np.arange(200)
    leaves = minhash.compute_leaves(*shingles)
    similarity = minhash.ShingleSets(*shingles).jaccard(indices, indices + 200)
    for depth in (1, 4, minhash.DIGITS):
        prefixes = leaves >> minhash.shift_for_depth(depth)
        assert np.mean(prefixes[indices] == prefixes[indices + 200]) == pytest.approx(
            np.mean(similarity**depth), abs=0.02
        )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_prose(Random(4), 100)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (3, f"{text} end"),
        (7, "other"),
        (None, "alone"),
    ]
    extra_columns = {name: F.lit(name) for name in ("digest", "row", "class_id")}
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        extra_columns
    )
    expected = [
        (7, 3, 3),
        (7, 3, 3),
        (None, 3, 3),
        (3, 3, 3),
        (7, 7, 0),
        (None, None, 0),
    ]
    assert_rows(JaccardJoin().classes(docs_df), expected)
    assert_rows(
        JaccardJoin().representatives(docs_df),
        [(*row, *extra_columns) for row in rows[3:]],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows(JaccardJoin().classes(documents(spark, [])), [])


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_CLASSES, sample_dir)
