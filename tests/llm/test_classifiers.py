"""Tests for toxicity and quality scoring. All abusive and low-quality texts are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import quality, queries
from rollbook.llm.labels import is_held_out, sample_training_examples
from rollbook.llm.learning import Network, fit_temperature, sigmoid
from rollbook.llm.quality import QualityClassifier
from rollbook.llm.toxicity import ToxicityScorer
from rollbook.llm.words import split_words_and_punctuation
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, generate_prose

ABUSIVE_TEXTS = [
    "You are an idiot.",
    "You’re such a total loser!",
    "I will kill you.",
    "Go kill yourself",
    "I hope you die.",
    "It is not raining. You are a moron.",
    'They said "hello". You stupid clown.',
]
BENIGN_TEXTS = [
    "You are not an idiot.",
    "I don't think you are stupid.",
    "I will never hurt you.",
    'The note read "I will kill you".',
    "They said you are an idiot.",
    "Smoking can kill you.",
    "You should kill the process.",
    "Please take out the trash.",
]


def build_labelled_corpus() -> tuple[list[str], list[dict]]:
    """Build labelled texts: every seventh is all caps, every fifth has insults sharing a stem."""
    rng, texts, label_rows = Random(5), [], []
    for doc_id in range(400):
        words = generate_prose(rng, 60).split()
        if is_toxic := doc_id % 5 == 0:
            for _ in range(2):
                words.insert(
                    rng.randrange(60), "zorv" + rng.choice(["ak", "en", "ith", "um"])
                )
        is_high_quality = doc_id % 7 > 0
        texts.append(" ".join(words) if is_high_quality else "!! ".join(words).upper())
        label_rows.append(
            {"doc_id": doc_id, "quality": int(is_high_quality), "toxic": int(is_toxic)}
        )
    return texts, label_rows


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_tokenization_keeps_inner_apostrophes_and_splits_punctuation():
    words = split_words_and_punctuation(
        pa.array(["Isn't it 'naïve'?! 语😀\n", "", "a'", "b"])
    )
    tokens = words.distinct.take(words.codes).cast(pa.string()).to_pylist()
    assert tokens == [
        "Isn't",
        "it",
        "'",
        "naïve",
        "'",
        "?",
        "!",
        "语",
        "😀",
        "\n",
        "a",
        "'",
        "b",
    ]
    assert words.offsets.tolist() == [0, 10, 10, 12, 13]


def test_toxicity_depends_on_clause_context(spark):
    filler = generate_prose(Random(0), 297)
    docs_df = documents(
        spark,
        [f"{filler} {clause}\n{filler}" for clause in ABUSIVE_TEXTS + BENIGN_TEXTS],
    )
    scored_rows = (
        ToxicityScorer.fit(docs_df, labels(spark, []))
        .score(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == [True] * len(ABUSIVE_TEXTS) + [
        False
    ] * len(BENIGN_TEXTS)
    assert (scored_rows[5].matched_clauses, scored_rows[5].worst_clause) == (
        1,
        "you are a moron .",
    )


def test_learned_insults_generalize_to_unseen_variants(spark):
    texts, label_rows = build_labelled_corpus()
    texts = [
        text.replace("zorvum", "loser").replace("zorvak", "losers") for text in texts
    ]
    scorer = ToxicityScorer.fit(documents(spark, texts), labels(spark, label_rows))
    unseen_texts = [
        "the zorvish bado of zorvel",
        "the bado loses and loses",
        "you are not a zorvish",
    ]
    scored_df = scorer.score(documents(spark, unseen_texts)).select(
        "doc_id", F.col("score") >= 0.5
    )
    assert_rows(scored_df, [(0, True), (1, False), (2, False)])


@pytest.mark.parametrize(
    ("kind", "label"), [(ToxicityScorer, "toxic"), (QualityClassifier, "quality")]
)
def test_predicts_held_out_labels_without_leakage(spark, kind, label):
    texts, label_rows = build_labelled_corpus()
    flipped_rows = [
        {**row, label: row[label] ^ held_out(row["doc_id"])} for row in label_rows
    ]
    docs_df = documents(spark, texts)
    baseline_scores, flipped_scores = (
        collect_rows(
            kind.fit(df, labels(spark, input_labels))
            .score(df)
            .select("doc_id", "score")
        )
        for df, input_labels in (
            (docs_df, label_rows),
            (docs_df.repartition(2), flipped_rows),
        )
    )
    assert_rows(baseline_scores, flipped_scores)
    assert all(
        (score >= 0.5) == label_rows[doc_id][label]
        for doc_id, score in baseline_scores
        if held_out(doc_id)
    )


@pytest.mark.parametrize("kind", [ToxicityScorer, QualityClassifier])
@pytest.mark.parametrize("values", [[], [1], [0, 1, None, 7]])
def test_handles_edge_case_texts_duplicate_rows_and_sparse_labels(spark, kind, values):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(1), 500_000)]
    label_rows = [
        {"doc_id": doc_id, "quality": value, "toxic": value}
        for doc_id, value in zip([None, 0, 0, *range(len(texts))], values * 20)
    ]
    docs_df = documents(spark, [*texts, *[{"doc_id": None, "text": "same"}] * 2])
    model = kind.fit(docs_df, labels(spark, label_rows))
    scored_rows = (
        model.score(docs_df.withColumn("score", F.lit("old")))
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored_rows) == len(texts) + 2 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id is None}) == 1
    assert len({row.score for row in scored_rows if row.doc_id in (0, 1, 2)}) == 1


@pytest.mark.parametrize("kind", [ToxicityScorer, QualityClassifier])
def test_empty_input_returns_no_scores(spark, kind):
    docs_df = documents(spark, [])
    assert_rows(kind.fit(docs_df, labels(spark, [])).score(docs_df), [])


def test_training_examples_are_capped_and_deduplicated_by_id(spark):
    docs_df = documents(
        spark, [{"doc_id": i % 50, "text": f"text {i}"} for i in range(150)]
    )
    labels_df = labels(
        spark, [{"doc_id": i % 50, "toxic": i // 50} for i in range(100)]
    )
    examples = sample_training_examples(
        docs_df, labels_df, "toxic", max_examples=20
    ).collect()
    assert len(examples) == len({row.doc_id for row in examples}) == 20
    assert all(row.label == 1 and not held_out(row.doc_id) for row in examples)
    assert all(
        held_out(doc_id) == flag
        for doc_id, flag in docs_df.select("doc_id", is_held_out()).collect()
    )


def test_context_vectors_sum_adjacent_word_vectors_across_documents(spark):
    texts = [generate_prose(Random(seed), 20) for seed in range(9)] + ["", "alone"]
    expected, (indices, signs) = (
        np.zeros((quality.NUM_HASH_BUCKETS, quality.DIMENSIONS)),
        quality.generate_index_vectors(),
    )
    for text in texts:
        buckets = quality.hash_words_to_buckets(pa.array([text]))[0]
        for left, right in zip(buckets, buckets[1:]):
            np.add.at(expected[left], indices[0, :, right], signs[0, :, right])
            np.add.at(expected[right], indices[1, :, left], signs[1, :, left])
    assert (quality.compute_context_sums(documents(spark, texts)) == expected).all()


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    targets = (features.prod(axis=1) > 0).astype(int)
    probabilities = Network.fit(features[:1000], targets[:1000]).probabilities(
        features[1000:]
    )
    assert np.mean((probabilities > 0.5) == targets[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(
    ("query", "label", "rare", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.9),
        (queries.quality_scores, "quality", 0, 0.97),
    ],
)
def test_held_out_precision_and_recall_on_sample_data(
    spark, large_dir, query, label, rare, least_recall
):
    scored_df = query(spark, large_dir).join(
        queries.read(spark, large_dir, "labels"), "doc_id"
    )
    held_out_rows = collect_rows(
        scored_df.filter("held_out").select(label, "predicted")
    )
    y_true, y_pred = np.array(held_out_rows).T == rare
    assert y_true[y_pred].mean() >= 0.97 and y_pred[y_true].mean() >= least_recall
