"""A quality classifier built on word vectors learned from the corpus by random indexing.

Every word has a fixed sparse random index vector. Its context vector is the sum of the index
vectors of its neighbours in all documents (Kanerva, Kristoferson and Holst, 2000; Sahlgren, 2005),
so it is learned in one aggregation, without labels. A document's context vectors are pooled, and a
two-layer network turns the result into a probability, calibrated by temperature scaling.

Words are case-sensitive, and punctuation marks count as words. They are hashed into a fixed number
of buckets, which limits the collected and broadcast table to ``NUM_HASH_BUCKETS * DIMENSIONS``
values.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import matrix_to_list_array, owners, list_array_to_numpy
from rollbook.llm.columns import sanitise_text
from rollbook.llm.labels import MAX_EXAMPLES, sample_training_examples
from rollbook.llm.learning import Network
from rollbook.llm.tasks import ship_library, iter_slices, map_text_batches
from rollbook.llm.words import split_words_and_punctuation

NUM_HASH_BUCKETS = 1 << 15
DIMENSIONS = 48
MIN_SCORE = 0.3

# The number of +1 or -1 entries in an index vector, for each context side (left and right).
_NONZERO_ENTRIES = 2
_WORDS_PER_BATCH = 8192
_CONTEXT_DISTANCES = (1, 2)
# The mean context vector, the length, and the mean product of index vectors at each distance.
_NUM_FEATURES = DIMENSIONS + 1 + len(_CONTEXT_DISTANCES)


@dataclass(frozen=True)
class QualityClassifier:
    """A document quality model: word vectors and a network trained on their pooled features."""

    vectors: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityClassifier":
        """Learn word vectors from all texts of ``docs``, and the network from ``labels.quality``.

        The network is trained on at most ``max_examples`` labelled documents, excluding held-out
        ones. Without examples of both classes it gives all texts the same score, and without any
        examples it accepts them all.
        """
        vectors = compute_context_vectors(docs)
        vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)

        def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
            return {
                "features": matrix_to_list_array(pool_features(texts, vectors_bc.value))
            }

        examples = sample_training_examples(docs, labels, "quality", max_examples)
        with_features = map_text_batches(
            examples, "text", lambda: extract_features, "features array<double>"
        )
        sample = with_features.drop("text").toArrow().sort_by("doc_id")
        features = list_array_to_numpy(sample["features"])[0].reshape(-1, _NUM_FEATURES)
        return cls(vectors, Network.fit(features, sample["label"].to_numpy()))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``: the probability that each text, as a whole, is of good quality.

        A null, empty or blank text scores 0. Only the text is used, so duplicate rows get the same
        score. An existing ``score`` column is replaced and others are kept. Empty input returns
        no rows.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            features = pool_features(texts, model_bc.value.vectors)
            has_words = features[:, DIMENSIONS] > 0
            return {
                "score": model_bc.value.network.probabilities(features).round(9)
                * has_words
            }

        return map_text_batches(docs, text, lambda: score_batch, "score double")


def generate_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the nonzero entries, indexed by side, entry and bucket.

    The seed is fixed, so every task generates the same vectors.
    """
    rng = np.random.RandomState(0)
    shape = (2, _NONZERO_ENTRIES, NUM_HASH_BUCKETS)
    return rng.randint(DIMENSIONS, size=shape), 2 * rng.randint(2, size=shape) - 1


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash bucket and the index of its text."""
    words = split_words_and_punctuation(texts)
    return (words.hashes() % NUM_HASH_BUCKETS).astype(np.int64), owners(words.offsets)


def compute_context_sums(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each bucket, sum the index vectors of its words' neighbours across all texts."""
    ship_library(docs.sparkSession)
    dim_cols = [f"d{i}" for i in range(DIMENSIONS)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, (positions, signs) = (
            np.zeros(NUM_HASH_BUCKETS * DIMENSIONS, np.int64),
            generate_index_vectors(),
        )
        for batch in batches:
            for rows in iter_slices(batch[0]):
                buckets, text_ids = hash_words_to_buckets(batch[0][rows])
                pair_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
                pair = buckets[pair_starts], buckets[pair_starts + 1]
                for side, (word, neighbour) in enumerate((pair, pair[::-1])):
                    for position, sign in zip(positions[side], signs[side]):
                        np.add.at(
                            sums,
                            word * DIMENSIONS + position[neighbour],
                            sign[neighbour],
                        )
        sums = sums.reshape(NUM_HASH_BUCKETS, DIMENSIONS)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["slot", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["slot", *dim_cols])
    partial_sums = docs.select(sanitise_text(text)).mapInArrow(sum_partition, schema)
    totals = (
        partial_sums.groupBy("slot")
        .agg(F.array(*map(F.sum, dim_cols)).alias("sums"))
        .toArrow()
    )
    sums = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), np.int64)
    sums[totals["slot"].to_numpy()] = list_array_to_numpy(totals["sums"])[0].reshape(
        -1, DIMENSIONS
    )
    return sums


def compute_context_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Return each bucket's L2-normalised context vector, or a zero vector if it has no words."""
    sums = compute_context_sums(docs, text)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute a row of pooled features for each text.

    Mean pooling cannot detect word repetition, so the dot products of nearby words' index vectors
    are pooled too. Those vectors are nearly orthogonal: only identical words give 1.
    """
    buckets, text_ids = hash_words_to_buckets(texts)
    sums = np.zeros((len(texts), _NUM_FEATURES))
    for start in range(0, len(buckets), _WORDS_PER_BATCH):
        batch = slice(start, start + _WORDS_PER_BATCH)
        rows, text_starts = np.unique(text_ids[batch], return_index=True)
        sums[rows, :DIMENSIONS] += np.add.reduceat(
            vectors[buckets[batch]], text_starts, dtype=float
        )
    for column, distance in enumerate(_CONTEXT_DISTANCES, DIMENSIONS + 1):
        is_repeat = (buckets[distance:] == buckets[:-distance]) & (
            text_ids[distance:] == text_ids[:-distance]
        )
        sums[:, column] = np.bincount(
            text_ids[distance:][is_repeat], minlength=len(texts)
        )
    lengths = np.bincount(text_ids, minlength=len(texts))
    features = sums / np.maximum(lengths, 1)[:, None]
    features[:, DIMENSIONS] = np.log1p(lengths)
    return features
