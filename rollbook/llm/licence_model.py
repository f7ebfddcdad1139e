"""Training for the sparse logistic regression that predicts a paragraph's licence family.

The training set is generated from the templates: notices and excerpts, augmented with word dropout
and surrounding filler. It has ``examples_per_family`` examples per family, regardless of corpus.
"""

import random
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, product

import numpy as np

from rollbook.llm.arrays import sizes_to_offsets, owners
from rollbook.llm.learning import TEMPERATURES, minimise_with_adam
from rollbook.llm.licence_texts import (
    FAMILIES,
    NOTICE_TEMPLATES,
    OTHER_LICENCES,
    NON_LICENCE_TEXTS,
    LicenceFamily,
)

UNKNOWN = "unknown"

# Matches a token of digits and lowercase Latin letters. Valid as both a Python and a Java regex.
WORD = "[0-9a-zß-öø-ÿ]+"

# Stop words are removed before n-grams are built.
STOP_WORDS = tuple(
    "a an and are as at be by for in is it of on or the this to was with".split()
)

_REGULARISATION = 3e-5
_MIN_WEIGHT = 0.05


def extract_ngrams(text: str) -> list[str]:
    """Return the distinct unigrams and bigrams, after removing stop words."""
    words = [
        word
        for word in re.findall(WORD, normalise_spelling(text))
        if word not in STOP_WORDS
    ]
    return list(dict.fromkeys([*words, *map(" ".join, pairwise(words))]))


def normalise_spelling(text: str) -> str:
    """Lowercase the text and normalise "licence" to its US spelling."""
    return text.lower().replace("licenc", "licens")


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated licence family classifier, together with each family's templates.

    Logits are relative to the unknown class. ``weights`` contains only n-grams with a non-zero
    weight for at least one family.
    """

    families: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]

    @classmethod
    def train(
        cls,
        families: Mapping[str, LicenceFamily] = FAMILIES,
        examples_per_family: int = 250,
    ) -> "LicenceModel":
        """Fit with an L1 penalty, then calibrate on examples with a higher word dropout rate."""
        family_texts = [_get_family_texts(family) for family in families.values()]
        unknown_texts = [
            *_get_family_texts(LicenceFamily(OTHER_LICENCES)),
            *NON_LICENCE_TEXTS * 8,
        ]
        texts, labels = _generate_examples(
            [*family_texts, unknown_texts], examples_per_family, damage=0.03
        )
        vocabulary = sorted(
            {
                ngram
                for texts in family_texts
                for text in texts
                for ngram in extract_ngrams(text)
            }
        )
        weights, biases = _fit(
            _SparseNgramMatrix(texts, vocabulary), labels, len(families)
        )

        texts, labels = _generate_examples(
            [*family_texts, unknown_texts], examples_per_family // 2, damage=0.1
        )
        temperature, offset = _calibrate(
            _SparseNgramMatrix(texts, vocabulary).times(weights) + biases, labels
        )
        nonzero_weights = {
            ngram: row / temperature
            for ngram, row in zip(vocabulary, weights)
            if row.any()
        }
        return cls(
            list(families),
            ((biases - offset) / temperature).round(4).tolist(),
            {ngram: row.round(4).tolist() for ngram, row in nonzero_weights.items()},
            [
                [extract_ngrams(text) for text in dict.fromkeys(texts)]
                for texts in family_texts
            ],
        )


@cache
def standard_model() -> LicenceModel:
    """Return the model for the built-in families, trained on first use."""
    return LicenceModel.train()


def _get_family_texts(family: LicenceFamily) -> list[str]:
    """Return a family's notices and paragraphs, oversampling paragraphs to roughly balance them."""
    notices = [
        notice.format(name) for name, notice in product(family.names, NOTICE_TEMPLATES)
    ]
    return [
        *notices,
        *family.paragraphs * max(1, len(notices) // max(1, len(family.paragraphs))),
    ]


def _generate_examples(
    classes: list[list[str]], count: int, damage: float
) -> tuple[list[str], np.ndarray]:
    """Generate texts and labels with word dropout ``damage``, half in the last (unknown) class."""
    rng = random.Random(count)
    filler = " ".join(NON_LICENCE_TEXTS).split()
    labels = np.repeat(
        range(len(classes)), [count] * (len(classes) - 1) + [count * (len(classes) - 1)]
    )
    texts = []
    for label in labels:
        words = rng.choice(classes[label]).split()
        # Keep short notices intact, as every word matters. Paragraphs may be quoted in part.
        if len(words) > 12:
            bounds = rng.randrange(len(words) // 5), len(words) - rng.randrange(
                len(words) // 5
            )
            words = [word for word in words[slice(*bounds)] if rng.random() > damage]
        prefix, suffix = (
            rng.sample(filler, rng.choice([0, 0, 2, 8])) for _ in range(2)
        )
        texts.append(" ".join([*prefix, *words, *suffix]))
    return texts, labels


class _SparseNgramMatrix:
    """A sparse binary document-term matrix of n-grams."""

    def __init__(self, texts: list[str], vocabulary: list[str]):
        vocab_index = {ngram: idx for idx, ngram in enumerate(vocabulary)}
        columns_by_row = [
            [
                vocab_index[ngram]
                for ngram in extract_ngrams(text)
                if ngram in vocab_index
            ]
            for text in texts
        ]
        self.shape = len(texts), len(vocabulary)
        self._rows = owners(
            sizes_to_offsets([len(columns) for columns in columns_by_row])
        )
        self._columns = np.array(
            [column for columns in columns_by_row for column in columns]
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = (
            np.bincount(self._rows, vec[self._columns], self.shape[0])
            for vec in matrix.T
        )
        return np.array(list(sums)).T

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        sums = (
            np.bincount(self._columns, vec[self._rows], self.shape[1])
            for vec in matrix.T
        )
        return np.array(list(sums)).T


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax over the families and the unknown class, whose logit is fixed at 0."""
    logits = np.column_stack([logits, np.zeros(len(logits))])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    features: _SparseNgramMatrix, labels: np.ndarray, num_families: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit biases and non-negative weights, so other text in a paragraph cannot mask a notice."""
    weights = np.zeros((features.shape[1], num_families))
    biases = np.full(num_families, -8.0)
    targets = np.eye(num_families + 1)[labels]

    def compute_gradients() -> list[np.ndarray]:
        errors = (_softmax(features.times(weights) + biases) - targets)[:, :-1] / len(
            labels
        )
        return [features.transposed_times(errors) + _REGULARISATION, errors.sum(axis=0)]

    minimise_with_adam(
        [weights, biases],
        compute_gradients,
        200,
        0.3,
        lambda: weights.clip(0, out=weights),
    )
    return weights * (weights >= _MIN_WEIGHT), biases


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class logit offset that minimise log loss."""

    def loss(params: tuple[float, float]) -> float:
        temperature, offset = params
        probs = _softmax((logits - offset) / temperature)[
            np.arange(len(labels)), labels
        ]
        return -np.log(probs + 1e-12).sum()

    return min(product(TEMPERATURES[::3], np.linspace(-2, 2, 9)), key=loss)
