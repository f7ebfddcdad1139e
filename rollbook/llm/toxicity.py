"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar defines how insults and threats combine with their target, negation and reported speech.
Labels are used to learn additional insult terms and to fit the model that converts the weights of
a text's matched clauses into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import row_sums
from rollbook.llm.labels import MAX_EXAMPLES, sample_training_examples
from rollbook.llm.learning import fit_logistic_regression, sigmoid
from rollbook.llm.tasks import map_text_batches
from rollbook.llm.toxicity_grammar import (
    CLAUSE_ENDS,
    WORD_TO_SYMBOL,
    MATCH_SYMBOLS,
    TRIGGERS,
    Symbol,
    arcs,
)
from rollbook.llm.toxicity_lexicon import (
    find_max_weight_terms,
    learn_insult_weights,
    tokenize_lowercase,
)
from rollbook.workspace import staged

MIN_SCORE = 0.5

# Prior coefficients: the intercept, followed by those of three log-scaled features (total weight of
# matched clauses, that weight per hundred words, and the weight of personal attacks).
PRIOR = {"constant": -4.5, "weight": 2.0, "density": 5.0, "attacks": 6.0}


class Clause(NamedTuple):
    """A matched clause: its word span in the batch, total weight, and weight due to attacks."""

    start: int
    end: int
    weight: float
    attacks: float


@dataclass(frozen=True)
class ToxicityScorer:
    """A toxicity model holding insult term weights and coefficients ordered as in ``PRIOR``."""

    insults: dict[str, float]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityScorer":
        """Train on up to ``max_examples`` documents labelled in ``labels.toxic``, with no holdout.

        Without labels, the scorer uses the built-in English lexicon and the prior coefficients.
        """
        with staged(
            sample_training_examples(docs, labels, "toxic", max_examples), "examples"
        ) as examples:
            insults = learn_insult_weights(examples)

            def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
                return dict(zip(PRIOR, _ParseResult(texts, insults).features().T))

            schema = ", ".join(f"{name} double" for name in PRIOR)
            features_df = map_text_batches(
                examples, "text", lambda: extract_features, schema
            )
            sample = features_df.drop("text").toArrow().sort_by("doc_id")
        features = np.column_stack([sample[name].to_numpy() for name in PRIOR])
        prior = np.array(list(PRIOR.values()))
        return cls(
            insults,
            fit_logistic_regression(features, sample["label"].to_numpy(), prior),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that each full text is toxic, and columns explaining it.

        ``matched_clauses`` counts the clauses matched by the grammar. ``worst_clause`` holds the
        words of the highest-weighted one, taking the first on ties. A text with no matches, such as
        a null or empty one, gets the baseline score and a null ``worst_clause``. Only the text is
        used, so duplicate rows get the same score. Existing columns with these names are replaced;
        all others are preserved. Empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
            parsed = _ParseResult(texts, self.insults)
            return {
                "score": sigmoid((parsed.features() * self.coefficients).sum(axis=1)),
                "matched_clauses": np.bincount(parsed.owners, minlength=len(texts)),
                "worst_clause": parsed.worst_clauses(),
            }

        schema = "score double, matched_clauses long, worst_clause string"
        return map_text_batches(docs, text, lambda: score_batch, schema)


class _ParseResult:
    """The grammar matches for a batch of texts."""

    def __init__(self, texts: pa.Array, insults: dict[str, float]):
        self._words = words = tokenize_lowercase(texts)
        weights = np.array([*insults.values(), 0])[
            find_max_weight_terms(words, insults)
        ]
        vocab_idx = pc.index_in(
            words.distinct.cast(pa.string()), pa.array(list(WORD_TO_SYMBOL))
        )
        symbols = np.array([*WORD_TO_SYMBOL.values(), Symbol.WORD], np.int8)[
            vocab_idx.fill_null(-1)
        ]
        symbols[(symbols == Symbol.WORD) & (weights > 0)] = Symbol.INSULT
        self._weights = np.where(symbols == Symbol.INSULT, weights, 1)
        self._symbols = symbols[words.codes]
        self.clauses = [
            clause for line in self._triggered_lines() for clause in self._match(*line)
        ]
        starts = [clause.start for clause in self.clauses]
        self.owners = np.searchsorted(words.offsets, starts, side="right") - 1

    def _triggered_lines(self) -> Iterator[tuple[int, int]]:
        line_starts = np.flatnonzero(self._symbols == Symbol.LINE_END) + 1
        boundaries = np.union1d(self._words.offsets, line_starts)
        trigger_positions = np.flatnonzero(np.isin(self._symbols, TRIGGERS))
        end_idx = np.unique(
            np.searchsorted(boundaries, trigger_positions, side="right")
        )
        return zip(boundaries[end_idx - 1].tolist(), boundaries[end_idx].tolist())

    def _match(self, start: int, end: int) -> Iterator[Clause]:
        """Yield the matched clauses in one line. Every line begins in the start state."""
        transitions = arcs()
        state = 0
        weight = 0.0
        attack_weight = 0.0
        for pos, symbol in enumerate(self._symbols[start:end].tolist(), start):
            state, output, arc_weight = transitions[state][symbol]
            if output in MATCH_SYMBOLS:
                match_weight = arc_weight * self._weights[self._words.codes[pos]]
                weight = weight + match_weight
                attack_weight = attack_weight + match_weight * (output == Symbol.ATTACK)
            if symbol in CLAUSE_ENDS or pos + 1 == end:
                if weight:
                    yield Clause(start, pos + 1, weight, attack_weight)
                start, weight, attack_weight = pos + 1, 0.0, 0.0

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per text and columns ordered as in ``PRIOR``."""
        word_counts = row_sums(self._symbols < Symbol.QUOTE, self._words.offsets)
        _, _, weights, attack_weights = np.array(self.clauses).reshape(-1, 4).T
        total_weight, total_attack_weight = (
            np.bincount(self.owners, values, len(word_counts))
            for values in (weights, attack_weights)
        )
        log_features = np.log1p(
            [
                total_weight,
                100 * total_weight / (word_counts + 100),
                total_attack_weight,
            ]
        )
        return np.column_stack([np.ones(len(word_counts)), *log_features])

    def worst_clauses(self) -> pa.Array:
        """Return the words of each text's highest-weighted clause, or null if none matched."""
        worst_by_text = {}
        for text_idx, clause in zip(self.owners.tolist(), self.clauses):
            if clause.weight > worst_by_text.setdefault(text_idx, clause).weight:
                worst_by_text[text_idx] = clause
        clause_texts = [None] * (len(self._words.offsets) - 1)
        for text_idx, clause in worst_by_text.items():
            words = self._words.distinct.take(
                self._words.codes[clause.start : clause.end]
            )
            clause_texts[text_idx] = b" ".join(words.to_pylist()).decode().rstrip()
        return pa.array(clause_texts, pa.string())
