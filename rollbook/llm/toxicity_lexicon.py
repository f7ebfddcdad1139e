"""Learn an insult lexicon from labelled documents in any language.

A *term* is a word, or a stem such as ``idiot*`` that matches its inflected forms. Spark computes
each term's document frequency in toxic and clean examples. Rare words in a toxic text correlate
with the label as strongly as its insults do, so each toxic text then votes for only its strongest
terms, and the terms with enough votes are selected.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import owners
from rollbook.llm.tasks import ship_library, iter_slices
from rollbook.llm.toxicity_grammar import WORD_TO_SYMBOL, Symbol
from rollbook.llm.words import Words, split_words_and_punctuation

STEM_LENGTHS = range(4, 9)

# Number of most predictive terms considered for voting. Bounds the rows collected to the driver.
MAX_CANDIDATES = 20_000

_MIN_EVIDENCE = 5.0
_VOTES_PER_TEXT = 2
_MIN_VOTES = 2
# A text does not vote for a term if it contains another with over this many times the evidence.
_MAX_LEAD = 4
# Pseudocount: each built-in insult starts as if it had been seen in this many toxic texts.
_PRIOR_TEXTS = 2


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Lowercase texts, normalise apostrophes and split into the grammar's words and punctuation."""
    return split_words_and_punctuation(
        pc.utf8_lower(pc.replace_substring(texts, "’", "'"))
    )


def iter_terms(words: Words) -> Iterator[pa.Array]:
    """Yield the distinct words, then their stems of each length (null unless the word is longer).

    Built-in grammar words are not stemmed; otherwise "loser" would cause "loses" to be flagged.
    """
    yield (vocab := words.distinct.cast(pa.string()))
    lengths = pc.if_else(
        pc.is_in(vocab, pa.array(list(WORD_TO_SYMBOL))), 0, pc.utf8_length(vocab)
    )
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocab, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def find_max_weight_terms(words: Words, weights: Mapping[str, float]) -> np.ndarray:
    """Return the index in ``weights`` of each distinct word's highest-weighted term, or -1."""
    lexicon = pa.array(list(weights), pa.string())
    indices = np.array(
        [pc.index_in(terms, lexicon).fill_null(-1) for terms in iter_terms(words)], int
    )
    max_weight_rows = np.array([*weights.values(), -1])[indices].argmax(axis=0)
    return indices[max_weight_rows, np.arange(indices.shape[1])]


def learn_insult_weights(examples: DataFrame) -> dict[str, float]:
    """Learn insult terms and their weights (at most 1) from the ``text`` and ``label`` columns.

    Built-in insults are always included, and are down-weighted if they occur in clean examples.
    """
    ship_library(examples.sparkSession)
    lexicon = {
        word: 1.0 for word, symbol in WORD_TO_SYMBOL.items() if symbol == Symbol.INSULT
    }
    n_texts, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_toxic + 1) / (n_texts + 2)
    partial_counts_df = examples.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic = F.col("toxic")
    clean = F.col("clean")
    is_builtin = F.col("term").isin(*lexicon)
    toxic_rate = (toxic + 0.5 * base_rate) / (toxic + clean + 0.5)
    # Log-likelihood ratio of the counts under the term's own toxic rate versus the base rate.
    evidence = toxic * F.log(toxic_rate / base_rate) + clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_predictive = (toxic_rate > max(base_rate, 0.5)) & (evidence >= _MIN_EVIDENCE)
    candidates = (
        term_counts_df.filter(
            is_builtin | (is_predictive & ~F.col("term").isin(*WORD_TO_SYMBOL))
        )
        .withColumns({"share": toxic_rate, "evidence": evidence})
        .orderBy(is_builtin.desc(), F.desc("evidence"), "term")
        .limit(MAX_CANDIDATES)
        .collect()
    )
    selected_terms = _select_terms_by_vote(examples.filter("label = 1"), candidates)
    for row in candidates:
        if row.term in lexicon:
            lexicon[row.term] = (row.toxic + _PRIOR_TEXTS) / (
                row.toxic + row.clean + _PRIOR_TEXTS
            )
        elif row.term in selected_terms:
            lexicon[row.term] = row.share
    return lexicon


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = tokenize_lowercase(batch["text"][rows])
            labels = batch["label"][rows].to_numpy()
            word_codes, word_rows = _distinct_pairs(words.codes, owners(words.offsets))
            for terms in iter_terms(words):
                terms = terms.dictionary_encode(null_encoding="encode")
                term_codes, term_rows = _distinct_pairs(
                    terms.indices.to_numpy()[word_codes], word_rows
                )
                counts = np.bincount(
                    2 * term_codes + labels[term_rows],
                    minlength=2 * len(terms.dictionary),
                )
                columns = {
                    "term": terms.dictionary,
                    "toxic": counts[1::2],
                    "clean": counts[::2],
                }
                yield pa.record_batch(columns).drop_null()


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(a.astype(np.int64) << 32 | b)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _select_terms_by_vote(toxic_examples: DataFrame, candidates: list) -> set[str]:
    """Return the candidates that are among the top terms in several distinct toxic texts."""
    toxic_rates = {row.term: row.share for row in candidates}
    evidence = [row.evidence for row in candidates]

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = Counter()
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                words = tokenize_lowercase(batch["text"][rows])
                term_idx = find_max_weight_terms(words, toxic_rates)[words.codes]
                for start, end in pairwise(words.offsets):
                    matched_idx = np.setdiff1d(term_idx[start:end], [-1]).tolist()
                    top_idx = heapq.nlargest(
                        _VOTES_PER_TEXT, matched_idx, key=evidence.__getitem__
                    )
                    votes.update(
                        i
                        for i in top_idx
                        if _MAX_LEAD * evidence[i] >= evidence[top_idx[0]]
                    )
        columns = (
            pa.array(column, pa.int64()) for column in (votes.keys(), votes.values())
        )
        yield pa.record_batch(list(columns), ["place", "votes"])

    partial_votes_df = (
        toxic_examples.select("text")
        .distinct()
        .mapInArrow(count_votes, "place long, votes long")
    )
    votes_df = partial_votes_df.groupBy("place").agg(F.sum("votes").alias("votes"))
    return {
        candidates[row.place].term
        for row in votes_df.filter(F.col("votes") >= _MIN_VOTES).collect()
    }
