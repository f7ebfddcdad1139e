"""Licence scanning: classify every paragraph, then confirm each prediction against the templates.

The trained model has a fixed size and is embedded in the query plan as a literal. The scan is a
single projection of native Spark expressions, with no shuffles, joins or Python UDFs.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import evaluate_once
from rollbook.llm.columns import let, sanitise_text, unique_column_name
from rollbook.llm.licence_model import (
    STOP_WORDS,
    UNKNOWN,
    WORD,
    LicenceModel,
    standard_model,
)

MIN_SIMILARITY = 0.6

# A newline ends a paragraph unless it is a mid-sentence line wrap (after a letter, digit or comma).
_PARAGRAPH_END = r"\n(?:(?<![\p{L}\p{N},]\r?\n)|(?=[ \t\r]*\n))"


def scan_licences(
    docs: DataFrame,
    model: LicenceModel | None = None,
    min_similarity: float = MIN_SIMILARITY,
    text_col: str = "text",
) -> DataFrame:
    """Scan each document's full text and add licence detection columns.

    - ``findings`` lists each paragraph where a family scores higher than the unknown class, with
      its zero-based ``paragraph`` index, ``family``, ``probability``, ``similarity``, ``confirmed``
      flag and text (``wording``). Similarity is the fraction of the n-grams in the family's closest
      template that occur in the paragraph. A finding is confirmed if it reaches ``min_similarity``.
    - ``licences`` lists the confirmed families in alphabetical order.
    - ``licence`` is the family of the most probable confirmed finding, with ties going to the
      earliest paragraph. It is ``unknown`` if there is none, as for null or empty text.

    Rows are scanned independently, so duplicates are preserved and empty input returns no rows.
    Existing columns with these three names are overwritten, and all others are kept.
    """
    model = model or standard_model()
    paragraphs = F.split(sanitise_text(text_col), _PARAGRAPH_END)
    findings = F.transform(
        paragraphs,
        lambda paragraph, index: _classify_paragraph(
            paragraph, index, model, min_similarity
        ),
    )
    findings_col = unique_column_name(docs, "found")
    confirmed = F.filter(findings_col, lambda finding: finding.confirmed)
    ranked = F.transform(
        confirmed,
        lambda x: F.struct(-x.probability, x.paragraph, x.family.alias("family")),
    )
    output_cols = {
        "licence": F.coalesce(F.array_min(ranked).family, F.lit(UNKNOWN)),
        "licences": F.array_sort(F.array_distinct(confirmed.family)),
        "findings": F.col(findings_col),
    }
    scanned = docs.withColumn(findings_col, evaluate_once(F.array_compact(findings)))
    return scanned.withColumns(output_cols).drop(findings_col)


def extract_words(text: Column) -> Column:
    """Normalise and tokenise text for the model's n-grams, removing stop words."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalised, F.lit(WORD), 0)
    return F.filter(words, lambda word: ~word.isin(*STOP_WORDS))


def words_to_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_union(
        words, F.zip_with(words, next_words, lambda a, b: F.concat_ws(" ", a, b))
    )


def _classify_paragraph(
    paragraph: Column, index: Column, model: LicenceModel, min_similarity: float
) -> Column:
    """Return the paragraph's finding, or null if the unknown class is the most probable."""

    def confirm_prediction(ngrams: Column, logits: Column) -> Column:
        max_logit = F.array_max(logits)
        family_idx = (F.array_position(logits, max_logit) - 1).cast("int")
        sum_exp = F.aggregate(
            logits, F.exp(-max_logit), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        templates = _large_literal(model.templates, "array<array<array<string>>>")[
            family_idx
        ]
        similarities = F.transform(
            templates,
            lambda template: F.size(F.array_intersect(ngrams, template))
            / F.size(template),
        )

        def build_finding(similarity: Column) -> Column:
            return F.struct(
                index.alias("paragraph"),
                F.lit(model.families)[family_idx].alias("family"),
                (1 / sum_exp).alias("probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
                paragraph.alias("wording"),
            )

        return F.when(max_logit > 0, let(F.array_max(similarities), build_finding))

    def classify_ngrams(ngrams: Column) -> Column:
        return let(
            _compute_logits(ngrams, model),
            lambda logits: confirm_prediction(ngrams, logits),
        )

    # Prefilter: if no word starts a weighted n-gram, the logits equal the biases, giving "unknown".
    leading_words = sorted({ngram.split()[0] for ngram in model.weights})

    def classify_words(words: Column) -> Column:
        has_leading_word = F.exists(words, lambda word: word.isin(leading_words))
        return F.when(has_leading_word, let(words_to_ngrams(words), classify_ngrams))

    return let(extract_words(paragraph), classify_words)


def _compute_logits(ngrams: Column, model: LicenceModel) -> Column:
    weights = _large_literal(model.weights, "map<string, array<double>>")
    return F.aggregate(
        F.filter(ngrams, lambda ngram: ngram.isin(*model.weights)),
        _large_literal(model.biases, "array<double>"),
        lambda logits, ngram: F.zip_with(logits, weights[ngram], lambda a, b: a + b),
    )


def _large_literal(value: object, data_type: str) -> Column:
    """Embed a large constant as a single plan node, which the optimiser evaluates once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
