"""Line deduplication: remove the lines that many different sites have in common.

A line's *site count* is the number of distinct sites on which it occurs. Menus, cookie notices and
footers have a high count, whereas a line that one site repeats a million times has a count of 1.

Each task builds one HyperLogLog sketch of sites per line, and the aggregation merges those, so even
the most frequent line costs a few kilobytes per task. Only lines whose estimate is too close to the
threshold to trust are counted exactly. These steps shuffle only hashes; texts are shuffled once, to
join them with the line numbers to remove. Everything is a native Spark expression.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import ROWS_PER_SALT_BUCKET, let, quoted_col
from rollbook.operators.joins import salted_join
from rollbook.workspace import StagingArea, stage

MIN_SITES = 5
SKETCH_BITS = 12

# An estimate is trusted if it lies this many standard errors from the threshold.
_STANDARD_ERRORS = 6
_WHITE_SPACE_CHARS = " \t\r "
_LINE_KEY = ["line_high", "line_low"]
_DOCUMENT_KEY = ["id", "text_hash"]


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove every line that occurs on ``min_sites`` or more sites from the texts.

    Returns every row of ``docs``, including duplicates and rows with a null id, with its cleaned
    text and a ``removed_lines`` count. An existing column of that name is replaced and others are
    kept. With ``keep_first``, the document with the lowest id keeps each such line, so that one
    copy of a widely duplicated article is retained.

    Texts are split on line feeds, and lines are trimmed for comparison. Blank lines are always
    kept. A null text stays null, and a text with all its lines removed becomes empty. A null site
    is excluded from site counts, but its documents are still cleaned.
    """
    doc_key_cols = [
        quoted_col(key).alias("id"),
        F.xxhash64(quoted_col(text)).alias("text_hash"),
    ]
    with StagingArea() as staging:
        lines = staging.stage(_hash_lines(docs, doc_key_cols, text, site), "lines")
        boilerplate = _find_boilerplate_lines(lines, min_sites, sketch_bits, staging)
        if keep_first:
            boilerplate = boilerplate.filter(~F.col("id").eqNullSafe(F.col("first_id")))
        removals = boilerplate.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set("number").alias("lost")
        )
        removals = stage(removals, "lost-lines")

    # Both sides are plain scans, so Spark's skew join handling can split heavily duplicated keys.
    keyed_docs = docs.select(
        F.struct(*doc_key_cols).alias("document"), F.struct("*").alias("row")
    )
    removals = removals.select(F.struct(*_DOCUMENT_KEY).alias("document"), "lost")
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns[text] = _remove_lines(columns[text], F.col("lost"))
    output_cols = [
        value.alias(name)
        for name, value in columns.items()
        if name.lower() != "removed_lines"
    ]
    removed_count = F.coalesce(F.array_size("lost"), F.lit(0)).alias("removed_lines")
    return keyed_docs.join(removals, "document", "left").select(
        *output_cols, removed_count
    )


def _hash_lines(
    docs: DataFrame, doc_key_cols: list[Column], text: str, site: str
) -> DataFrame:
    """Return one row per non-blank line: its document key, line number, site and 128-bit hash."""
    site_hash = F.when(quoted_col(site).isNotNull(), F.xxhash64(quoted_col(site)))
    rows = docs.select(
        *doc_key_cols,
        F.monotonically_increasing_id().alias("row"),
        site_hash.alias("site"),
        F.split(quoted_col(text), "\n").alias("lines"),
    )
    line = F.btrim("line", F.lit(_WHITE_SPACE_CHARS))
    return (
        rows.select(
            *_DOCUMENT_KEY, "row", "site", F.posexplode("lines").alias("number", "line")
        )
        .filter(line != "")
        .withColumns({name: F.xxhash64(F.lit(name), line) for name in _LINE_KEY})
        .drop("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, staging: StagingArea
) -> DataFrame:
    """Filter to lines that occur on at least ``min_sites`` sites, and add their ``first_id``."""
    margin = math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy(*_LINE_KEY).agg(
        estimate.alias("sites"), F.min("id").alias("first_id")
    )
    candidate_keys = staging.stage(
        estimates.filter(F.col("sites") >= min_sites - margin), "spreads"
    )
    salt_options = {
        "spread_by": ["row", "number"],
        "rows_per_slice": ROWS_PER_SALT_BUCKET,
    }
    candidates = staging.replace(
        lines, salted_join(lines, candidate_keys, _LINE_KEY, **salt_options), "suspects"
    )

    # A borderline line can still be a hot key despite its few sites, so its join is salted too.
    is_certain = F.col("sites") > min_sites + margin
    borderline = candidates.filter(~is_certain)
    exact_counts = borderline.groupBy(*_LINE_KEY).agg(
        F.count_distinct("site").alias("exact")
    )
    confirmed_keys = exact_counts.filter(F.col("exact") >= min_sites)
    confirmed = salted_join(
        borderline, confirmed_keys, _LINE_KEY, "left_semi", **salt_options
    )
    return candidates.filter(is_certain).unionByName(confirmed)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )
