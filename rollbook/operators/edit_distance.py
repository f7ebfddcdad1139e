"""Edit distance joins that find every match without a cross join.

An edit inserts, deletes or substitutes one code point. Texts within k edits share a variant formed
by deleting up to k characters from each (Bocek, Hunt and Stiller, "Fast Similarity Search in Large
Dictionaries", 2007), so candidates come from an equi-join on deletion variants. The number of
distinct texts that can share a variant depends on the alphabet, not on the size of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Deletions are applied per segment, so the rest of a long text is hashed only once per segment.
SEGMENT_LENGTH = 128

# Maximum text length for which all two-character deletions are enumerated.
SHORT_TEXT_LENGTH = 24

_NO_DELETION = 0


def _delete_char(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, F.lit(1))


def _split_into_segments(
    texts: DataFrame, blocking_keys: Sequence[str], missing: int
) -> DataFrame:
    """Split texts into segments aligned with those of a text ``missing`` characters longer."""
    length, start = F.length("text"), F.col("start")
    width = SEGMENT_LENGTH - missing
    starts = F.sequence(
        F.lit(1), F.greatest(length + missing, F.lit(1)), F.lit(SEGMENT_LENGTH)
    )
    prefix_and_suffix = (
        F.left("text", start - 1),
        F.substring("text", start + width, length),
    )
    return texts.withColumn("start", F.explode(starts)).select(
        "node",
        F.xxhash64(*blocking_keys, start, *prefix_and_suffix).alias("context"),
        F.substring("text", start, width).alias("stretch"),
    )


def find_one_edit_pairs(
    texts: DataFrame, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Find all pairs of texts with equal ``blocking_keys`` and an edit distance of exactly one.

    ``texts`` must have a unique bigint ``node``, a ``text`` that is distinct within its block, and
    the blocking key columns; it is read several times. The result has the blocking keys, ``node_a``
    and ``node_b`` (with ``node_a < node_b``), ``text_a`` and ``text_b``.
    """
    segment, position = F.col("stretch"), F.col("at")
    deletion_variants = (
        _split_into_segments(texts, blocking_keys, missing=0)
        .filter(segment != "")
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length(segment))))
        .select(
            F.xxhash64("context", _delete_char(segment, position)).alias("rest"),
            "at",
            "node",
        )
    )
    originals = _split_into_segments(texts, blocking_keys, missing=1).select(
        F.xxhash64("context", segment).alias("rest"),
        F.lit(_NO_DELETION).alias("at"),
        "node",
    )
    variants = deletion_variants.unionByName(originals)
    is_substitution = (F.col("a.at") == F.col("b.at")) & (
        F.col("a.node") < F.col("b.node")
    )
    is_insertion = (F.col("a.at") == _NO_DELETION) & (F.col("b.at") != _NO_DELETION)
    candidates = (
        variants.alias("a")
        .join(variants.alias("b").hint("merge"), "rest")
        .filter(is_substitution | is_insertion)
        .select(
            F.least("a.node", "b.node").alias("node_a"),
            F.greatest("a.node", "b.node").alias("node_b"),
        )
        .distinct()
    )
    # Candidates were matched on hashes only, so verify the texts to rule out collisions.
    for side in "ab":
        details = F.struct("text", F.struct(*blocking_keys).alias("scope")).alias(side)
        candidates = candidates.join(
            texts.select(F.col("node").alias(f"node_{side}"), details), f"node_{side}"
        )
    is_match = (F.col("a.scope") == F.col("b.scope")) & (
        F.levenshtein("a.text", "b.text", 1) == 1
    )
    return candidates.filter(is_match).select(
        "a.scope.*",
        "node_a",
        "node_b",
        *(F.col(f"{x}.text").alias(f"text_{x}") for x in "ab"),
    )


def _hash_deletion_variants(text: Column) -> Column:
    """Hash every variant of ``text`` with up to two characters deleted."""

    def delete_up_to_one_char(value: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(value) + 1)
        return F.transform(positions, lambda position: _delete_char(value, position))

    variants = F.flatten(
        F.transform(delete_up_to_one_char(text), delete_up_to_one_char)
    )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _hash_thirds(text: Column, slack: int) -> Column:
    """Hash each third of ``text`` for every length difference and shift of at most ``slack``."""
    deltas = F.sequence(F.lit(-slack), F.lit(slack))

    def hash_segments(length: Column, shift: Column) -> Column:
        width = (length / 3).cast("int")
        segments = [F.substring(text, width * i + shift + 1, width) for i in range(3)]
        return F.array(
            *(
                F.xxhash64(length, F.lit(n), segment)
                for n, segment in enumerate(segments)
            )
        )

    def hash_all_shifts(length_delta: Column) -> Column:
        return F.flatten(
            F.transform(
                deltas,
                lambda shift: hash_segments(F.length(text) + length_delta, shift),
            )
        )

    return F.flatten(F.transform(deltas, hash_all_shifts))


def join_within_two_edits(
    probes: DataFrame, probe_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Join rows where ``probe_col`` and ``target_col`` have an edit distance of at most two.

    The distance is returned as ``edits``. Pairs may be duplicated, so aggregate the result.

    Long targets have too many deletion variants to enumerate. They are matched on their thirds
    instead, since two edits always leave at least one third unchanged.
    """
    left, right = F.col(probe_col), F.col(target_col)
    empty_array = F.array().cast("array<bigint>")
    probe_keys = F.concat(
        F.when(
            F.length(left) <= SHORT_TEXT_LENGTH + 2, _hash_deletion_variants(left)
        ).otherwise(empty_array),
        F.when(
            F.length(left) > SHORT_TEXT_LENGTH - 2, _hash_thirds(left, slack=2)
        ).otherwise(empty_array),
    )
    target_keys = F.when(
        F.length(right) <= SHORT_TEXT_LENGTH, _hash_deletion_variants(right)
    ).otherwise(_hash_thirds(right, slack=0))
    keyed_probes = probes.withColumn("_rest", F.explode(F.array_distinct(probe_keys)))
    keyed_targets = targets.withColumn(
        "_rest", F.explode(F.array_distinct(target_keys))
    )
    return (
        keyed_probes.join(keyed_targets.hint("merge"), "_rest")
        .withColumn("edits", F.levenshtein(left, right, 2))
        .filter("edits >= 0")
        .drop("_rest")
    )
