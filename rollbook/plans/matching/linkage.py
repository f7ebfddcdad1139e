"""Probabilistic record linkage of fellow ids using names, locations and contacts.

A shared phone alone may indicate a household, and a shared name alone a coincidence, so a model
combines the evidence. It covers every pair of ids while materialising few of them. Ids that match
on an agreement pattern share a blocking key, and a block of n ids represents n(n-1)/2 pairs. The
model is fitted to those counts, then all ids in each block of an accepted pattern are linked. Only
ids that share a rare contact are compared pairwise, which shuffles each once instead of once per
pattern.

No contact is discarded. Contacts are tiered by how many ids use them, and the model learns the
match weight of each tier: high for a personal phone, close to zero for a help desk.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID, is_known_centre
from rollbook.functions.contacts import normalise_email, normalise_phone_or_null
from rollbook.functions.text import extract_letters, normalise_label, strip
from rollbook.operators.components import connected_components
from rollbook.operators.joins import salted_join, with_group_totals
from rollbook.plans.matching import match_model
from rollbook.schemas import POSITION_COLUMN, ROSTER, ROSTER_UPDATES, SURVEY
from rollbook.sources.tables import read_tables, union_all
from rollbook.workspace import StagingArea, run_concurrently, stage

MATCH_THRESHOLD = 0.9

# Number of tiers compared pairwise. Up to 100 ids per contact produce fewer than 50 pairs per id.
_PAIRED_TIERS = 2

# Roster rows predate the programme, survey responses date from during it, and updates follow it.
_BEFORE, _DURING, _AFTER = range(3)

_CONTACTS = ("phone_number", "email")
_DETAILS = ("first_name", "last_name", "state", "alc_code", *_CONTACTS)
_FIELDS = ("first", "last", "place")
_SEPARATOR = "\N{INFORMATION SEPARATOR ONE}"


def _key(*parts: Column | str) -> Column:
    """Concatenate the parts into a composite key, which is null if any part is null."""
    return F.concat(*(token for part in parts for token in (part, F.lit(_SEPARATOR))))


def _with_recency(df: DataFrame, phase: int, time: Column) -> DataFrame:
    """Filter to valid ids, adding the numeric id as ``node`` and a ``recency`` sort key."""
    recency = F.struct(
        F.lit(phase).alias("era"),
        time.cast("timestamp_ntz").alias("time"),
        POSITION_COLUMN,
    )
    valid = df.filter(FELLOW_ID.is_valid())
    return valid.withColumns({"node": FELLOW_ID.number(), "recency": recency})


def _union_roster_and_updates(roster: DataFrame, updates: DataFrame) -> DataFrame:
    return union_all(
        [
            _with_recency(roster, _BEFORE, F.lit(None)),
            _with_recency(updates, _AFTER, F.col("export_date")),
        ]
    )


def build_profiles(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest ``value`` of each attribute per id, with its ``recency``.

    ``first``, ``last`` and ``place`` hold the comparison value for each agreement level. Names
    partially agree if their Soundex codes match, and locations if they are in the same state.
    """
    cleaned_columns = {
        "first_name": strip("first_name"),
        "last_name": strip("last_name"),
        "state": normalise_label("state"),
        "alc_code": F.when(is_known_centre(), F.upper(strip("alc_code"))),
    }
    latest_values = (
        F.max(F.when(value != "", F.struct("recency", value.alias("value")))).alias(
            name
        )
        for name, value in zip(cleaned_columns, map(F.col, cleaned_columns))
    )
    first = extract_letters("first_name.value")
    last = extract_letters("last_name.value")
    empty = F.lit("")
    levels = {
        "first": F.array(empty, F.soundex(first), first),
        "last": F.array(empty, F.soundex(last), last),
        "place": F.array(empty, "state.value", _key("state.value", "alc_code.value")),
    }
    profiles = (
        _union_roster_and_updates(roster, updates)
        .withColumns(cleaned_columns)
        .groupBy("node")
        .agg(*latest_values)
    )
    return profiles.withColumns(levels)


def _build_contact_tiers(df: DataFrame, scratch: StagingArea) -> DataFrame:
    """Return each id's contacts with their ``kind``, latest ``recency`` and, if shared, ``tier``.

    Tier 0 contacts are shared by up to 10 ids, tier 1 by up to 100, and so on.
    """
    exploded_contacts = F.posexplode(
        F.array(normalise_phone_or_null(), normalise_email())
    ).alias("kind", "contact")
    occurrences = df.select("node", "recency", exploded_contacts).dropna(
        subset="contact"
    )
    latest_occurrences = occurrences.groupBy("node", "kind", "contact").agg(
        F.max("recency").alias("recency")
    )
    contacts = scratch.stage(latest_occurrences, "contacts")
    shared_counts = contacts.groupBy("contact").count().filter("count > 1")
    tiers = shared_counts.select(
        "contact", F.floor(F.log10(F.col("count") - 1)).alias("tier")
    )
    tiered_contacts = salted_join(
        contacts, tiers, ["contact"], "left", spread_by=["node"]
    )
    return scratch.replace(contacts, tiered_contacts, "contacts")


def _select_best_contacts(contacts: DataFrame) -> DataFrame:
    """Select each id's phone and email, preferring the rarest tier and then the most recent."""
    rarity = -F.coalesce("tier", F.lit(0))
    candidate = F.struct(
        rarity.alias("rarity"), "recency", F.col("contact").alias("value")
    )
    best_per_kind = (
        F.max(F.when(F.col("kind") == kind, candidate))
        for kind in range(len(_CONTACTS))
    )
    return contacts.groupBy("node").agg(*best_per_kind).toDF("node", *_CONTACTS)


def _keyed(
    profiles: DataFrame, patterns: Sequence[match_model.AgreementPattern]
) -> DataFrame:
    """Build each id's blocking ``key`` for each ``pattern``. The key also includes ``contact``."""
    pattern_codes = F.lit(["".join(map(str, pattern)) for pattern in patterns]).cast(
        "array<string>"
    )
    key_parts = (
        F.get(field, F.substring("pattern", position, 1).cast("int"))
        for position, field in enumerate(_FIELDS, 1)
    )
    return (
        profiles.withColumn("pattern", F.explode(pattern_codes))
        .select("node", "pattern", _key("contact", *key_parts).alias("key"))
        .dropna(subset="key")
    )


def count_pairs(
    profiles: DataFrame, patterns: Sequence[match_model.AgreementPattern]
) -> np.ndarray:
    """Count the pairs that meet or exceed each agreement pattern."""
    block_size = F.col("count").cast("double")
    blocks = _keyed(profiles, patterns).groupBy("pattern", "key").count()
    pair_counts = np.zeros(match_model.AGREEMENT_SHAPE)
    for code, count in (
        blocks.groupBy("pattern")
        .agg(F.sum(block_size * (block_size - 1) / 2))
        .collect()
    ):
        pair_counts[tuple(map(int, code))] = count
    return pair_counts


def _compare_candidate_pairs(sharers: DataFrame) -> DataFrame:
    """Return each pair of ids that share a contact, with the agreement level of each field."""

    def agreement_level(field: str) -> Column:
        left = F.col(f"a.{field}")
        right = F.col(f"b.{field}")
        return (
            F.when(left[2] == right[2], 2)
            .when(left[1] == right[1], 1)
            .otherwise(0)
            .alias(field)
        )

    pairs = (
        sharers.alias("a").join(sharers.alias("b"), "contact").filter("a.node < b.node")
    )
    node_columns = (F.col(f"{side}.node").alias(f"node_{side}") for side in "ab")
    return pairs.select("contact", *node_columns, *map(agreement_level, _FIELDS))


def count_compared(sharers: DataFrame) -> np.ndarray:
    """Compute :func:`count_pairs` for all patterns by pairwise comparison. Use for rare contacts."""
    pair_counts = np.zeros(match_model.AGREEMENT_SHAPE)
    for *levels, count in (
        _compare_candidate_pairs(sharers).groupBy(*_FIELDS).count().collect()
    ):
        pair_counts[tuple(slice(level + 1) for level in levels)] += count
    return pair_counts


def _link_by_agreement(
    sharers: DataFrame, patterns: Sequence[match_model.AgreementPattern]
) -> DataFrame:
    """For each contact and pattern, link each id to the lowest id with at least that agreement."""

    def min_matching_node(pattern: match_model.AgreementPattern) -> Column:
        meets_pattern = reduce(
            and_, (F.col(field) >= level for field, level in zip(_FIELDS, pattern))
        )
        return F.min(F.when(meets_pattern, F.col("node_a")))

    matched_nodes = F.array_distinct(
        F.array_compact(F.array(*map(min_matching_node, patterns)))
    )
    matches = (
        _compare_candidate_pairs(sharers)
        .groupBy("contact", "node_b")
        .agg(matched_nodes.alias("partners"))
    )
    return matches.select(F.explode("partners").alias("node_a"), "node_b")


def find_links(profiles: DataFrame, sharers: DataFrame, threshold: float) -> DataFrame:
    """Return edges connecting any two ids whose match probability is at least ``threshold``."""
    (max_tier,) = sharers.agg(F.max("tier")).first()
    tier_dfs = [
        sharers.filter(F.col("tier") == tier) for tier in range((max_tier or 0) + 1)
    ]
    population = profiles.withColumn("contact", F.lit(""))
    rare_tiers = tier_dfs[:_PAIRED_TIERS]
    common_tiers = tier_dfs[_PAIRED_TIERS:]
    count_jobs = [partial(count_compared, df) for df in rare_tiers]
    count_jobs += [
        partial(count_pairs, df, match_model.ALL_PATTERNS) for df in common_tiers
    ]
    count_jobs.append(partial(count_pairs, population, match_model.POPULATION_PATTERNS))
    *tier_counts, population_counts = run_concurrently(
        profiles.sparkSession, count_jobs
    )
    accepted_patterns = [
        match_model.minimal_accepted_patterns(match_probs, threshold)
        for match_probs in match_model.match_probabilities(
            population_counts, tier_counts
        )
    ]
    pairwise_links = [
        _link_by_agreement(df, patterns)
        for df, patterns in zip(rare_tiers, accepted_patterns)
        if patterns
    ]
    blocking_keys = union_all(
        map(_keyed, [*common_tiers, population], accepted_patterns[len(rare_tiers) :])
    )
    min_node = F.min("node").alias("node_a")
    block_links = with_group_totals(
        blocking_keys, ["pattern", "key"], min_node, spread_by=["node"]
    )
    return union_all(
        [*pairwise_links, block_links.select("node_a", F.col("node").alias("node_b"))]
    )


def link_fellows(
    roster: DataFrame,
    updates: DataFrame,
    survey: DataFrame,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Resolve every id to a person, with that person's lowest id, id count and merged record.

    Each merged field takes the latest usable value across all rows of the person's ids, except
    that a personal contact takes precedence over a widely shared one.
    """
    responses = _with_recency(survey, _DURING, F.col("response_timestamp"))
    with StagingArea() as scratch:
        contacts = _build_contact_tiers(
            union_all([_union_roster_and_updates(roster, updates), responses]), scratch
        )
        profiles = build_profiles(roster, updates).join(
            _select_best_contacts(contacts), "node", "left"
        )
        profiles = stage(profiles, "profiles")
        attributes = profiles.select("node", *_DETAILS)
        comparison_fields = profiles.select("node", *_FIELDS)
        shared_contacts = contacts.select("node", "contact", "tier").dropna()
        sharers = salted_join(
            shared_contacts, comparison_fields, ["node"], spread_by=["contact"]
        )
        sharers = scratch.stage(sharers, "sharers")
        components = connected_components(
            find_links(profiles, sharers, threshold), scratch=scratch
        )
        clustered = stage(attributes.join(components, "node"), "persons")
    linked = with_group_totals(
        clustered,
        ["component"],
        F.min("node").alias("person"),
        F.count("*").alias("person_ids"),
        F.struct(*(F.max(name).alias(name) for name in _DETAILS)).alias("merged"),
        spread_by=["node"],
    ).select("node", "person", "person_ids", "merged.*")
    return union_all([linked, attributes.join(clustered, "node", "left_anti")]).select(
        FELLOW_ID.from_number("node").alias("fellow_id"),
        FELLOW_ID.from_number(F.coalesce("person", "node")).alias("person_id"),
        F.coalesce("person_ids", F.lit(1)).alias("person_ids"),
        *(F.col(f"{name}.value").alias(name) for name in _DETAILS),
    )


def fellow_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fellow id, with the merged record of the person it resolves to."""
    return link_fellows(*read_tables(spark, data_dir, ROSTER, ROSTER_UPDATES, SURVEY))
