"""Fuzzy matching of misspelt states, similar fellow names and employer name variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID, is_known_centre
from rollbook.functions.text import (
    extract_letters,
    extract_alphanumeric,
    normalise_label,
)
from rollbook.operators.components import connected_components
from rollbook.operators.dedup import first_per_key
from rollbook.operators.edit_distance import find_one_edit_pairs, join_within_two_edits
from rollbook.operators.joins import salted_join, with_group_totals
from rollbook.operators.records import deduplicate_roster
from rollbook.schemas import ENGAGEMENTS, POSITION_COLUMN, ROSTER, WEEKLY_LOG
from rollbook.sources.tables import read_table, read_tables, union_all
from rollbook.workspace import StagingArea, stage, staged

# A suggested correction must be at least this many times as frequent as the typo.
TYPO_RATIO = 10

# In shorter employer names, a single edit is too often a real difference rather than a typo.
MIN_FUZZY_LENGTH = 8

# The join fans out to one pair per fellow with a matching name, so keep the salt buckets small.
_FELLOWS_PER_SLICE = 200


def suggest_states(df: DataFrame, min_ratio: int = TYPO_RATIO) -> DataFrame:
    """For each normalised ``state``, suggest the closest much more frequent one within two edits.

    The suggestion is null if no state qualifies.
    """
    state_counts = stage(
        df.groupBy("state")
        .count()
        .groupBy(normalise_label("state").alias("state"))
        .agg(F.sum("count").alias("row_count")),
        "states",
    ).filter(F.col("state") != "")
    frequent_states = state_counts.filter(F.col("row_count") >= min_ratio).toDF(
        "suggested_state", "suggested_rows"
    )
    candidates = join_within_two_edits(
        state_counts, "state", frequent_states, "suggested_state"
    ).filter(
        (F.col("edits") > 0)
        & (F.col("suggested_rows") >= min_ratio * F.col("row_count"))
    )
    order_by = ["edits", -F.col("suggested_rows"), "suggested_state"]
    best_matches = first_per_key(candidates, ["state"], order_by)
    return state_counts.join(
        best_matches.select("state", "suggested_state", "edits"), "state", "left"
    )


def state_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelt states in the roster, weekly log and engagements."""
    tables = read_tables(spark, data_dir, ROSTER, WEEKLY_LOG, ENGAGEMENTS)
    return suggest_states(union_all(table.select("state") for table in tables))


def find_similar_name_pairs(fellows: DataFrame) -> DataFrame:
    """Find all pairs of fellows at the same centre whose letters-only names are within one edit.

    Distinct names are matched first, then only the matched names are joined back to fellows.
    """
    full_name = F.concat(
        extract_letters("first_name"), F.lit(" "), extract_letters("last_name")
    )
    normalised = fellows.filter(is_known_centre()).select(
        "fellow_id", "alc_code", full_name.alias("text")
    )
    fellow_names = stage(normalised, "bearers").dropna()
    name_counts = fellow_names.groupBy("alc_code", "text").agg(
        F.min(FELLOW_ID.number()).alias("node"), F.count("*").alias("bearers")
    )
    salt_options = {"spread_by": ["fellow_id"], "rows_per_slice": _FELLOWS_PER_SLICE}
    with staged(name_counts, "names") as names:
        fuzzy_matches = find_one_edit_pairs(names, ["alc_code"]).select(
            "alc_code", F.col("text_a").alias("text"), "text_b", F.lit(1).alias("edits")
        )
        exact_matches = names.filter("bearers > 1").select(
            "alc_code", "text", F.col("text").alias("text_b"), F.lit(0).alias("edits")
        )
        left_fellows = salted_join(
            fellow_names,
            fuzzy_matches.unionByName(exact_matches),
            ["alc_code", "text"],
            **salt_options
        )
        left_fellows = stage(left_fellows, "halves")
    right_fellows = fellow_names.withColumnsRenamed(
        {"fellow_id": "partner", "text": "text_b"}
    )
    return (
        salted_join(left_fellows, right_fellows, ["alc_code", "text_b"], **salt_options)
        .filter("edits = 1 OR fellow_id < partner")
        .select(
            F.least("fellow_id", "partner").alias("fellow_id_a"),
            F.greatest("fellow_id", "partner").alias("fellow_id_b"),
            "alc_code",
            "edits",
        )
    )


def similar_fellow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who may have enrolled twice at the same centre under different ids."""
    roster = read_table(spark, data_dir, ROSTER)
    return find_similar_name_pairs(
        deduplicate_roster(roster, ["alc_code", "first_name", "last_name"])
    )


def group_employers(engagements: DataFrame) -> DataFrame:
    """Map each raw employer name to the most frequent name in its group.

    Names are linked if their alphanumeric forms are equal, or are long enough and one edit apart.
    Groups are the connected components of those links.
    """
    name_counts = (
        engagements.groupBy("employer_name")
        .agg(F.count("*").alias("name_rows"), F.min(POSITION_COLUMN).alias("node"))
        .withColumn("text", extract_alphanumeric("employer_name"))
    )
    with StagingArea() as scratch:
        names = scratch.stage(name_counts, "names").dropna()
        keys = scratch.stage(
            names.groupBy("text").agg(F.min("node").alias("node")), "keys"
        )
        pairs = find_one_edit_pairs(keys.filter(F.length("text") >= MIN_FUZZY_LENGTH))
        groups = keys.join(
            connected_components(pairs, scratch=scratch), "node", "left"
        ).select("text", F.coalesce("component", "node").alias("group"))
        grouped = salted_join(names, groups, ["text"], spread_by=["employer_name"])
        members = stage(grouped.select("employer_name", "name_rows", "group"), "groups")
    most_frequent_name = F.min_by(
        "employer_name", F.struct(-F.col("name_rows"), "employer_name")
    )
    return with_group_totals(
        members,
        ["group"],
        most_frequent_name.alias("canonical_name"),
        F.count("*").alias("group_names"),
        F.sum("name_rows").alias("group_rows"),
        spread_by=["employer_name"],
    ).drop("group")


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name for every employer name variant."""
    return group_employers(read_table(spark, data_dir, ENGAGEMENTS))
