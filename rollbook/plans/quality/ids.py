"""Data-quality checks on join keys: invalid, conflicting and orphaned ids and codes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID, IdFormat, is_known_centre
from rollbook.operators.dedup import drop_exact_duplicates, sorted_aggregate
from rollbook.operators.joins import salted_join, anti_join_activity
from rollbook.operators.records import filter_dated_submissions, roster_dedup_order
from rollbook.schemas import ENGAGEMENTS, POSITION_COLUMN, ROSTER, SURVEY, WEEKLY_LOG
from rollbook.sources.tables import read_sources, read_table, union_all, write_table
from rollbook.workspace import new_staging_path, run_concurrently

# Referential integrity checks, as (child table, parent table, join key).
ORPHAN_CHECKS = {
    "survey_fellow_not_on_roster": (SURVEY, ROSTER, "fellow_id"),
    "roster_centre_not_in_log": (ROSTER, WEEKLY_LOG, "alc_code"),
    "log_centre_not_on_roster": (WEEKLY_LOG, ROSTER, "alc_code"),
    "engagement_centre_not_on_roster": (ENGAGEMENTS, ROSTER, "alc_code"),
}


def split_by_id_validity(
    df: DataFrame, column: str = "fellow_id", id_format: IdFormat = FELLOW_ID
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by id. Invalid rows get ``reason`` and ``suggested_id``."""
    is_valid = id_format.is_valid(column).eqNullSafe(True)
    diagnostics = {
        "reason": id_format.fault(column),
        "suggested_id": id_format.repair(column),
    }
    return df.filter(is_valid), df.filter(~is_valid).withColumns(diagnostics)


def quarantine_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split roster and survey into ``accepted`` and ``quarantine`` tables; return invalid ids."""
    output_dir = output_dir or new_staging_path(spark, "id-check")
    write_jobs = {}
    for name, raw_df in read_sources(spark, data_dir, [ROSTER, SURVEY]).items():
        for target, df in zip(("accepted", "quarantine"), split_by_id_validity(raw_df)):
            write_jobs[target, name] = partial(
                write_table, df, f"{output_dir}/{target}", name
            )
    output_columns = (POSITION_COLUMN, "fellow_id", "reason", "suggested_id")
    return union_all(
        stored.select(F.lit(name).alias("source_table"), *output_columns)
        for (target, name), stored in zip(
            write_jobs, run_concurrently(spark, write_jobs.values())
        )
        if target == "quarantine"
    )


def find_conflicts(roster: DataFrame) -> DataFrame:
    """Find ids with conflicting rows, the columns that differ and the row each dedup rule keeps."""
    # Wrap each value in a struct so that min and max don't skip nulls.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in ROSTER.data_columns
        if name != "fellow_id"
    ]
    # Few ids are duplicated, so filter to those before comparing column by column.
    duplicate_ids = (
        roster.filter(FELLOW_ID.is_valid())
        .groupBy("fellow_id")
        .count()
        .filter("count > 1")
    )
    duplicate_rows = salted_join(
        roster, duplicate_ids, ["fellow_id"], "left_semi", spread_by=[POSITION_COLUMN]
    )
    id_summary = sorted_aggregate(
        drop_exact_duplicates(duplicate_rows, count_as="copies"),
        ["fellow_id"],
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
        F.min(POSITION_COLUMN).alias("first_seq"),
        F.min_by(POSITION_COLUMN, F.struct(*roster_dedup_order("earliest"))).alias(
            "earliest_seq"
        ),
    )
    rules_agree = F.col("first_seq") == F.col("earliest_seq")
    return id_summary.filter("versions > 1").withColumn("rules_agree", rules_agree)


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fellows with conflicting roster rows for manual review."""
    return find_conflicts(read_table(spark, data_dir, ROSTER))


def find_orphans(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each of :data:`ORPHAN_CHECKS`, find child table keys missing from the parent table."""
    orphans = []
    for check_name, (child, parent, key) in ORPHAN_CHECKS.items():
        child_keys = (
            sources[child.name]
            .filter(is_known_centre() if key == "alc_code" else F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.count("*").alias("row_count"),
                F.min(POSITION_COLUMN).alias("first_seq"),
            )
        )
        unmatched_keys = anti_join_activity(child_keys, sources[parent.name], key)
        orphans.append(
            unmatched_keys.select(
                F.lit(check_name).alias("check_name"),
                F.col(key).alias("orphan_key"),
                "row_count",
                "first_seq",
            )
        )
    return union_all(orphans)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned ids and centre codes, which reports would drop or leave without a zone."""
    return find_orphans(read_sources(spark, data_dir))


def check_centre_zones(weekly_log: DataFrame) -> DataFrame:
    """Compare the zone in each centre's earliest submission with its most frequent zone."""
    zone = F.col("geopolitical_zone")
    zone_counts = sorted_aggregate(
        filter_dated_submissions(weekly_log),
        ["alc_code", "geopolitical_zone"],
        F.count("*").alias("votes"),
        F.min(F.struct("week_number", POSITION_COLUMN)).alias("earliest"),
    )
    frequency_order = F.when(zone.isNotNull(), F.struct(-F.col("votes"), zone))
    return (
        zone_counts.groupBy("alc_code")
        .agg(
            F.min("earliest.week_number").alias("first_week"),
            F.min_by(zone, "earliest").alias("geopolitical_zone"),
            F.count(zone).alias("zones_seen"),
            F.min_by(zone, frequency_order).alias("majority_zone"),
        )
        .withColumn("disputed", ~zone.eqNullSafe(F.col("majority_zone")))
    )


def centre_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the centre-to-zone lookup, flagging centres whose most frequent zone differs from it."""
    return check_centre_zones(read_table(spark, data_dir, WEEKLY_LOG))
