"""Read-only data quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalise_label
from rollbook.plans.cleaning.audit import audit, get_rejected_sample
from rollbook.plans.cleaning.rules import CLEANERS
from rollbook.programme import UNKNOWN_CENTRE
from rollbook.schemas import (
    ENGAGEMENTS,
    POSITION_COLUMN,
    ROSTER,
    SOURCES,
    SURVEY,
    WEEKLY_LOG,
)
from rollbook.sources.tables import create_views, read_sources, read_table, union_all

# Sources with both a state and a centre code column.
_SOURCES_WITH_CENTRE = (ROSTER, WEEKLY_LOG, ENGAGEMENTS)


def source_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``raw_<source>`` views and return each one's row count and max ``ingest_seq``."""
    create_views(spark, data_dir, prefix="raw_")
    return union_all(
        spark.sql(
            "SELECT :name AS source_table, count(*) AS row_count, max(ingest_seq) AS last_seq "
            "FROM IDENTIFIER(:view)",
            {"name": name, "view": f"raw_{name}"},
        )
        for name in SOURCES
    )


def missing_centre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null centre codes and existing unknown-centre placeholders per source."""
    return union_all(
        table.select(
            F.lit(name).alias("source_table"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("alc_code")).alias("missing"),
            F.count_if(F.col("alc_code") == UNKNOWN_CENTRE).alias("tagged"),
        )
        for name, table in read_sources(spark, data_dir, _SOURCES_WITH_CENTRE).items()
    )


def state_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct states per source, before and after normalisation."""
    return union_all(
        table.select("state")
        .distinct()
        .select(
            F.lit(name).alias("source_table"),
            F.count("state").alias("states_before"),
            F.count_distinct(normalise_label("state")).alias("states_after"),
        )
        for name, table in read_sources(spark, data_dir, _SOURCES_WITH_CENTRE).items()
    )


def weekly_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and exact distinct ID count for each survey week."""
    survey = read_table(spark, data_dir, SURVEY)
    return survey.groupBy("week").agg(
        F.count("*").alias("responses"),
        F.count_distinct("fellow_id").alias("distinct_ids"),
    )


def first_bad_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five roster rows that would be quarantined, as examples for the sender."""
    rejected = get_rejected_sample(
        CLEANERS[ROSTER.name], read_table(spark, data_dir, ROSTER)
    )
    return rejected.select(POSITION_COLUMN, "fellow_id", "quarantine_reason")


def _dry_run(source_name: str, raw_df: DataFrame) -> DataFrame:
    audit_results = audit(
        CLEANERS[source_name], raw_df, CLEANERS[source_name].traced(raw_df)
    )
    return audit_results.withColumn("source_table", F.lit(source_name))


def log_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attendance log's out-of-range weeks, duplicates and missing centres in one row."""
    return _dry_run(WEEKLY_LOG.name, read_table(spark, data_dir, WEEKLY_LOG)).select(
        "rows_in",
        "week_out_of_range",
        "exact_duplicate_rows",
        "rows_out",
        "missing_alc_code",
    )


def cleaning_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each source's cleaning log: row counts and one row per issue, in step order.

    A source with no issues produces one row with a null step and issue.
    """
    summary_columns = ("source_table", "rows_in", "rows_out", "rows_dropped")
    audit_results = union_all(
        _dry_run(name, raw_df).select(*summary_columns, "issues_found")
        for name, raw_df in read_sources(spark, data_dir).items()
    )
    issues = audit_results.select(
        *summary_columns, F.posexplode_outer("issues_found").alias("step", "found")
    )
    return issues.select(*summary_columns, (F.col("step") + 1).alias("step"), "found.*")
