"""Metrics by centre, track, state and zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre, fill_missing_code
from rollbook.functions.numbers import ratio
from rollbook.operators.filters import exclude_out_of_range, filter_last_n_periods
from rollbook.operators.ranking import rank_by_percentage, rate_by_group
from rollbook.operators.records import filter_dated_submissions
from rollbook.plans.lookups.fellows import STATUS_COLUMNS, read_fellows
from rollbook.plans.reports.attendance import zone_totals
from rollbook.plans.reports.outcomes import (
    CERTIFICATION_COLUMNS,
    centre_zones,
    completion_rates,
)
from rollbook.programme import CERTIFIED, COMPLETE, INCOMPLETE, PLACEHOLDER_WEEK
from rollbook.schemas import POSITION_COLUMN, WEEKLY_LOG
from rollbook.sources.tables import read_table
from rollbook.workspace import stage

# Rates for smaller groups are too noisy to be meaningful.
MIN_GROUP_SIZE = 3


def centre_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fellows per centre code, including null and the unknown-centre placeholder."""
    fellows = read_fellows(spark, data_dir, "alc_code")
    return fellows.groupBy("alc_code").agg(F.count("*").alias("fellows"))


def reportable_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (centre, cohort) groups that meet the minimum size for reporting a rate."""
    fellows = read_fellows(spark, data_dir, "alc_code", "cohort_number").filter(
        is_known_centre()
    )
    counts = fellows.groupBy("alc_code", "cohort_number").agg(
        F.count("*").alias("fellows")
    )
    return counts.filter(F.col("fellows") >= MIN_GROUP_SIZE)


def state_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fellows per state, ignoring case and leading or trailing spaces."""
    fellows = read_fellows(spark, data_dir, "state")
    state = F.upper(F.trim("state")).alias("state")
    return fellows.groupBy(state).agg(F.count("*").alias("fellows"))


def cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, incomplete and certified fellows per cohort."""
    fellows = read_fellows(spark, data_dir, "cohort_number", *STATUS_COLUMNS)
    return fellows.groupBy("cohort_number").agg(
        F.count_if(F.col("completion_status") == COMPLETE).alias("complete"),
        F.count_if(F.col("completion_status") == INCOMPLETE).alias("incomplete"),
        F.count_if(F.col("certification_status") == CERTIFIED).alias("certified"),
    )


def track_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate per track for fellows assigned to a centre."""
    fellows = read_fellows(spark, data_dir, "alc_code", "track", "completion_status")
    return completion_rates(fellows, ["track"], min_size=1)


def centres_ranked_within_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank centres by completion rate within each track."""
    fellows = read_fellows(spark, data_dir, "alc_code", "track", "completion_status")
    rates = stage(
        completion_rates(fellows, ["track", "alc_code"], MIN_GROUP_SIZE), "rates"
    )
    return rank_by_percentage(
        rates, "completion_rate_pct", {"rank_in_track": ["track"]}
    )


def _certification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    fellows = read_fellows(spark, data_dir, "alc_code", "certification_status").filter(
        is_known_centre()
    )
    is_certified = F.col("certification_status") == CERTIFIED
    return rate_by_group(
        fellows, ["alc_code"], is_certified, CERTIFICATION_COLUMNS, MIN_GROUP_SIZE
    )


def centres_ranked_by_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank centres by certification rate across all cohorts."""
    rates = stage(_certification_rates(spark, data_dir), "rates")
    return rank_by_percentage(rates, "certification_rate_pct", {"overall_rank": []})


def lowest_certification_centres(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the bottom ``k`` centres by certification rate, breaking ties by ascending code."""
    rates = _certification_rates(spark, data_dir)
    return rates.orderBy("certification_rate_pct", "alc_code").limit(k)


def zones_of_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's reporting zone, taken from its submission for the earliest week."""
    return centre_zones(read_table(spark, data_dir, WEEKLY_LOG))


def zone_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count centres, fellows and completions per zone. Shows how to query DataFrames with SQL."""
    return spark.sql(
        """
        WITH centres AS (
            SELECT alc_code, count(*) AS fellows,
                   count_if(completion_status = :complete) AS completed
            FROM {fellows} GROUP BY alc_code
        ), placed AS (
            SELECT * FROM centres LEFT JOIN {zones} USING (alc_code)
        )
        SELECT geopolitical_zone, count(*) AS centres,
               sum(fellows) AS fellows, sum(completed) AS completed
        FROM placed GROUP BY geopolitical_zone
        """,
        args={"complete": COMPLETE},
        fellows=read_fellows(spark, data_dir, "alc_code", "completion_status").filter(
            is_known_centre()
        ),
        zones=zones_of_centres(spark, data_dir),
    )


def returns_with_stated_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance submissions whose week is neither null nor the placeholder."""
    weekly_log = read_table(spark, data_dir, WEEKLY_LOG)
    return exclude_out_of_range(weekly_log, "week_number", [PLACEHOLDER_WEEK])


def tagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submissions, with null centre codes flagged and filled with the placeholder."""
    column_exprs = {"alc_code": fill_missing_code(), "was_tagged": F.isnull("alc_code")}
    return read_table(spark, data_dir, WEEKLY_LOG).withColumns(column_exprs)


def recent_returns(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    """Return submissions from the last ``weeks`` weeks, as used by the attendance trend."""
    submissions = filter_dated_submissions(read_table(spark, data_dir, WEEKLY_LOG))
    return filter_last_n_periods(submissions, "week_number", weeks)


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's fellows per session to two decimals; null if it has no sessions."""
    return filter_dated_submissions(read_table(spark, data_dir, WEEKLY_LOG)).select(
        POSITION_COLUMN,
        "alc_code",
        "week_number",
        ratio("fellows_present", "sessions_held").alias("fellows_per_session"),
    )


def weekly_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, fellows present and submissions by zone for every reported week."""
    return zone_totals(
        filter_dated_submissions(read_table(spark, data_dir, WEEKLY_LOG))
    )


def returns_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions sorted by week descending, then by centre and ingestion order."""
    submissions = filter_dated_submissions(read_table(spark, data_dir, WEEKLY_LOG))
    return submissions.orderBy(F.desc("week_number"), "alc_code", POSITION_COLUMN)
