"""Per-centre scorecards combining all four sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre
from rollbook.functions.numbers import non_negative_or_null
from rollbook.functions.weeks import collect_week_mask
from rollbook.operators.dedup import drop_exact_duplicates
from rollbook.operators.joins import with_activity_summary
from rollbook.operators.records import (
    get_latest_submissions,
    deduplicate_roster,
    with_answered_weeks,
)
from rollbook.programme import CERTIFIED, COMPLETE, WEEKS
from rollbook.schemas import ENGAGEMENTS, ROSTER, SURVEY, WEEKLY_LOG
from rollbook.sources.tables import read_tables


def build_scorecards(
    fellows: DataFrame, log: DataFrame, survey: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Aggregate outcomes, response rate, sessions and referrals for each centre with fellows.

    Each source is aggregated to one row per centre before it is joined.
    """
    outcomes = (
        with_answered_weeks(fellows.filter(is_known_centre()), survey)
        .groupBy("alc_code")
        .agg(
            F.count("*").alias("enrolled"),
            F.count_if(F.col("completion_status") == COMPLETE).alias("completed"),
            F.count_if(F.col("certification_status") == CERTIFIED).alias("certified"),
            (F.sum(F.bit_count("weeks")) / (len(WEEKS) * F.count("*"))).alias(
                "response_rate"
            ),
        )
    )
    with_sessions = with_activity_summary(
        outcomes,
        get_latest_submissions(log, ["sessions_held"]),
        "alc_code",
        F.bit_count(collect_week_mask("week_number"))
        .cast("bigint")
        .alias("weeks_logged"),
        F.sum(non_negative_or_null("sessions_held")).alias("sessions"),
    )
    scorecards = with_activity_summary(
        with_sessions,
        drop_exact_duplicates(engagements.filter(is_known_centre())),
        "alc_code",
        F.count("*").alias("engagements"),
        F.sum(non_negative_or_null("fellows_referred")).alias("referrals"),
    )
    return scorecards.fillna(0).withColumn(
        "referrals_per_certified", F.try_divide("referrals", "certified")
    )


def centre_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scorecard for each centre."""
    roster, *activity_tables = read_tables(
        spark, data_dir, ROSTER, WEEKLY_LOG, SURVEY, ENGAGEMENTS
    )
    columns = ["alc_code", "completion_status", "certification_status"]
    return build_scorecards(deduplicate_roster(roster, columns), *activity_tables)
