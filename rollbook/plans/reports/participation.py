"""Participation reports: survey activity per fellow, retention curves and the outcome funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import finite_or_null, sum_or_zero
from rollbook.functions.weeks import explode_weeks, has_week, weeks_before, weeks_from
from rollbook.operators.joins import with_activity_summary, with_activity_flag
from rollbook.operators.records import (
    get_first_responses,
    deduplicate_roster,
    with_answered_weeks,
)
from rollbook.programme import CERTIFIED, COMPLETE
from rollbook.schemas import ROSTER, SURVEY
from rollbook.sources.tables import read_tables, union_all

_GROUP_KEYS = ["cohort_number", "track"]

# Labels for the funnel's subtotal levels, indexed by Spark's grouping id for cohort and track.
_GROUPING_LEVELS = ["cohort_track", "cohort", "track", "all"]


def summarise_activity(fellows: DataFrame, survey: DataFrame) -> DataFrame:
    """Aggregate each fellow's submission count, weeks answered, mean score and score trend.

    Score metrics use only the first response for each week.
    """
    score = finite_or_null("survey_score")
    summary = with_activity_summary(
        fellows.select("fellow_id"),
        get_first_responses(survey, ["survey_score"], count_as="submissions"),
        "fellow_id",
        F.sum("submissions").alias("submissions"),
        F.lit(True).alias("has_responded"),
        F.count("week").alias("weeks_answered"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.avg(score).alias("avg_survey_score"),
        F.regr_slope(score, "week").alias("score_slope"),
    )
    return summary.fillna(
        {"submissions": 0, "has_responded": False, "weeks_answered": 0}
    )


def fellow_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one row of survey activity per fellow, including those with no responses."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    return summarise_activity(deduplicate_roster(roster), survey)


def measure_retention(fellows: DataFrame, survey: DataFrame) -> DataFrame:
    """Count responding, retained and reactivated fellows per cohort, track and week.

    A fellow is retained if they responded in that week or any later one, and reactivated
    (``came_back``) if they resumed responding in that week after a gap.
    """
    week, fellow_count = F.col("week"), F.col("count")
    has_answered = has_week("weeks", week)
    prior_weeks = weeks_before("weeks", week)
    is_reactivated = (
        has_answered & (prior_weeks > 0) & (weeks_from(prior_weeks, week - 1) == 0)
    )
    return (
        with_answered_weeks(fellows, survey)
        .groupBy(*_GROUP_KEYS, "weeks")
        .count()
        .withColumn("week", explode_weeks())
        .groupBy(*_GROUP_KEYS, "week")
        .agg(
            sum_or_zero(fellow_count).alias("enrolled"),
            sum_or_zero(F.when(has_answered, fellow_count)).alias("answered"),
            sum_or_zero(F.when(weeks_from("weeks", week) > 0, fellow_count)).alias(
                "retained"
            ),
            sum_or_zero(F.when(is_reactivated, fellow_count)).alias("came_back"),
        )
        .withColumn("retention_rate", F.col("retained") / F.col("enrolled"))
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the twelve-week retention curve for each cohort and track."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    return measure_retention(deduplicate_roster(roster, _GROUP_KEYS), survey)


def build_funnel(fellows: DataFrame, survey: DataFrame) -> DataFrame:
    """Count fellows who enrolled, responded, completed and were certified, with all subtotals.

    Each stage counts only fellows who passed the previous stage. ``certified_otherwise`` counts
    certified fellows who missed an earlier stage.
    """
    responded_and_completed = F.col("responded") & F.col(
        "completion_status"
    ).eqNullSafe(COMPLETE)
    is_certified = F.col("certification_status") == CERTIFIED
    stages = {
        "enrolled": F.lit(True),
        "responded": F.col("responded"),
        "completed": responded_and_completed,
        "certified": responded_and_completed & is_certified,
        "certified_otherwise": ~responded_and_completed & is_certified,
    }
    sum_exprs = [sum_or_zero(name).alias(name) for name in stages]
    grouping_level = F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int"))
    subtotals = (
        with_activity_flag(fellows, survey, "fellow_id", "responded")
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.count_if(condition).alias(name) for name, condition in stages.items()))
        .cube(*_GROUP_KEYS)
        .agg(grouping_level.alias("grouped_by"), *sum_exprs)
    )
    # The cube of an empty roster has no rows, so add a placeholder to always report a grand total.
    grand_total = fellows.sparkSession.range(1).select(F.lit("all").alias("grouped_by"))
    return (
        union_all([subtotals, grand_total])
        .groupBy("grouped_by", *_GROUP_KEYS)
        .agg(*sum_exprs)
    )


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off between enrolment and certification, by cohort and track."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    columns = [*_GROUP_KEYS, "completion_status", "certification_status"]
    return build_funnel(deduplicate_roster(roster, columns), survey)
