"""Queries and metrics on weekly survey responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import exact_mean, finite_or_null
from rollbook.operators.dedup import drop_exact_duplicates
from rollbook.operators.filters import filter_last_n_periods, global_max
from rollbook.operators.joins import (
    with_activity_summary,
    with_activity_flag,
    salted_join,
    anti_join_activity,
)
from rollbook.operators.records import get_first_responses
from rollbook.plans.lookups.fellows import long_enrolled_fellows, read_fellows
from rollbook.plans.reports.absence import ABSENT_AFTER_WEEKS
from rollbook.schemas import POSITION_COLUMN, SURVEY
from rollbook.sources.tables import read_table

_SCORE_COLUMNS = (POSITION_COLUMN, "fellow_id", "week", "survey_score")


def distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the survey, adding each row's occurrence count as ``copies``."""
    return drop_exact_duplicates(read_table(spark, data_dir, SURVEY), count_as="copies")


def weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score from the earliest response for each ID and week."""
    return get_first_responses(read_table(spark, data_dir, SURVEY), ["survey_score"])


def mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean weekly score for each ID in the survey, rounded to two decimals."""
    mean_score = exact_mean(finite_or_null("survey_score")).alias("avg_survey_score")
    return weekly_scores(spark, data_dir).groupBy("fellow_id").agg(mean_score)


def survey_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey's latest week and response timestamp, or nulls if it is empty."""
    return read_table(spark, data_dir, SURVEY).agg(
        F.max("week").alias("latest_week"),
        F.max("response_timestamp").alias("latest_response"),
    )


def last_answered_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last response week for each ID in the survey."""
    survey = read_table(spark, data_dir, SURVEY)
    return survey.groupBy("fellow_id").agg(F.max("week").alias("last_week"))


def weeks_since_last_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of weeks between each ID's last response and the survey's latest week."""
    latest_week = global_max(read_table(spark, data_dir, SURVEY), "week")
    last_weeks = last_answered_weeks(spark, data_dir).withColumn(
        "latest_week", latest_week
    )
    weeks_inactive = F.col("latest_week").cast("bigint") - F.col("last_week")
    return last_weeks.withColumn("weeks_silent", weeks_inactive)


def recent_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs with a response in either of the survey's last two weeks."""
    recent_responses = filter_last_n_periods(
        read_table(spark, data_dir, SURVEY), "week", 2
    )
    return recent_responses.select("fellow_id").dropna().distinct()


def never_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fellows whose ID matches no survey response, with their centres."""
    fellows = read_fellows(spark, data_dir, "alc_code")
    return anti_join_activity(fellows, read_table(spark, data_dir, SURVEY), "fellow_id")


def response_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fellow has ever responded to the survey."""
    survey = read_table(spark, data_dir, SURVEY)
    return with_activity_flag(
        read_fellows(spark, data_dir), survey, "fellow_id", "has_responded"
    )


def reminder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fellows due a survey reminder, with the message: ``lapsed`` or ``never_answered``."""
    lapsed = (
        weeks_since_last_answer(spark, data_dir)
        .filter(F.col("weeks_silent") >= ABSENT_AFTER_WEEKS)
        .join(read_fellows(spark, data_dir), "fellow_id")
        .select("fellow_id", "last_week", F.lit("lapsed").alias("message"))
    )
    non_responders = never_responders(spark, data_dir).select(
        "fellow_id", F.lit("never_answered").alias("message")
    )
    return lapsed.unionByName(non_responders, allowMissingColumns=True)


def survey_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fellow's last survey week and mean score, or nulls if they never responded."""
    return with_activity_summary(
        read_fellows(spark, data_dir),
        weekly_scores(spark, data_dir),
        "fellow_id",
        F.max("week").alias("last_week"),
        exact_mean(finite_or_null("survey_score")).alias("avg_survey_score"),
    )


def fellows_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all fellows by ascending mean score, nulls first, to prioritise follow-up."""
    scores = survey_standings(spark, data_dir).select("fellow_id", "avg_survey_score")
    return scores.orderBy(F.asc_nulls_first("avg_survey_score"), "fellow_id")


def responses_with_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich responses with the fellow's centre and track, dropping unmatched responses."""
    responses = read_table(spark, data_dir, SURVEY).select(*_SCORE_COLUMNS)
    fellows = read_fellows(spark, data_dir, "alc_code", "track")
    return salted_join(responses, fellows, ["fellow_id"], spread_by=[POSITION_COLUMN])


def responses_of_long_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses from fellows enrolled for more than ten weeks at the programme's end."""
    responses = read_table(spark, data_dir, SURVEY).select(*_SCORE_COLUMNS)
    fellows = long_enrolled_fellows(spark, data_dir)
    return salted_join(
        responses, fellows, ["fellow_id"], "left_semi", spread_by=[POSITION_COLUMN]
    )
