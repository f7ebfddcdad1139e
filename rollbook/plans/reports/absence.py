"""Absence reports. The programme defines absence as not responding to the weekly survey."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.filters import global_max
from rollbook.operators.joins import with_activity_summary
from rollbook.operators.records import deduplicate_roster
from rollbook.operators.sequences import with_following_gap
from rollbook.programme import FIRST_WEEK
from rollbook.schemas import ROSTER, SURVEY
from rollbook.sources.tables import read_tables

ABSENT_AFTER_WEEKS = 3


def find_absent(
    fellows: DataFrame, survey: DataFrame, min_weeks: int = ABSENT_AFTER_WEEKS
) -> DataFrame:
    """Return fellows who missed at least the last ``min_weeks`` survey weeks or never responded.

    Fellows whose responses all have a null week meet neither condition and are excluded.
    """
    last_week = F.max("week").alias("last_recorded_week")
    activity = with_activity_summary(
        fellows, survey, "fellow_id", last_week, F.lit(True).alias("seen")
    )
    last_seen = F.when(F.isnull("seen"), 0).otherwise(F.col("last_recorded_week"))
    return (
        activity.withColumn(
            "silence", global_max(survey, "week").cast("bigint") - last_seen
        )
        .filter(F.isnull("seen") | (F.col("silence") >= min_weeks))
        .withColumn("weeks_absent", F.col("silence").try_cast("int"))
        .select("fellow_id", "alc_code", "track", "last_recorded_week", "weeks_absent")
        .orderBy(F.desc("weeks_absent"), "fellow_id")
    )


def absent_fellows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fellows who have not responded for three weeks or more, longest absence first."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    return find_absent(
        deduplicate_roster(roster, ["alc_code", "track"], keep="earliest"), survey
    )


def find_absence_streaks(
    fellows: DataFrame, survey: DataFrame, min_weeks: int = ABSENT_AFTER_WEEKS
) -> DataFrame:
    """Return every streak of at least ``min_weeks`` missed weeks, up to the latest survey week."""
    responses = survey.filter(F.col("week") >= FIRST_WEEK).select("fellow_id", "week")
    # A week 0 sentinel row starts each fellow's series and distinguishes them from unenrolled ids.
    fellow_weeks = (
        fellows.select("fellow_id", F.lit(0).alias("week")).union(responses).distinct()
    )
    return (
        with_following_gap(
            fellow_weeks, "fellow_id", "week", last=global_max(responses, "week")
        )
        .filter("first_period = 0")
        .select(
            "fellow_id",
            F.col("gap_start").alias("gap_start_week"),
            F.col("gap_end").alias("gap_end_week"),
            (F.col("gap_end") - F.col("week")).alias("weeks_absent"),
        )
        .filter(F.col("weeks_absent") >= min_weeks)
    )


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all absences of three or more consecutive weeks, including those that have ended."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    return find_absence_streaks(deduplicate_roster(roster), survey)
