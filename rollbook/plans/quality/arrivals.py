"""Lateness metrics for out-of-order survey responses, used to decide when a week can be closed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.sequences import with_preceding_max
from rollbook.schemas import POSITION_COLUMN, SURVEY
from rollbook.sources.tables import read_table

LATENESS_SECONDS = {"over_an_hour": 3_600, "over_a_day": 86_400, "over_a_week": 604_800}


def measure_lateness(survey: DataFrame) -> DataFrame:
    """Summarise per week how far responses lag the maximum event time seen before they arrived."""
    event_time = F.col("response_timestamp")
    responses = survey.filter(event_time.isNotNull()).select(
        POSITION_COLUMN, "week", event_time
    )
    lag_seconds = (
        (F.col("newest_before") - event_time).cast("interval second").cast("bigint")
    )
    lateness = F.greatest(lag_seconds, F.lit(0))
    return (
        with_preceding_max(
            responses, POSITION_COLUMN, "response_timestamp", "newest_before"
        )
        .groupBy("week")
        .agg(
            F.count("*").alias("responses"),
            *(
                F.count_if(lateness > threshold).alias(name)
                for name, threshold in LATENESS_SECONDS.items()
            ),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def survey_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey responses that arrived more than an hour, a day and a week late."""
    return measure_lateness(read_table(spark, data_dir, SURVEY))
