"""Forecast attendance for each centre.

Log attendance is modelled as a per-centre level plus a weekly drift shared by all centres. The
drift is fitted within centres, so it isn't biased by which centres report. The level is a median,
because individual weeks often have data entry errors or disruptions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.records import compute_weekly_attendance
from rollbook.programme import LAST_WEEK
from rollbook.schemas import WEEKLY_LOG
from rollbook.sources.tables import read_table
from rollbook.workspace import stage


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    last = F.size(values) - 1
    return (
        F.get(ordered, F.shiftright(last, 1))
        + F.get(ordered, F.shiftright(last + 1, 1))
    ) / 2


def forecast_attendance(weekly_log: DataFrame, week: int = LAST_WEEK) -> DataFrame:
    """Return each centre's ``forecast`` for ``week`` from prior weeks, with ``actual`` if known."""
    week_number = F.col("week_number")
    present = F.col("present")
    past_week = F.when(week_number < week, week_number)
    level = F.log1p(present)
    past_obs = F.when(
        week_number < week,
        F.struct((week - week_number).alias("age"), level.alias("level")),
    )
    centres = stage(
        compute_weekly_attendance(weekly_log)
        .dropna(subset="present")
        .groupBy("alc_code")
        .agg(
            F.count(past_week).cast("int").alias("history_weeks"),
            F.max_by(present, past_week).alias("last_present"),
            F.max(F.when(week_number == week, present)).alias("actual"),
            F.collect_list(past_obs).alias("history"),
            F.regr_sxy(level, past_week).alias("covariation"),
            F.regr_sxx(level, past_week).alias("variation"),
        )
        .filter("history_weeks > 0"),
        "centres",
    )
    fitted_drift = centres.select(
        F.try_divide(F.sum("covariation"), F.sum("variation"))
    ).scalar()
    with_drift = centres.withColumn("drift", F.coalesce(fitted_drift, F.lit(0.0)))
    projected = F.transform(
        "history", lambda obs: obs["level"] + F.col("drift") * obs["age"]
    )
    forecast = F.greatest(F.expm1(_median(projected)), F.lit(0.0))
    return with_drift.select(
        "alc_code",
        "history_weeks",
        "last_present",
        "actual",
        forecast.alias("forecast"),
    )


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's forecast and actual attendance for the final week."""
    return forecast_attendance(read_table(spark, data_dir, WEEKLY_LOG))
