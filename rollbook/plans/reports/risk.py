"""Reports on at-risk fellows: incomplete, enrolled over ten weeks, inactive for the last two."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID
from rollbook.functions.contacts import normalise_phone_or_null
from rollbook.functions.dates import iso_date
from rollbook.functions.numbers import exact_mean, finite_or_null, sum_or_zero
from rollbook.functions.weeks import explode_weeks, has_week
from rollbook.operators.filters import filter_older_than, global_max
from rollbook.operators.joins import with_activity_summary
from rollbook.operators.ranking import with_row_number
from rollbook.operators.records import (
    get_first_responses,
    deduplicate_roster,
    with_answered_weeks,
)
from rollbook.programme import (
    COMPLETE,
    FIRST_DAY,
    FIRST_WEEK,
    INCOMPLETE,
    LAST_DAY,
    LAST_WEEK,
)
from rollbook.schemas import POSITION_COLUMN, ROSTER, SURVEY
from rollbook.sources.tables import read_tables, union_all
from rollbook.workspace import stage

ENROLLED_DAYS = 70
FIRST_RECENT_WEEK = LAST_WEEK - 1

_REPORT_COLUMNS = ["alc_code", "state", "track", "cohort_number", "enrollment_date"]


def _filter_long_enrolled_incomplete(
    fellows: DataFrame, as_of: date | Column, days: int
) -> DataFrame:
    incomplete = fellows.filter(F.col("completion_status") == INCOMPLETE)
    parsed = incomplete.withColumn("enrollment_date", iso_date("enrollment_date"))
    return filter_older_than(parsed, "enrollment_date", as_of, days)


def _is_inactive_since(week: int | Column) -> Column:
    return F.isnull("last_survey_week") | (F.col("last_survey_week") < week)


def _latest_response_day(survey: DataFrame) -> Column:
    return global_max(survey, "response_timestamp").cast("date")


def _week_before_latest(survey: DataFrame) -> Column:
    return global_max(survey, "week").cast("bigint") - 1


def find_at_risk(
    fellows: DataFrame,
    responses: DataFrame,
    recent_from: int | None = FIRST_RECENT_WEEK,
    as_of: date | None = LAST_DAY,
    days: int = ENROLLED_DAYS,
) -> DataFrame:
    """Return incomplete, inactive fellows who enrolled more than ``days`` days before ``as_of``.

    Inactive means no response in week ``recent_from`` or later. ``responses`` must have one row
    per id and week, and is used to derive any cut-off passed as ``None``. Results are sorted by
    mean score ascending, nulls first.
    """
    recent_from = _week_before_latest(responses) if recent_from is None else recent_from
    as_of = _latest_response_day(responses) if as_of is None else as_of
    activity = with_activity_summary(
        _filter_long_enrolled_incomplete(fellows, as_of, days),
        responses,
        "fellow_id",
        F.max("week").alias("last_survey_week"),
        exact_mean(finite_or_null("survey_score")).alias("avg_survey_score"),
    )
    return (
        activity.filter(_is_inactive_since(recent_from))
        .select("fellow_id", *_REPORT_COLUMNS, "last_survey_week", "avg_survey_score")
        .withColumn("risk_flag", F.lit("AT-RISK"))
        .orderBy(F.asc_nulls_first("avg_survey_score"), "fellow_id")
    )


def at_risk_fellows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fellows who are at risk as of the programme's last day."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    fellows = deduplicate_roster(
        roster, [*_REPORT_COLUMNS, "completion_status"], keep="earliest"
    )
    # Deduplicating responses requires a sort, so filter the survey to at-risk fellows first.
    last_week = F.max("week").alias("last_survey_week")
    candidates = _filter_long_enrolled_incomplete(fellows, LAST_DAY, ENROLLED_DAYS)
    activity = with_activity_summary(candidates, survey, "fellow_id", last_week)
    inactive = stage(
        activity.filter(_is_inactive_since(FIRST_RECENT_WEEK)).drop("last_survey_week"),
        "silent",
    )
    responses = survey.join(inactive.select("fellow_id"), "fellow_id", "left_semi")
    return find_at_risk(inactive, get_first_responses(responses, ["survey_score"]))


def build_call_list(
    fellows: DataFrame, survey: DataFrame, days: int = ENROLLED_DAYS
) -> DataFrame:
    """Build a numbered call list per centre of fellows at risk as of the latest survey week.

    The most recently active fellows are called first. The phone number is the latest valid one
    in their survey responses, falling back to the roster.
    """
    # Cast the phone number to bigint so Spark can use a hash aggregate and avoid a sort.
    with_phone = survey.withColumn("given", normalise_phone_or_null().cast("bigint"))
    latest_phone = F.max_by(
        "given", F.when(F.col("given").isNotNull(), F.col(POSITION_COLUMN))
    )
    recent_from = _week_before_latest(survey)
    calls = (
        with_activity_summary(
            _filter_long_enrolled_incomplete(
                fellows, _latest_response_day(survey), days
            ),
            with_phone,
            "fellow_id",
            F.max("week").alias("last_survey_week"),
            latest_phone.cast("string").alias("given"),
        )
        .filter(recent_from.isNotNull() & _is_inactive_since(recent_from))
        .withColumn("phone", F.coalesce("given", normalise_phone_or_null()))
        .select("fellow_id", "alc_code", "last_survey_week", "phone")
    )
    # Bucket ids by all but their low 16 bits, splitting up large centres to limit skew.
    week = F.col("last_survey_week").cast("bigint")
    bucket_keys = [week.isNull(), -week, F.shiftright(FELLOW_ID.number(), 16)]
    return with_row_number(
        stage(calls, "calls"), ["alc_code"], bucket_keys, "fellow_id", "call_order"
    )


def at_risk_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each centre's call list of at-risk fellows, with cut-offs derived from the data."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    columns = ["alc_code", "enrollment_date", "completion_status", "phone_number"]
    return build_call_list(deduplicate_roster(roster, columns), survey)


def backtest_rule(
    fellows: DataFrame, survey: DataFrame, days: int = ENROLLED_DAYS
) -> DataFrame:
    """Compute precision and recall of the enrolment and inactivity criteria after each week."""
    status = F.col("completion_status")
    week = F.col("week")
    fellow_count = F.col("count")
    labelled = fellows.filter(status.isin(COMPLETE, INCOMPLETE)).select(
        "fellow_id",
        (status == INCOMPLETE).alias("incomplete"),
        iso_date("enrollment_date").alias("enrolled"),
    )
    # Fellows with the same outcome, enrolment date and answered weeks get the same result, so
    # evaluate each group once.
    grouped = with_answered_weeks(labelled.dropna(), survey).groupBy(
        "incomplete", "enrolled", "weeks"
    )
    placeholder = fellows.sparkSession.range(1).select(F.lit(0).alias("count"))
    exploded = union_all([grouped.count(), placeholder]).withColumn(
        "week", explode_weeks(FIRST_WEEK + 1)
    )

    as_of = F.date_add(F.lit(FIRST_DAY - timedelta(days=1)), 7 * week)
    is_inactive = ~has_week("weeks", week - 1) & ~has_week("weeks", week)
    is_flagged = is_inactive & (F.col("enrolled") < F.date_sub(as_of, days))
    weekly_counts = exploded.groupBy("week", as_of.alias("as_of")).agg(
        sum_or_zero(F.when(is_flagged, fellow_count)).alias("flagged"),
        sum_or_zero(F.when(is_flagged & F.col("incomplete"), fellow_count)).alias(
            "caught"
        ),
        sum_or_zero(F.when(~is_flagged & F.col("incomplete"), fellow_count)).alias(
            "missed"
        ),
    )
    return weekly_counts.withColumns(
        {
            "precision_rate": F.try_divide("caught", "flagged"),
            "recall_rate": F.try_divide("caught", F.col("caught") + F.col("missed")),
        }
    )


def at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the at-risk rule would have predicted non-completion in each week."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    fellows = deduplicate_roster(roster, ["enrollment_date", "completion_status"])
    return backtest_rule(fellows, survey)
