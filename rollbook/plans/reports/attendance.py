"""Reports on the centres' weekly attendance submissions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre
from rollbook.functions.numbers import ratio
from rollbook.functions.weeks import explode_weeks, has_week, is_programme_week
from rollbook.operators.dedup import last_per_key
from rollbook.operators.filters import filter_last_n_periods, global_max
from rollbook.operators.records import (
    filter_dated_submissions,
    deduplicate_roster,
    compute_weekly_attendance,
    with_answered_weeks,
)
from rollbook.operators.sequences import with_following_gap
from rollbook.programme import WEEKS
from rollbook.schemas import POSITION_COLUMN, ROSTER, SURVEY, WEEKLY_LOG
from rollbook.sources.tables import read_table, read_tables, union_all


def zone_totals(submissions: DataFrame) -> DataFrame:
    """Total sessions, fellows present and submissions per zone and week, without deduplicating."""
    return submissions.groupBy("geopolitical_zone", "week_number").agg(
        F.sum("sessions_held").alias("total_sessions"),
        F.sum("fellows_present").alias("total_fellows_present"),
        F.count("alc_code").alias("alcs_reporting"),
    )


def summarise_trend(log: DataFrame, weeks: int = 8) -> DataFrame:
    """Return each zone's totals and fellows per session for the log's last ``weeks`` weeks."""
    return (
        zone_totals(
            filter_last_n_periods(filter_dated_submissions(log), "week_number", weeks)
        )
        .withColumn(
            "avg_fellows_per_session", ratio("total_fellows_present", "total_sessions")
        )
        .orderBy("geopolitical_zone", "week_number")
    )


def attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions and attendance per zone over the last eight weeks."""
    return summarise_trend(read_table(spark, data_dir, WEEKLY_LOG))


def find_drops(
    log: DataFrame, lookback: int = 3, min_baseline_weeks: int = 2
) -> DataFrame:
    """Find weeks when a centre's attendance was under half its prior ``lookback``-week mean."""
    lookback_window = (
        Window.partitionBy("alc_code")
        .orderBy("week_number")
        .rangeBetween(-lookback, -1)
    )
    present = F.col("present")
    baseline = F.col("baseline")
    baseline_columns = {
        "baseline": F.avg(present).over(lookback_window),
        "baseline_weeks": F.count(present).over(lookback_window).cast("int"),
    }
    return (
        compute_weekly_attendance(log)
        .withColumns(baseline_columns)
        .filter(
            (F.col("baseline_weeks") >= min_baseline_weeks) & (2 * present < baseline)
        )
        .withColumn("drop_share", 1 - present / baseline)
    )


def attendance_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for centres whose attendance fell below half of its rolling baseline."""
    return find_drops(read_table(spark, data_dir, WEEKLY_LOG))


def find_missing_returns(roster: DataFrame, log: DataFrame) -> DataFrame:
    """List each known centre's missing weeks to date, with the facilitator who last reported."""
    submissions = log.filter(
        is_known_centre() & is_programme_week("week_number")
    ).select("alc_code", "week_number", "facilitator_name", POSITION_COLUMN)
    # A week 0 sentinel row starts the series for every centre found in either table.
    centres = (
        roster.select("alc_code")
        .union(log.select("alc_code"))
        .filter(is_known_centre())
        .distinct()
    )
    centre_weeks = last_per_key(
        union_all([submissions, centres.withColumn("week_number", F.lit(0))]),
        ["alc_code", "week_number"],
    )
    latest_week = global_max(submissions, "week_number")
    gaps = with_following_gap(centre_weeks, "alc_code", "week_number", latest_week)
    has_started = F.col("week_number") > 0
    has_resumed = F.col("next_period").isNotNull()
    gap_kind = (
        F.when(has_started & has_resumed, "skipped")
        .when(has_started, "stopped")
        .when(has_resumed, "not_started")
        .otherwise("never_reported")
    )
    return gaps.select(
        "alc_code",
        F.explode(F.sequence("gap_start", "gap_end")).alias("week"),
        gap_kind.alias("gap_kind"),
        F.when(has_started, F.col("week_number")).alias("previous_week"),
        "facilitator_name",
    )


def missing_log_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each centre's missing attendance submissions."""
    return find_missing_returns(*read_tables(spark, data_dir, ROSTER, WEEKLY_LOG))


def reconcile_attendance(
    fellows: DataFrame, log: DataFrame, survey: DataFrame
) -> DataFrame:
    """Compare logged attendance with enrolment and survey respondents, per centre and week."""
    respondents = F.array(*(F.count_if(has_week("weeks", week)) for week in WEEKS))
    enrolment = (
        with_answered_weeks(fellows.filter(is_known_centre()), survey)
        .groupBy("alc_code")
        .agg(F.count("*").alias("enrolled"), respondents.alias("respondents"))
    )
    present_by_week = F.map_from_entries(
        F.collect_list(F.struct("week_number", "present"))
    )
    logged = (
        compute_weekly_attendance(log)
        .groupBy("alc_code")
        .agg(present_by_week.alias("logged"))
    )

    week, present = F.col("week"), F.col("present")
    was_logged = F.array_contains(F.map_keys("logged"), week).eqNullSafe(True)
    finding = (
        F.when(~was_logged, "not_logged")
        .when(present.isNull(), "no_count")
        .when(present > F.col("enrolled"), "above_enrolment")
        .when(present < F.col("respondents"), "below_respondents")
        .otherwise("ok")
    )
    weekly_counts = {
        "respondents": F.try_element_at("respondents", week),
        "present": F.try_element_at("logged", week),
    }
    return (
        enrolment.join(logged, "alc_code", "full")
        .withColumn("week", explode_weeks())
        .withColumns(weekly_counts)
        .fillna(0, ["enrolled", "respondents"])
        .filter(was_logged | (F.col("respondents") > 0))
        .select(
            "alc_code",
            "week",
            "enrolled",
            "respondents",
            "present",
            finding.alias("finding"),
        )
    )


def attendance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged attendance against the roster and survey, flagging discrepancies."""
    roster, log, survey = read_tables(spark, data_dir, ROSTER, WEEKLY_LOG, SURVEY)
    return reconcile_attendance(deduplicate_roster(roster, ["alc_code"]), log, survey)
