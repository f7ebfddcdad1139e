"""Completion and certification rates, with rankings by centre and track."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre
from rollbook.operators.dedup import first_per_key
from rollbook.operators.filters import global_max
from rollbook.operators.ranking import rank_by_percentage, rate_by_group
from rollbook.operators.records import filter_dated_submissions, deduplicate_roster
from rollbook.programme import CERTIFIED, COMPLETE, LATEST_COHORT
from rollbook.schemas import POSITION_COLUMN, ROSTER, WEEKLY_LOG
from rollbook.sources.tables import read_table, read_tables
from rollbook.workspace import stage

COMPLETION_COLUMNS = ("total_enrolled", "total_completed", "completion_rate_pct")
CERTIFICATION_COLUMNS = ("total_enrolled", "total_certified", "certification_rate_pct")


def centre_zones(log: DataFrame) -> DataFrame:
    """Look up each centre's zone from its earliest week's submission, as the roster has no zone."""
    submissions = filter_dated_submissions(log).select(
        "alc_code", "geopolitical_zone", "week_number", POSITION_COLUMN
    )
    earliest = first_per_key(
        submissions, ["alc_code"], ["week_number", POSITION_COLUMN]
    )
    return earliest.select("alc_code", "geopolitical_zone")


def completion_rates(
    fellows: DataFrame, group_keys: list[str], min_size: int
) -> DataFrame:
    """Compute completion rates for groups of at least ``min_size`` fellows with a known centre."""
    is_complete = F.col("completion_status") == COMPLETE
    return rate_by_group(
        fellows.filter(is_known_centre()),
        group_keys,
        is_complete,
        COMPLETION_COLUMNS,
        min_size,
    )


def find_lowest_completion(
    fellows: DataFrame,
    log: DataFrame,
    cohort: int | None = LATEST_COHORT,
    min_size: int = 3,
    k: int = 10,
) -> DataFrame:
    """Return a cohort's bottom ``k`` centres by completion rate, lowest first, with their zones.

    With ``cohort=None``, the highest cohort number in the data is used.
    """
    target_cohort = global_max(fellows, "cohort_number") if cohort is None else cohort
    cohort_fellows = fellows.filter(F.col("cohort_number") == target_cohort)
    rates = completion_rates(cohort_fellows, ["alc_code"], min_size)
    return (
        rates.join(centre_zones(log), "alc_code", "left")
        .select("alc_code", "geopolitical_zone", *COMPLETION_COLUMNS)
        .orderBy("completion_rate_pct", "alc_code")
        .limit(k)
    )


def lowest_completion_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten centres with the lowest completion rate in the latest cohort.

    A fellow who enrolled twice counts only in the cohort of their earliest enrolment.
    """
    roster, log = read_tables(spark, data_dir, ROSTER, WEEKLY_LOG)
    columns = ["alc_code", "cohort_number", "completion_status"]
    return find_lowest_completion(
        deduplicate_roster(roster, columns, keep="earliest"), log
    )


def rank_certification(fellows: DataFrame, min_size: int = 2) -> DataFrame:
    """Rank certification rates per upper-cased state and track, within each state and overall."""
    group_keys = [F.upper(F.trim("state")).alias("state"), "track"]
    is_certified = F.col("certification_status") == CERTIFIED
    rates = stage(
        rate_by_group(
            fellows, group_keys, is_certified, CERTIFICATION_COLUMNS, min_size
        ),
        "rates",
    )
    rate_desc = F.desc("certification_rate_pct")
    state_rank = (
        F.rank().over(Window.partitionBy("state").orderBy(rate_desc)).cast("bigint")
    )
    return (
        rank_by_percentage(rates, "certification_rate_pct", {"overall_rank": []})
        .select(*rates.columns, state_rank.alias("rank_within_state"), "overall_rank")
        .orderBy(rate_desc, "state", "track")
    )


def certification_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's tracks, ranked by certification rate."""
    roster = read_table(spark, data_dir, ROSTER)
    columns = ["state", "track", "certification_status"]
    return rank_certification(deduplicate_roster(roster, columns, keep="earliest"))


def rank_completion(fellows: DataFrame, min_size: int = 3) -> DataFrame:
    """Rank completion rates per cohort and centre, adding the immediately prior cohort's rate."""
    enrolled = fellows.dropna(subset="cohort_number")
    cohort = F.col("cohort_number").cast("bigint")
    previous_cohort_window = (
        Window.partitionBy("alc_code").orderBy(cohort).rangeBetween(-1, -1)
    )
    rates = completion_rates(enrolled, ["cohort_number", "alc_code"], min_size)
    with_previous_rate = rates.withColumn(
        "previous_rate_pct", F.max("completion_rate_pct").over(previous_cohort_window)
    )
    rank_specs = {"rank_in_cohort": ["cohort_number"], "overall_rank": []}
    ranked = rank_by_percentage(
        stage(with_previous_rate, "rates"), "completion_rate_pct", rank_specs
    )
    return ranked.select(*rates.columns, *rank_specs, "previous_rate_pct")


def completion_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report centres ranked by completion rate in every cohort."""
    roster = read_table(spark, data_dir, ROSTER)
    columns = ["alc_code", "cohort_number", "completion_status"]
    return rank_completion(deduplicate_roster(roster, columns, keep="earliest"))
