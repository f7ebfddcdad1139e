"""Fellow-level queries on the roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID, is_known_centre
from rollbook.functions.contacts import normalise_phone_or_null
from rollbook.functions.dates import iso_date
from rollbook.functions.text import normalise_label, strip
from rollbook.operators.dedup import first_per_key
from rollbook.operators.filters import filter_older_than
from rollbook.operators.joins import salted_join
from rollbook.operators.records import deduplicate_roster
from rollbook.plans.reports.outcomes import centre_zones
from rollbook.plans.reports.risk import ENROLLED_DAYS
from rollbook.programme import CERTIFIED, COMPLETE, FIRST_DAY, LAST_DAY, LATEST_COHORT
from rollbook.schemas import POSITION_COLUMN, ROSTER, WEEKLY_LOG
from rollbook.sources.tables import read_table

STATUS_COLUMNS = ("completion_status", "certification_status")


def read_fellows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read each valid ID with ``columns`` from its earliest enrolment, as the reports do."""
    return deduplicate_roster(
        read_table(spark, data_dir, ROSTER), columns, keep="earliest"
    )


def first_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ingested row per valid ID, unchanged, with a count of its duplicates."""
    valid_rows = read_table(spark, data_dir, ROSTER).filter(FELLOW_ID.is_valid())
    deduplicated = first_per_key(valid_rows, ["fellow_id"], count_as="surplus_rows")
    return deduplicated.withColumn("surplus_rows", F.col("surplus_rows") - 1)


def earliest_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort, centre and date of each fellow's earliest enrolment."""
    columns = (POSITION_COLUMN, "cohort_number", "alc_code", "enrollment_date")
    fellows = read_fellows(spark, data_dir, *columns)
    return fellows.withColumn("enrollment_date", iso_date("enrollment_date"))


def outcome_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manual review sheet with boolean outcome flags and an empty ``remarks`` column."""
    return read_fellows(spark, data_dir, "alc_code", *STATUS_COLUMNS).select(
        "fellow_id",
        F.col("alc_code").alias("centre"),
        (F.col("completion_status") == COMPLETE).alias("completed"),
        (F.col("certification_status") == CERTIFIED).alias("certified"),
        F.lit(LAST_DAY).alias("as_of"),
        F.lit(None).cast("string").alias("remarks"),
    )


def awaiting_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fellows from earlier cohorts who completed but are recorded as not yet certified."""
    cohort = F.col("cohort_number")
    fellows = read_fellows(spark, data_dir, "cohort_number", *STATUS_COLUMNS)
    return fellows.filter(
        (cohort >= 1)
        & (cohort < LATEST_COHORT)
        & (F.col("completion_status") == COMPLETE)
        & (F.col("certification_status") != CERTIFIED)
    )


def centre_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fellows assigned to a centre, with their names and tracks."""
    fellows = read_fellows(
        spark, data_dir, "alc_code", "first_name", "last_name", "track"
    )
    return fellows.filter(F.col("alc_code").isNotNull() & is_known_centre())


def long_enrolled_fellows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fellows enrolled for more than ten weeks as of the programme's last day."""
    fellows = earliest_enrolments(spark, data_dir).select(
        "fellow_id", "enrollment_date"
    )
    return filter_older_than(fellows, "enrollment_date", LAST_DAY, ENROLLED_DAYS)


def fellow_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fellow's centre and zone. The zone is null if the centre has no submissions."""
    zones = centre_zones(read_table(spark, data_dir, WEEKLY_LOG))
    roster = read_table(spark, data_dir, ROSTER)
    fellows = read_fellows(spark, data_dir, "alc_code")
    return salted_join(
        fellows, zones, ["alc_code"], "left", spread_by=["fellow_id"], sized_like=roster
    )


def contact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON address-book entry per fellow, with an MD5 digest to detect changes on sync."""
    name = F.concat_ws(", ", F.upper(strip("last_name")), normalise_label("first_name"))
    card = F.struct(
        name.alias("name"),
        F.upper(F.trim("state")).alias("state"),
        F.col("cohort_number").cast("string").alias("cohort"),
        F.concat(F.lit("0"), F.substring(normalise_phone_or_null(), -10, 10)).alias(
            "local_phone"
        ),
    )
    columns = ("first_name", "last_name", "state", "cohort_number", "phone_number")
    cards = read_fellows(spark, data_dir, *columns).withColumn("card", card)
    entries = cards.select(
        "fellow_id",
        "card.*",
        F.to_json("card", {"ignoreNullFields": "false"}).alias("entry"),
    )
    return entries.withColumn("entry_md5", F.md5("entry"))


def enrolment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fellow's enrolment month, days until week 1 and at-risk rule eligibility."""
    enrolment_date = F.col("enrollment_date")
    return earliest_enrolments(spark, data_dir).select(
        "fellow_id",
        enrolment_date,
        F.date_format(enrolment_date, "yyyy-MM").alias("enrolment_month"),
        F.date_diff(F.lit(FIRST_DAY), enrolment_date).alias("days_before_start"),
        (enrolment_date < F.date_sub(F.lit(LAST_DAY), ENROLLED_DAYS)).alias(
            "can_be_at_risk"
        ),
    )
