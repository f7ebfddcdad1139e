"""Row-level value audits: standardisation results and range checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.contacts import legacy_phone, phone_rule, standard_phone
from rollbook.functions.dates import parse_date_any_format
from rollbook.functions.text import normalise_label, strip
from rollbook.programme import FIRST_WEEK, LAST_WEEK, LATEST_COHORT, PLACEHOLDER_WEEK
from rollbook.schemas import ENGAGEMENTS, POSITION_COLUMN, ROSTER, SURVEY, WEEKLY_LOG
from rollbook.sources.tables import read_sources, read_table, read_tables, union_all

# (minimum, optional maximum, optional placeholder value for "unknown")
Range = tuple[int, int | None, int | None]

_WEEK_RANGE = (FIRST_WEEK, LAST_WEEK, PLACEHOLDER_WEEK)
_COUNT_RANGE = (0, None, None)

RANGES: dict[str, dict[str, Range]] = {
    ROSTER.name: {"cohort_number": (1, LATEST_COHORT, None)},
    WEEKLY_LOG.name: {
        "week_number": _WEEK_RANGE,
        "fellows_present": _COUNT_RANGE,
        "sessions_held": _COUNT_RANGE,
    },
    SURVEY.name: {"week": _WEEK_RANGE},
    ENGAGEMENTS.name: {"fellows_referred": _COUNT_RANGE},
}


def count_spellings(
    roster: DataFrame, log: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Return each ``raw_state`` with its normalised value and its row count in each table."""
    tables = {"roster_rows": roster, "log_rows": log, "engagement_rows": engagements}
    raw_states = union_all(
        table.select(F.col("state").alias("raw_state"), F.lit(name).alias("origin"))
        for name, table in tables.items()
    )
    return (
        raw_states.dropna()
        .groupBy("raw_state")
        .agg(*(F.count_if(F.col("origin") == name).alias(name) for name in tables))
        .select("raw_state", normalise_label("raw_state").alias("state"), *tables)
    )


def state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state spelling with the number of ``spellings`` that share its normalised value."""
    spellings = count_spellings(
        *read_tables(spark, data_dir, ROSTER, WEEKLY_LOG, ENGAGEMENTS)
    )
    # Each window partition has one row per spelling, regardless of the state's source row count.
    return spellings.withColumn(
        "spellings", F.count("*").over(Window.partitionBy("state"))
    )


def parse_dates(df: DataFrame, column: str) -> DataFrame:
    """Return each row's ``raw_date``, ``parsed_date`` and ``layout`` (format or failure reason)."""
    layout = (
        F.when(F.col("reading.date").isNotNull(), F.col("reading.layout"))
        .when(strip(column) != "", "unparseable")
        .otherwise("missing")
    )
    return df.withColumn("reading", parse_date_any_format(column)).select(
        POSITION_COLUMN,
        F.col(column).alias("raw_date"),
        F.col("reading.date").alias("parsed_date"),
        layout.alias("layout"),
    )


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all enrolment and engagement dates, accepting any supported format."""
    return union_all(
        parse_dates(read_table(spark, data_dir, source), source.date_column).select(
            F.lit(source.name).alias("source_table"), "*"
        )
        for source in (ROSTER, ENGAGEMENTS)
    )


def rewrite_phones(df: DataFrame, column: str = "phone_number") -> DataFrame:
    """Return each row's standardised ``phone``, the rule applied and the legacy export value."""
    standardised_df = df.select(
        POSITION_COLUMN,
        phone_rule(column).alias("rule_no"),
        standard_phone(column).alias("phone"),
    )
    return standardised_df.withColumn(
        "legacy_phone", legacy_phone("phone", F.col("rule_no"))
    )


def standardise_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every survey phone number to international format."""
    return rewrite_phones(read_table(spark, data_dir, SURVEY))


def find_violations(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Return one row per value that is null, a placeholder or outside its column's range."""
    violations, checks = [], []
    for name, (min_value, max_value, placeholder) in ranges.items():
        value = F.col(name)
        violation = (
            F.when(value.isNull(), "missing")
            .when(value == F.lit(placeholder), "placeholder")
            .when(value < min_value, "too_low")
            .when(value > F.lit(max_value), "too_high")
        )
        violations.append(violation)
        checks.append(
            F.struct(
                F.lit(name).alias("column_name"),
                value.alias("bad_value"),
                violation.alias("violation"),
            )
        )
    invalid_df = df.filter(F.coalesce(*violations).isNotNull())
    return invalid_df.select(POSITION_COLUMN, F.inline(F.array(*checks))).dropna(
        subset="violation"
    )


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation of :data:`RANGES` in the four source tables."""
    return union_all(
        find_violations(table, RANGES[name]).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, table in read_sources(spark, data_dir).items()
    )
