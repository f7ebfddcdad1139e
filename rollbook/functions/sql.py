"""DuckDB SQL fragments for cleaning, filtering and deduplication, shared by other ``sql`` modules."""

SPACE = r"\t\n\v\f\r\x{85}\p{Z}"

VALID_ID = "regexp_full_match(fellow_id, 'PRG-F[0-9]{8}')"
IS_KNOWN_CENTRE = "alc_code <> 'ALC-UNKNOWN'"
COMPACT_PHONE = f"regexp_replace(phone_number, '[{SPACE}-]', '', 'g')"
NORMALISED_PHONE_OR_NULL = f"""
    CASE WHEN regexp_full_match({COMPACT_PHONE}, '([+]|00)?234[0-9]{{10}}|0?0?[789][0-9]{{9}}')
    THEN '234' || right({COMPACT_PHONE}, 10) END"""
STANDARD_PHONE = f"coalesce({NORMALISED_PHONE_OR_NULL}, '')"
FINITE_SCORE = "CASE WHEN isfinite(survey_score) THEN survey_score END"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def label(text: str) -> str:
    """Return SQL that trims the text and converts it to title case."""
    return rf"""
    CASE WHEN {text} IS NOT NULL THEN coalesce(array_to_string(list_transform(
        regexp_extract_all({strip(text)}, '\p{{L}}+|\P{{L}}+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '') END"""


def parse_iso_date(text: str) -> str:
    """Return SQL that strictly parses an ISO date, yielding null if it is invalid."""
    return f"""
    CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'
    THEN try_cast({text} AS DATE) END"""


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero to two decimal places."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif({denominator}, 0)::HUGEINT"
    hundredths = (
        f"(200 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"(sign({numerator}) * sign({denominator}) * ({hundredths}))::DOUBLE / 100"


def count_where(condition: str) -> str:
    """Return a SQL aggregate for the number of rows that match the condition."""
    return f"count(*) FILTER ({condition})"


def rate(condition: str) -> str:
    """Return a SQL aggregate for the percentage of rows that match the condition."""
    return ratio(f"100 * {count_where(condition)}", "count(*)")


def sum_non_negative(column: str) -> str:
    """Return a SQL aggregate for the sum of non-negative values, which is 0 if there are none."""
    return f"coalesce(sum({column}) FILTER ({column} >= 0), 0)::BIGINT"


STATE = label("state")
ENROLMENT_DATE = parse_iso_date("enrollment_date")
EMPLOYER = f"nullif(lower({strip('employer_name')}), '')"
MEAN_SCORE = ratio(
    f"sum(round(({FINITE_SCORE}) * 1e6)::HUGEINT)", f"count({FINITE_SCORE}) * 1000000"
)

ID_ERROR_TYPE = f"""
    CASE WHEN coalesce({strip("fellow_id")}, '') = '' THEN 'missing'
         WHEN regexp_full_match({strip("fellow_id")}, 'PRG-F[0-9]{{8}}') THEN 'padded'
         WHEN regexp_full_match({strip("fellow_id")}, '(?i)PRG-F[0-9]{{8}}') THEN 'wrong_case'
         WHEN regexp_full_match({strip("fellow_id")}, 'PRG-F[0-9]+') THEN 'wrong_length'
         ELSE 'malformed' END"""

FIRST_ROWS = f"""(
    SELECT * FROM fellows_cohort WHERE {VALID_ID}
    QUALIFY row_number() OVER (PARTITION BY fellow_id ORDER BY ingest_seq) = 1)"""

EARLIEST_ROSTER_ROWS = f"""(
    SELECT * FROM fellows_cohort WHERE {VALID_ID}
    QUALIFY row_number() OVER (
        PARTITION BY fellow_id ORDER BY {ENROLMENT_DATE} NULLS FIRST, ingest_seq) = 1)"""

FIRST_RESPONSES = """(
    SELECT *, count(*) OVER (PARTITION BY fellow_id, week) AS submissions FROM reflection_survey
    QUALIFY row_number() OVER (
        PARTITION BY fellow_id, week ORDER BY response_timestamp NULLS FIRST, ingest_seq) = 1)"""

ANSWERED_WEEKS = """(
    SELECT DISTINCT fellow_id, week FROM reflection_survey WHERE week BETWEEN 1 AND 12)"""

DATED_SUBMISSIONS = (
    f"(SELECT * FROM alc_weekly_log WHERE {IS_KNOWN_CENTRE} AND week_number <> 99)"
)

LATEST_SUBMISSIONS = f"""(
    SELECT * FROM alc_weekly_log WHERE {IS_KNOWN_CENTRE} AND week_number BETWEEN 1 AND 12
    QUALIFY row_number() OVER (
        PARTITION BY alc_code, week_number, facilitator_name ORDER BY ingest_seq DESC) = 1)"""

DISTINCT_ENGAGEMENTS = (
    "(SELECT DISTINCT * EXCLUDE (ingest_seq) FROM employer_engagement)"
)
