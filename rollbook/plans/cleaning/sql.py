"""DuckDB SQL equivalents of the cleaning jobs."""

from rollbook.functions.sql import (
    EARLIEST_ROSTER_ROWS,
    ENROLMENT_DATE,
    FIRST_RESPONSES,
    FIRST_ROWS,
    STANDARD_PHONE,
    STATE,
    VALID_ID,
    count_where,
    parse_iso_date,
)

_FILLED_ALC_CODE = "coalesce(alc_code, 'ALC-UNKNOWN') AS alc_code"
_STANDARDISED_COLUMNS = f"""
    {STATE} AS state, {ENROLMENT_DATE} AS enrollment_date, {STANDARD_PHONE} AS phone_number"""

CLEAN_ROSTER = f"SELECT * REPLACE ({_STANDARDISED_COLUMNS}) FROM {FIRST_ROWS}"

CLEAN_ROSTER_EARLIEST = f"""
SELECT * REPLACE ({_STANDARDISED_COLUMNS}, {_FILLED_ALC_CODE})
FROM {EARLIEST_ROSTER_ROWS}
JOIN (SELECT fellow_id, count(*) AS source_rows FROM fellows_cohort GROUP BY ALL) USING (fellow_id)
"""

CLEAN_WEEKLY_LOG = f"""
SELECT * REPLACE ({STATE} AS state, {_FILLED_ALC_CODE})
FROM (SELECT min(ingest_seq) AS ingest_seq, * EXCLUDE (ingest_seq) FROM alc_weekly_log GROUP BY ALL)
WHERE week_number BETWEEN 1 AND 12
"""

CLEAN_SURVEY = f"""
SELECT * EXCLUDE (submissions) REPLACE ({STANDARD_PHONE} AS phone_number) FROM {FIRST_RESPONSES}
"""

CLEAN_ENGAGEMENTS = f"""
SELECT * FROM (
    SELECT * REPLACE ({STATE} AS state, {parse_iso_date("engagement_date")} AS engagement_date, {_FILLED_ALC_CODE})
    FROM employer_engagement)
WINDOW occasion AS (PARTITION BY employer_name, state, engagement_type, engagement_date),
       entry AS (PARTITION BY employer_name, state, engagement_type, engagement_date, alc_code)
QUALIFY ingest_seq = min(ingest_seq) OVER entry
    AND (alc_code <> 'ALC-UNKNOWN' OR bool_and(alc_code = 'ALC-UNKNOWN') OVER occasion)
"""

ROSTER_RUN_LOG = f"""
WITH bad AS (SELECT ingest_seq FROM fellows_cohort WHERE {VALID_ID} IS NOT TRUE),
     versions AS (SELECT DISTINCT * EXCLUDE (ingest_seq) FROM fellows_cohort WHERE {VALID_ID})
SELECT 'SUCCESS' AS status,
       (SELECT count(*) FROM fellows_cohort) AS rows_in,
       count(*) AS rows_out,
       (SELECT count(*) FROM fellows_cohort) - count(*) AS rows_dropped,
       (SELECT count(*) FROM bad) AS malformed_fellow_id,
       (SELECT coalesce(string_agg(ingest_seq, ',' ORDER BY ingest_seq), '')
        FROM (SELECT * FROM bad ORDER BY ingest_seq LIMIT 5)) AS first_bad_rows,
       (SELECT count(*) FROM fellows_cohort WHERE {VALID_ID})
           - (SELECT count(*) FROM versions) AS exact_duplicate_rows,
       (SELECT count(*) FROM versions) - count(*) AS duplicate_fellow_id,
       count(DISTINCT state) AS states_before,
       count(DISTINCT {STATE}) AS states_after,
       {count_where("alc_code IS NULL")} AS missing_alc_code,
       {count_where(f"({ENROLMENT_DATE}) IS NULL")} AS unparseable_enrollment_date,
       {count_where(f"{STANDARD_PHONE} = ''")} AS unrecognisable_phone
FROM {FIRST_ROWS}
"""

CLEANED_SOURCES = {
    "fellows_cohort": CLEAN_ROSTER,
    "alc_weekly_log": CLEAN_WEEKLY_LOG,
    "reflection_survey": CLEAN_SURVEY,
    "employer_engagement": CLEAN_ENGAGEMENTS,
}

PUBLISH_CLEAN_TABLES = " UNION ALL ".join(f"""
    SELECT *, rows_in - rows_out AS rows_dropped FROM (
        SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in,
               count(*) AS rows_out
        FROM ({query}))""" for name, query in CLEANED_SOURCES.items())

CSV_SINK = f"""
SELECT ingest_seq, nullif(COLUMNS('^(fellow_id|first_name|last_name|state|alc_code)$'), ''),
       cohort_number, nullif(track, '') AS track, {ENROLMENT_DATE} AS enrollment_date,
       nullif(COLUMNS('_status$|^phone_number$'), '')
FROM fellows_cohort
"""
