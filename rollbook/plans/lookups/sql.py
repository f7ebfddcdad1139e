"""DuckDB SQL equivalents of the lookup queries."""

from rollbook.functions.sql import (
    DATED_SUBMISSIONS,
    EARLIEST_ROSTER_ROWS,
    ENROLMENT_DATE,
    FIRST_RESPONSES,
    FIRST_ROWS,
    ID_ERROR_TYPE,
    IS_KNOWN_CENTRE,
    MEAN_SCORE,
    STATE,
    NORMALISED_PHONE_OR_NULL,
    VALID_ID,
    count_where,
    label,
    ratio,
    strip,
)
from rollbook.plans.reports.sql import (
    CENTRE_ZONES,
    CERTIFICATION_FIGURES,
    CERTIFIED,
    COMPLETED,
    COMPLETION_FIGURES,
    LAST_WEEKS,
    LATEST_WEEK,
    ZONE_FIGURES,
)
from rollbook.schemas import SOURCES

_TABLES_WITH_CENTRE = ("fellows_cohort", "alc_weekly_log", "employer_engagement")

FIRST_ROSTER_ROWS = f"""
SELECT * FROM {FIRST_ROWS}
JOIN (SELECT fellow_id, count(*) - 1 AS surplus_rows FROM fellows_cohort GROUP BY 1)
USING (fellow_id)
"""

EARLIEST_ENROLMENTS = f"""
SELECT fellow_id, ingest_seq, cohort_number, alc_code, {ENROLMENT_DATE} AS enrollment_date
FROM {EARLIEST_ROSTER_ROWS}
"""

OUTCOME_SHEET = f"""
SELECT fellow_id, alc_code AS centre, {COMPLETED} AS completed, {CERTIFIED} AS certified,
       DATE '2024-04-28' AS as_of, NULL::VARCHAR AS remarks
FROM {EARLIEST_ROSTER_ROWS}
"""

AWAITING_CERTIFICATES = f"""
SELECT fellow_id, cohort_number, completion_status, certification_status FROM {EARLIEST_ROSTER_ROWS}
WHERE cohort_number IN (1, 2, 3) AND {COMPLETED} AND NOT {CERTIFIED}
"""

CENTRE_REGISTERS = f"""
SELECT fellow_id, alc_code, first_name, last_name, track FROM {EARLIEST_ROSTER_ROWS} WHERE {IS_KNOWN_CENTRE}
"""

LONG_ENROLLED_FELLOWS = f"""
SELECT fellow_id, enrollment_date FROM ({EARLIEST_ENROLMENTS})
WHERE enrollment_date < DATE '2024-02-18'
"""

FELLOW_ZONES = f"""
SELECT fellow_id, alc_code, geopolitical_zone
FROM {EARLIEST_ROSTER_ROWS} LEFT JOIN {CENTRE_ZONES} USING (alc_code)
"""

CONTACT_CARDS = f"""
SELECT *, json_object('name', name, 'state', state, 'cohort', cohort,
                      'local_phone', local_phone)::VARCHAR AS entry, md5(entry) AS entry_md5
FROM (SELECT fellow_id, concat_ws(', ', upper({strip("last_name")}), {label("first_name")}) AS name,
             upper(trim(state, ' ')) AS state, cohort_number::VARCHAR AS cohort,
             '0' || right({NORMALISED_PHONE_OR_NULL}, 10) AS local_phone
      FROM {EARLIEST_ROSTER_ROWS})
"""

ENROLMENT_CALENDAR = f"""
SELECT fellow_id, enrollment_date, strftime(enrollment_date, '%Y-%m') AS enrolment_month,
       (DATE '2024-02-05' - enrollment_date)::INT AS days_before_start,
       enrollment_date < DATE '2024-02-18' AS can_be_at_risk
FROM ({EARLIEST_ENROLMENTS})
"""

DISTINCT_RESPONSES = """
SELECT min(ingest_seq) AS ingest_seq, * EXCLUDE (ingest_seq), count(*) AS copies
FROM reflection_survey GROUP BY ALL
"""

WEEKLY_SCORES = f"""
SELECT fellow_id, week, response_timestamp, ingest_seq, survey_score FROM {FIRST_RESPONSES}
"""

MEAN_SCORES = f"""
SELECT fellow_id, {MEAN_SCORE} AS avg_survey_score FROM {FIRST_RESPONSES} GROUP BY 1
"""

SURVEY_HORIZON = """
SELECT max(week) AS latest_week, max(response_timestamp) AS latest_response FROM reflection_survey
"""

LAST_ANSWERED_WEEKS = f"SELECT fellow_id, last_week FROM {LAST_WEEKS}"

WEEKS_SINCE_LAST_ANSWER = f"""
SELECT fellow_id, last_week, {LATEST_WEEK} AS latest_week,
       {LATEST_WEEK}::BIGINT - last_week AS weeks_silent
FROM {LAST_WEEKS}
"""

RECENT_RESPONDERS = f"""
SELECT fellow_id FROM {LAST_WEEKS} WHERE fellow_id IS NOT NULL AND last_week >= {LATEST_WEEK} - 1
"""

NEVER_RESPONDERS = f"""
SELECT fellow_id, alc_code FROM {EARLIEST_ROSTER_ROWS} ANTI JOIN reflection_survey USING (fellow_id)
"""

RESPONSE_FLAGS = f"""
SELECT fellow_id, seen IS NOT NULL AS has_responded
FROM {FIRST_ROWS} LEFT JOIN {LAST_WEEKS} USING (fellow_id)
"""

REMINDER_LIST = f"""
SELECT fellow_id, last_week, if(seen, 'lapsed', 'never_answered') AS message
FROM {FIRST_ROWS} LEFT JOIN {LAST_WEEKS} USING (fellow_id)
WHERE seen IS NULL OR {LATEST_WEEK} - last_week >= 3
"""

SURVEY_STANDINGS = f"""
SELECT fellow_id, max(week) AS last_week, {MEAN_SCORE} AS avg_survey_score
FROM {FIRST_ROWS} LEFT JOIN {FIRST_RESPONSES} USING (fellow_id) GROUP BY fellow_id
"""

FELLOWS_BY_SCORE = f"""
SELECT fellow_id, avg_survey_score FROM ({SURVEY_STANDINGS}) ORDER BY 2 NULLS FIRST, 1
"""

RESPONSES_WITH_PLACEMENT = f"""
SELECT s.ingest_seq, fellow_id, week, survey_score, alc_code, track
FROM reflection_survey s JOIN {EARLIEST_ROSTER_ROWS} USING (fellow_id)
"""

RESPONSES_OF_LONG_ENROLLED = f"""
SELECT ingest_seq, fellow_id, week, survey_score
FROM reflection_survey SEMI JOIN ({LONG_ENROLLED_FELLOWS}) USING (fellow_id)
"""

CENTRE_SIZES = (
    f"SELECT alc_code, count(*) AS fellows FROM {EARLIEST_ROSTER_ROWS} GROUP BY 1"
)

REPORTABLE_CLASSES = f"""
SELECT alc_code, cohort_number, count(*) AS fellows FROM {EARLIEST_ROSTER_ROWS}
WHERE {IS_KNOWN_CENTRE} GROUP BY 1, 2 HAVING count(*) >= 3
"""

STATE_SIZES = f"""
SELECT upper(trim(state, ' ')) AS state, count(*) AS fellows FROM {EARLIEST_ROSTER_ROWS} GROUP BY 1
"""

COHORT_OUTCOMES = f"""
SELECT cohort_number, {count_where(COMPLETED)} AS complete,
       {count_where("completion_status = 'incomplete'")} AS incomplete,
       {count_where(CERTIFIED)} AS certified
FROM {EARLIEST_ROSTER_ROWS} GROUP BY 1
"""

TRACK_COMPLETION_RATES = f"""
SELECT track, {COMPLETION_FIGURES} FROM {EARLIEST_ROSTER_ROWS} WHERE {IS_KNOWN_CENTRE} GROUP BY 1
"""

CENTRES_RANKED_WITHIN_TRACK = f"""
SELECT *, rank() OVER (PARTITION BY track ORDER BY completion_rate_pct DESC) AS rank_in_track
FROM (SELECT track, alc_code, {COMPLETION_FIGURES} FROM {EARLIEST_ROSTER_ROWS}
      WHERE {IS_KNOWN_CENTRE} GROUP BY 1, 2 HAVING count(*) >= 3)
"""

_CERTIFICATION_RATES = f"""(
    SELECT alc_code, {CERTIFICATION_FIGURES} FROM {EARLIEST_ROSTER_ROWS}
    WHERE {IS_KNOWN_CENTRE} GROUP BY 1 HAVING count(*) >= 3)"""

CENTRES_RANKED_BY_CERTIFICATION = f"""
SELECT *, rank() OVER (ORDER BY certification_rate_pct DESC) AS overall_rank
FROM {_CERTIFICATION_RATES}
"""

LOWEST_CERTIFICATION_CENTRES = f"""
SELECT * FROM {_CERTIFICATION_RATES} ORDER BY certification_rate_pct, alc_code LIMIT 10
"""

ZONES_OF_CENTRES = f"SELECT * FROM {CENTRE_ZONES}"

ZONE_COMPLETION = f"""
SELECT geopolitical_zone, count(DISTINCT alc_code) AS centres, count(*) AS fellows,
       {count_where(COMPLETED)} AS completed
FROM {EARLIEST_ROSTER_ROWS} LEFT JOIN {CENTRE_ZONES} USING (alc_code) WHERE {IS_KNOWN_CENTRE} GROUP BY 1
"""

RETURNS_WITH_STATED_WEEK = "SELECT * FROM alc_weekly_log WHERE week_number <> 99"

TAGGED_RETURNS = """
SELECT * REPLACE (coalesce(alc_code, 'ALC-UNKNOWN') AS alc_code), alc_code IS NULL AS was_tagged
FROM alc_weekly_log
"""

RECENT_RETURNS = f"SELECT * FROM {DATED_SUBMISSIONS} QUALIFY max(week_number) OVER () - week_number < 8"

CLASS_SIZES = f"""
SELECT ingest_seq, alc_code, week_number,
       {ratio("fellows_present", "sessions_held")} AS fellows_per_session
FROM {DATED_SUBMISSIONS}
"""

WEEKLY_ZONE_TOTALS = f"SELECT {ZONE_FIGURES} FROM {DATED_SUBMISSIONS} GROUP BY 1, 2"

RETURNS_NEWEST_FIRST = f"""
SELECT * FROM {DATED_SUBMISSIONS} ORDER BY week_number DESC, alc_code, ingest_seq
"""

SOURCE_SIZES = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, count(*) AS row_count, max(ingest_seq) AS last_seq
    FROM {table}""" for table in SOURCES)

MISSING_CENTRE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, count(*) AS row_count, count(*) - count(alc_code) AS missing,
           {count_where(f"NOT {IS_KNOWN_CENTRE}")} AS tagged
    FROM {table}""" for table in _TABLES_WITH_CENTRE)

STATE_VARIANT_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, count(DISTINCT state) AS states_before,
           count(DISTINCT {STATE}) AS states_after
    FROM {table}""" for table in _TABLES_WITH_CENTRE)

WEEKLY_ID_COUNTS = """
SELECT week, count(*) AS responses, count(DISTINCT fellow_id) AS distinct_ids
FROM reflection_survey GROUP BY week
"""

FIRST_BAD_ROSTER_ROWS = f"""
SELECT ingest_seq, fellow_id, {ID_ERROR_TYPE} AS quarantine_reason
FROM fellows_cohort WHERE {VALID_ID} IS NOT TRUE ORDER BY ingest_seq LIMIT 5
"""

LOG_QUALITY_COUNTS = f"""
WITH usable AS (
    SELECT * EXCLUDE (ingest_seq) FROM alc_weekly_log WHERE week_number BETWEEN 1 AND 12)
SELECT (SELECT count(*) FROM alc_weekly_log) AS rows_in,
       (SELECT count(*) FROM alc_weekly_log) - (SELECT count(*) FROM usable) AS week_out_of_range,
       (SELECT count(*) FROM usable) - count(*) AS exact_duplicate_rows,
       count(*) AS rows_out, {count_where("alc_code IS NULL")} AS missing_alc_code
FROM (SELECT DISTINCT * FROM usable)
"""
