"""DuckDB reference queries for each streaming job's result after processing a full table."""

from rollbook.functions.sql import (
    ANSWERED_WEEKS,
    LATEST_SUBMISSIONS,
    ENROLMENT_DATE,
    FINITE_SCORE,
    FIRST_RESPONSES,
    FIRST_ROWS,
    STANDARD_PHONE,
    STATE,
    VALID_ID,
    sum_non_negative,
)

STREAM_INBOX_DEDUP = """
SELECT md5(content) AS input_md5, octet_length(content) AS size_bytes, count(*) AS deliveries,
       min(file_id) AS first_file_id, min(listed_at) AS first_listed_at,
       max(listed_at) AS last_listed_at
FROM inbox_files
WHERE content IS NOT NULL AND md5(content) NOT IN (SELECT input_md5 FROM processed_files)
GROUP BY content
"""

STREAM_ROSTER_VALIDATION = f"""
SELECT ingest_seq, 'clean' AS destination, fellow_id, {STATE} AS state,
       {ENROLMENT_DATE} AS enrollment_date, {STANDARD_PHONE} AS phone_number
FROM roster_updates WHERE {VALID_ID}
UNION ALL SELECT ingest_seq, 'quarantine', fellow_id, NULL, NULL, NULL
FROM roster_updates WHERE {VALID_ID} IS NOT TRUE
"""

STREAM_FIRST_RESPONSES = f"""
SELECT fellow_id, week, ingest_seq, response_timestamp, survey_score, submissions
FROM {FIRST_RESPONSES} WHERE {VALID_ID} AND week BETWEEN 1 AND 12
"""

STREAM_ZONE_ATTENDANCE = f"""
SELECT *, total_fellows_present / nullif(total_sessions, 0) AS avg_fellows_per_session
FROM (SELECT geopolitical_zone, week_number, count(DISTINCT alc_code) AS centres,
             {sum_non_negative("sessions_held")} AS total_sessions,
             {sum_non_negative("fellows_present")} AS total_fellows_present
      FROM {LATEST_SUBMISSIONS} GROUP BY 1, 2)
"""

STREAM_DAILY_TRACK_RESPONSES = f"""
SELECT response_timestamp::DATE AS response_day, track, count(*) AS responses,
       count({FINITE_SCORE}) AS scored, avg({FINITE_SCORE}) AS avg_score
FROM (SELECT DISTINCT * EXCLUDE (ingest_seq) FROM reflection_survey)
JOIN {FIRST_ROWS} USING (fellow_id)
WHERE response_timestamp IS NOT NULL GROUP BY 1, 2
"""

STREAM_ABSENCE_MONITOR = f"""
WITH steps AS (
    SELECT fellow_id, week,
           week - lag(week, 1, 0) OVER (PARTITION BY fellow_id ORDER BY week) - 1 AS gap_before
    FROM {ANSWERED_WEEKS}),
fellows AS (
    SELECT fellow_id, count(week)::INT AS weeks_answered, max(week) AS last_week,
           (SELECT coalesce(max(week), 0) FROM steps) - coalesce(max(week), 0) AS weeks_absent,
           max(gap_before) AS inner_gap
    FROM {FIRST_ROWS} LEFT JOIN steps USING (fellow_id) GROUP BY fellow_id)
SELECT * EXCLUDE (inner_gap), greatest(inner_gap, weeks_absent) AS longest_gap,
       CASE WHEN last_week IS NULL THEN 'never' WHEN weeks_absent >= 3 THEN 'absent'
            ELSE 'active' END AS status
FROM fellows
"""

STREAM_SUBMISSION_BURSTS = """
WITH marked AS (
    SELECT fellow_id, response_timestamp AS sent,
           coalesce(sent > lag(sent) OVER (PARTITION BY fellow_id ORDER BY sent)
                           + INTERVAL 10 MINUTE, true) AS opens
    FROM reflection_survey WHERE fellow_id IS NOT NULL AND response_timestamp IS NOT NULL)
SELECT fellow_id, min(sent) AS burst_start, max(sent) AS burst_end, count(*) AS submissions
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY fellow_id ORDER BY sent) AS burst FROM marked)
GROUP BY fellow_id, burst HAVING count(*) >= 2
"""
