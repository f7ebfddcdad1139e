"""DuckDB SQL equivalents of the reports."""

from rollbook.functions.sql import (
    ANSWERED_WEEKS,
    LATEST_SUBMISSIONS,
    DATED_SUBMISSIONS,
    DISTINCT_ENGAGEMENTS,
    EARLIEST_ROSTER_ROWS,
    EMPLOYER,
    ENROLMENT_DATE,
    FINITE_SCORE,
    FIRST_RESPONSES,
    FIRST_ROWS,
    IS_KNOWN_CENTRE,
    MEAN_SCORE,
    STATE,
    NORMALISED_PHONE_OR_NULL,
    count_where,
    parse_iso_date,
    rate,
    ratio,
    sum_non_negative,
)

COMPLETED = "completion_status = 'complete'"
CERTIFIED = "certification_status = 'certified'"
LATEST_WEEK = "(SELECT max(week) FROM reflection_survey)"

COMPLETION_FIGURES = f"""
    count(*) AS total_enrolled, {count_where(COMPLETED)} AS total_completed,
    {rate(COMPLETED)} AS completion_rate_pct"""

CERTIFICATION_FIGURES = f"""
    count(*) AS total_enrolled, {count_where(CERTIFIED)} AS total_certified,
    {rate(CERTIFIED)} AS certification_rate_pct"""

ZONE_FIGURES = """
    geopolitical_zone, week_number, sum(sessions_held)::BIGINT AS total_sessions,
    sum(fellows_present)::BIGINT AS total_fellows_present, count(*) AS alcs_reporting"""

CENTRE_ZONES = f"""(
    SELECT alc_code, geopolitical_zone FROM {DATED_SUBMISSIONS}
    QUALIFY row_number() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) = 1)"""

LAST_WEEKS = """(
    SELECT fellow_id, max(week) AS last_week, true AS seen FROM reflection_survey GROUP BY 1)"""

LOWEST_COMPLETION_CENTRES = f"""
SELECT alc_code, geopolitical_zone, {COMPLETION_FIGURES}
FROM {EARLIEST_ROSTER_ROWS} LEFT JOIN {CENTRE_ZONES} USING (alc_code)
WHERE cohort_number = 4 AND {IS_KNOWN_CENTRE}
GROUP BY alc_code, geopolitical_zone HAVING count(*) >= 3
ORDER BY completion_rate_pct, alc_code LIMIT 10
"""

CERTIFICATION_RANKING = f"""
SELECT *,
       rank() OVER (PARTITION BY state ORDER BY certification_rate_pct DESC) AS rank_within_state,
       rank() OVER (ORDER BY certification_rate_pct DESC) AS overall_rank
FROM (SELECT upper(trim(state, ' ')) AS state, track, {CERTIFICATION_FIGURES}
      FROM {EARLIEST_ROSTER_ROWS} GROUP BY 1, 2 HAVING count(*) >= 2)
ORDER BY certification_rate_pct DESC, state NULLS FIRST, track NULLS FIRST
"""

COMPLETION_LEAGUE = f"""
WITH rates AS (
    SELECT cohort_number, alc_code, {COMPLETION_FIGURES}
    FROM {EARLIEST_ROSTER_ROWS} WHERE cohort_number IS NOT NULL AND {IS_KNOWN_CENTRE}
    GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT r.*,
       rank() OVER (
           PARTITION BY r.cohort_number ORDER BY r.completion_rate_pct DESC) AS rank_in_cohort,
       rank() OVER (ORDER BY r.completion_rate_pct DESC) AS overall_rank,
       p.completion_rate_pct AS previous_rate_pct
FROM rates r LEFT JOIN rates p ON p.alc_code = r.alc_code AND p.cohort_number = r.cohort_number - 1
"""

ABSENT_FELLOWS = f"""
SELECT fellow_id, alc_code, track, last_week AS last_recorded_week,
       {LATEST_WEEK} - coalesce(last_week, 0) AS weeks_absent
FROM {EARLIEST_ROSTER_ROWS} LEFT JOIN {LAST_WEEKS} USING (fellow_id)
WHERE seen IS NULL OR {LATEST_WEEK} - last_week >= 3
ORDER BY weeks_absent DESC, fellow_id
"""

ABSENCE_STREAKS = f"""
WITH missed AS (
    SELECT fellow_id, unnest(generate_series(1, {LATEST_WEEK}))::INT AS week FROM {FIRST_ROWS}
    EXCEPT SELECT fellow_id, week FROM reflection_survey)
SELECT fellow_id, min(week) AS gap_start_week, max(week) AS gap_end_week,
       count(*)::INT AS weeks_absent
FROM (SELECT *, week - row_number() OVER (PARTITION BY fellow_id ORDER BY week) AS run FROM missed)
GROUP BY fellow_id, run HAVING count(*) >= 3
"""

AT_RISK_FELLOWS = f"""
SELECT fellow_id, alc_code, state, track, cohort_number, {ENROLMENT_DATE} AS enrollment_date,
       last_survey_week, avg_survey_score, 'AT-RISK' AS risk_flag
FROM {EARLIEST_ROSTER_ROWS} LEFT JOIN (
    SELECT fellow_id, max(week) AS last_survey_week, {MEAN_SCORE} AS avg_survey_score
    FROM {FIRST_RESPONSES} GROUP BY fellow_id) USING (fellow_id)
WHERE completion_status = 'incomplete' AND {ENROLMENT_DATE} < DATE '2024-02-18'
  AND coalesce(last_survey_week < 11, true)
ORDER BY avg_survey_score NULLS FIRST, fellow_id
"""

AT_RISK_CALL_LIST = f"""
WITH given AS (
    SELECT fellow_id, arg_max(phone, ingest_seq) AS given
    FROM (SELECT *, {NORMALISED_PHONE_OR_NULL} AS phone FROM reflection_survey)
    WHERE phone IS NOT NULL GROUP BY fellow_id)
SELECT fellow_id, alc_code, last_week AS last_survey_week, coalesce(given, {NORMALISED_PHONE_OR_NULL}) AS phone,
       row_number() OVER (
           PARTITION BY alc_code ORDER BY last_week DESC NULLS LAST, fellow_id) AS call_order
FROM {FIRST_ROWS} LEFT JOIN {LAST_WEEKS} USING (fellow_id) LEFT JOIN given USING (fellow_id)
WHERE completion_status = 'incomplete'
  AND {ENROLMENT_DATE} < (SELECT max(response_timestamp)::DATE - 70 FROM reflection_survey)
  AND {LATEST_WEEK} IS NOT NULL AND coalesce(last_week < {LATEST_WEEK} - 1, true)
"""

AT_RISK_BACKTEST = f"""
WITH replay AS (
    SELECT fellow_id, completion_status = 'incomplete' AS incomplete, {ENROLMENT_DATE} AS enrolled,
           unnest(range(2, 13))::INT AS week
    FROM {FIRST_ROWS} WHERE completion_status IN ('complete', 'incomplete')),
verdicts AS (
    SELECT week, incomplete, enrolled < DATE '2024-02-04' + 7 * week - 70 AND NOT EXISTS (
        SELECT 1 FROM {ANSWERED_WEEKS} a
        WHERE a.fellow_id = replay.fellow_id AND replay.week - a.week IN (0, 1)) AS hit
    FROM replay WHERE enrolled IS NOT NULL)
SELECT *, caught / nullif(flagged, 0) AS precision_rate,
       caught / nullif(caught + missed, 0) AS recall_rate
FROM (SELECT week, DATE '2024-02-04' + 7 * week AS as_of, {count_where("hit")} AS flagged,
             {count_where("hit AND incomplete")} AS caught,
             {count_where("NOT hit AND incomplete")} AS missed
      FROM (SELECT unnest(range(2, 13))::INT AS week) LEFT JOIN verdicts USING (week) GROUP BY week)
"""

ATTENDANCE_TREND = f"""
SELECT {ZONE_FIGURES},
       {ratio("sum(fellows_present)", "sum(sessions_held)")} AS avg_fellows_per_session
FROM {DATED_SUBMISSIONS} WHERE week_number >= (SELECT max(week_number) - 7 FROM {DATED_SUBMISSIONS})
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

ATTENDANCE_DROP_ALERTS = f"""
WITH weekly AS (
    SELECT alc_code, week_number, sum(fellows_present)::BIGINT AS present
    FROM {LATEST_SUBMISSIONS} WHERE fellows_present >= 0 GROUP BY ALL)
SELECT w.*, avg(b.present) AS baseline, count(*)::INT AS baseline_weeks,
       1 - w.present / avg(b.present) AS drop_share
FROM weekly w JOIN weekly b
  ON b.alc_code = w.alc_code AND w.week_number - b.week_number BETWEEN 1 AND 3
GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND 2 * count(*) * w.present < sum(b.present)
"""

MISSING_LOG_WEEKS = f"""
WITH sent AS (
    SELECT alc_code, week_number, facilitator_name FROM {LATEST_SUBMISSIONS}
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY alc_code, week_number)),
owed AS (
    SELECT alc_code, unnest(generate_series(1, (SELECT max(week_number) FROM sent)))::INT AS week
    FROM (SELECT alc_code FROM fellows_cohort UNION SELECT alc_code FROM alc_weekly_log)
    WHERE {IS_KNOWN_CENTRE}
    EXCEPT SELECT alc_code, week_number FROM sent),
gaps AS (
    SELECT alc_code, week, max(week_number) FILTER (week_number < week) AS previous_week,
           {count_where("week_number > week")} > 0 AS resumed
    FROM owed LEFT JOIN sent USING (alc_code) GROUP BY alc_code, week)
SELECT g.alc_code, week,
       CASE WHEN previous_week IS NULL THEN if(resumed, 'not_started', 'never_reported')
            ELSE if(resumed, 'skipped', 'stopped') END AS gap_kind,
       previous_week, facilitator_name
FROM gaps g LEFT JOIN sent s ON s.alc_code = g.alc_code AND s.week_number = g.previous_week
"""

ATTENDANCE_RECONCILIATION = f"""
WITH fellows AS (SELECT fellow_id, alc_code FROM {FIRST_ROWS} WHERE {IS_KNOWN_CENTRE}),
answered AS (
    SELECT alc_code, week, count(*) AS answers
    FROM fellows JOIN {ANSWERED_WEEKS} USING (fellow_id) GROUP BY ALL),
logged AS (
    SELECT alc_code, week_number AS week, count(*) AS log_rows,
           sum(fellows_present) FILTER (fellows_present >= 0)::BIGINT AS present
    FROM {LATEST_SUBMISSIONS} GROUP BY 1, 2)
SELECT alc_code, week, coalesce(size, 0) AS enrolled, coalesce(answers, 0) AS respondents, present,
       CASE WHEN log_rows IS NULL THEN 'not_logged' WHEN present IS NULL THEN 'no_count'
            WHEN present > enrolled THEN 'above_enrolment'
            WHEN present < respondents THEN 'below_respondents' ELSE 'ok' END AS finding
FROM (SELECT * FROM answered FULL JOIN logged USING (alc_code, week))
LEFT JOIN (SELECT alc_code, count(*) AS size FROM fellows GROUP BY ALL) USING (alc_code)
"""

FELLOW_ACTIVITY_SUMMARY = f"""
SELECT fellow_id, coalesce(sum(submissions), 0)::BIGINT AS submissions,
       count(submissions) > 0 AS has_responded, count(week) AS weeks_answered,
       min(week) AS first_week, max(week) AS last_week, avg({FINITE_SCORE}) AS avg_survey_score,
       CASE WHEN regr_count({FINITE_SCORE}, week) > 1
            THEN regr_slope({FINITE_SCORE}, week) END AS score_slope
FROM {FIRST_ROWS} LEFT JOIN {FIRST_RESPONSES} USING (fellow_id) GROUP BY fellow_id
"""

WEEKLY_RETENTION = f"""
WITH grid AS (
    SELECT cohort_number, track, weeks, unnest(range(1, 13))::INT AS week
    FROM {FIRST_ROWS} LEFT JOIN (
        SELECT fellow_id, list(week) AS weeks FROM {ANSWERED_WEEKS} GROUP BY ALL) USING (fellow_id))
SELECT cohort_number, track, week, count(*) AS enrolled,
       {count_where("week IN weeks")} AS answered,
       {count_where("list_max(weeks) >= week")} AS retained,
       {count_where("week IN weeks AND week - 1 NOT IN weeks AND list_min(weeks) < week")}
           AS came_back,
       {count_where("list_max(weeks) >= week")} / count(*) AS retention_rate
FROM grid GROUP BY 1, 2, 3
"""

COHORT_FUNNEL = f"""
SELECT ['cohort_track', 'cohort', 'track', 'all'][1 + grouping(cohort_number, track)] AS grouped_by,
       cohort_number, track, count(*) AS enrolled, count(seen) AS responded,
       {count_where(f"seen AND {COMPLETED}")} AS completed,
       {count_where(f"seen AND {COMPLETED} AND {CERTIFIED}")} AS certified,
       {count_where(f"(seen AND {COMPLETED}) IS NOT TRUE AND {CERTIFIED}")} AS certified_otherwise
FROM {FIRST_ROWS} LEFT JOIN {LAST_WEEKS} USING (fellow_id) GROUP BY CUBE (cohort_number, track)
"""

EMPLOYER_REFERRAL_TREND = f"""
WITH dated AS (
    SELECT sector, {EMPLOYER} AS employer, fellows_referred,
           date_trunc('month', {parse_iso_date("engagement_date")})::DATE AS month_start
    FROM {DISTINCT_ENGAGEMENTS}),
months AS (
    SELECT sector, month_start, count(*) AS engagements, count(DISTINCT employer) AS employers,
           count(DISTINCT employer) FILTER (month_start = debut) AS new_employers,
           {sum_non_negative("fellows_referred")} AS referrals
    FROM (SELECT *, min(month_start) OVER (PARTITION BY sector, employer) AS debut FROM dated)
    WHERE month_start IS NOT NULL GROUP BY 1, 2)
SELECT *,
       sum(referrals) OVER (PARTITION BY sector ORDER BY month_start)::BIGINT AS referrals_to_date
FROM months
"""

TOP_EMPLOYERS_BY_ZONE = f"""
SELECT geopolitical_zone,
       row_number() OVER (
           PARTITION BY geopolitical_zone ORDER BY referrals DESC, employer)::INT AS place,
       employer, referrals, centres,
       referrals / sum(referrals) OVER (PARTITION BY geopolitical_zone) AS zone_share
FROM (SELECT geopolitical_zone, {EMPLOYER} AS employer, sum(fellows_referred)::BIGINT AS referrals,
             count(DISTINCT alc_code) FILTER ({IS_KNOWN_CENTRE}) AS centres
      FROM {DISTINCT_ENGAGEMENTS} WHERE fellows_referred > 0 GROUP BY 1, 2)
WHERE geopolitical_zone IS NOT NULL AND employer IS NOT NULL QUALIFY place <= 10
"""

CENTRE_SCORECARD = f"""
WITH outcomes AS (
    SELECT alc_code, count(*) AS enrolled, {count_where(COMPLETED)} AS completed,
           {count_where(CERTIFIED)} AS certified,
           coalesce(sum(weeks), 0) / (12 * count(*)) AS response_rate
    FROM {FIRST_ROWS} LEFT JOIN (
        SELECT fellow_id, count(*) AS weeks FROM {ANSWERED_WEEKS} GROUP BY ALL) USING (fellow_id)
    WHERE {IS_KNOWN_CENTRE} GROUP BY alc_code),
logged AS (
    SELECT alc_code, count(DISTINCT week_number) AS weeks, {sum_non_negative("sessions_held")} AS held
    FROM {LATEST_SUBMISSIONS} GROUP BY alc_code),
met AS (
    SELECT alc_code, count(*) AS meetings, {sum_non_negative("fellows_referred")} AS referred
    FROM {DISTINCT_ENGAGEMENTS} GROUP BY alc_code)
SELECT outcomes.*, coalesce(weeks, 0) AS weeks_logged, coalesce(held, 0) AS sessions,
       coalesce(meetings, 0) AS engagements, coalesce(referred, 0) AS referrals,
       referrals / nullif(certified, 0) AS referrals_per_certified
FROM outcomes LEFT JOIN logged USING (alc_code) LEFT JOIN met USING (alc_code)
"""

WEEKLY_REPORT_RUN = f"""
WITH fellows AS (SELECT * FROM {FIRST_ROWS} LEFT JOIN {LAST_WEEKS} USING (fellow_id)),
     sent AS (SELECT * FROM {DATED_SUBMISSIONS} WHERE week_number BETWEEN 1 AND 12)
SELECT 'lowest_completion_centres' AS report, least(count(*), 10) AS report_rows FROM (
    SELECT 1 FROM fellows WHERE cohort_number = 4 AND {IS_KNOWN_CENTRE}
    GROUP BY alc_code HAVING count(*) >= 3)
UNION ALL SELECT 'absent_fellows', count(*) FROM fellows
    WHERE seen IS NULL OR {LATEST_WEEK} - last_week >= 3
UNION ALL SELECT 'attendance_trend', count(DISTINCT (geopolitical_zone, week_number)) FROM sent
    WHERE week_number >= (SELECT max(week_number) - 7 FROM sent)
UNION ALL SELECT 'certification_ranking', count(*) FROM (
    SELECT upper({STATE}), track FROM fellows GROUP BY 1, 2 HAVING count(*) >= 2)
UNION ALL SELECT 'at_risk_fellows', count(*) FROM fellows
    WHERE completion_status = 'incomplete' AND {ENROLMENT_DATE} < DATE '2024-02-18'
      AND coalesce(last_week < 11, true)
"""
