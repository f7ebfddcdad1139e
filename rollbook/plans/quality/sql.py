"""DuckDB SQL equivalents of the data-quality checks."""

from rollbook.functions.sql import (
    COMPACT_PHONE,
    DATED_SUBMISSIONS,
    EARLIEST_ROSTER_ROWS,
    ID_ERROR_TYPE,
    IS_KNOWN_CENTRE,
    STATE,
    VALID_ID,
    count_where,
    strip,
)
from rollbook.schemas import ROSTER, SOURCES

QUARANTINE_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, ingest_seq, fellow_id, {ID_ERROR_TYPE} AS reason,
           CASE WHEN reason IN ('padded', 'wrong_case')
                THEN upper({strip("fellow_id")}) END AS suggested_id
    FROM {table} WHERE {VALID_ID} IS NOT TRUE"""
    for table in ("fellows_cohort", "reflection_survey")
)

_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ROSTER.data_columns
)

DUPLICATE_ID_CONFLICTS = f"""
SELECT fellow_id, count(*) AS row_count,
       count(DISTINCT ({", ".join(ROSTER.data_columns)})) AS versions,
       concat_ws(',', {_CONFLICTING_COLUMNS_SQL}) AS differing_columns,
       min(ingest_seq) AS first_seq, earliest_seq, min(ingest_seq) = earliest_seq AS rules_agree
FROM fellows_cohort
JOIN (SELECT fellow_id, ingest_seq AS earliest_seq FROM {EARLIEST_ROSTER_ROWS}) USING (fellow_id)
GROUP BY fellow_id, earliest_seq HAVING versions > 1
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_name, {key} AS orphan_key, count(*) AS row_count,
           min(ingest_seq) AS first_seq
    FROM {child_table} ANTI JOIN {parent_table} USING ({key})
    WHERE {IS_KNOWN_CENTRE if key == "alc_code" else "fellow_id IS NOT NULL"} GROUP BY {key}"""
    for check, child_table, parent_table, key in (
        (
            "survey_fellow_not_on_roster",
            "reflection_survey",
            "fellows_cohort",
            "fellow_id",
        ),
        ("roster_centre_not_in_log", "fellows_cohort", "alc_weekly_log", "alc_code"),
        ("log_centre_not_on_roster", "alc_weekly_log", "fellows_cohort", "alc_code"),
        (
            "engagement_centre_not_on_roster",
            "employer_engagement",
            "fellows_cohort",
            "alc_code",
        ),
    )
)

CENTRE_ZONE_LOOKUP = f"""
WITH earliest AS (
    SELECT alc_code, week_number AS first_week, geopolitical_zone FROM {DATED_SUBMISSIONS}
    QUALIFY row_number() OVER (PARTITION BY alc_code ORDER BY week_number, ingest_seq) = 1),
votes AS (
    SELECT alc_code, count(*) AS zones, first(zone ORDER BY votes DESC, zone) AS majority_zone
    FROM (SELECT alc_code, geopolitical_zone AS zone, count(*) AS votes
          FROM {DATED_SUBMISSIONS} WHERE geopolitical_zone IS NOT NULL GROUP BY ALL)
    GROUP BY alc_code)
SELECT earliest.*, coalesce(zones, 0) AS zones_seen, majority_zone,
       geopolitical_zone IS DISTINCT FROM majority_zone AS disputed
FROM earliest LEFT JOIN votes USING (alc_code)
"""

STATE_SPELLINGS = f"""
SELECT *, count(*) OVER (PARTITION BY state) AS spellings FROM (
    SELECT state AS raw_state, any_value({STATE}) AS state,
           {count_where("origin = 1")} AS roster_rows, {count_where("origin = 2")} AS log_rows,
           {count_where("origin = 3")} AS engagement_rows
    FROM (SELECT state, 1 AS origin FROM fellows_cohort
          UNION ALL SELECT state, 2 FROM alc_weekly_log
          UNION ALL SELECT state, 3 FROM employer_engagement)
    WHERE state IS NOT NULL GROUP BY 1)
"""

COERCE_DATES = f"""
WITH raw AS (
    SELECT 'fellows_cohort' AS source_table, ingest_seq, enrollment_date AS raw_date
    FROM fellows_cohort
    UNION ALL SELECT 'employer_engagement', ingest_seq, engagement_date FROM employer_engagement),
shaped AS (
    SELECT *, {strip("raw_date")} AS bare,
           CASE regexp_replace(regexp_replace(bare, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g')
               WHEN '9999-99-99' THEN 'iso' WHEN '9999-99-99 99:99:99' THEN 'iso_time'
               WHEN '9999/99/99' THEN 'year_first' WHEN '99/99/9999' THEN 'day_first'
               WHEN '99-AAA-9999' THEN 'month_name' END AS shape,
           try_strptime(
               bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%Y/%m/%d', '%d-%b-%Y']
           ) AS moment
    FROM raw)
SELECT source_table, ingest_seq, raw_date,
       CASE WHEN shape IS NOT NULL AND year(moment) > 0 THEN moment::DATE END AS parsed_date,
       CASE WHEN parsed_date IS NOT NULL THEN shape
            WHEN bare <> '' THEN 'unparseable' ELSE 'missing' END AS layout
FROM shaped
"""

STANDARDISE_PHONES = f"""
SELECT ingest_seq,
       CASE WHEN digits SIMILAR TO '234[0-9]{{10}}' THEN 1
            WHEN digits SIMILAR TO '[+]234[0-9]{{10}}' THEN 2
            WHEN digits SIMILAR TO '00234[0-9]{{10}}' THEN 3
            WHEN digits SIMILAR TO '0?0?[789][0-9]{{9}}' THEN 16 - length(digits)::INT
            ELSE 7 END AS rule_no,
       if(rule_no = 7, '', '234' || right(digits, 10)) AS phone,
       if(rule_no = 4, '234' || right(digits, 9), phone) AS legacy_phone
FROM (SELECT ingest_seq, {COMPACT_PHONE} AS digits FROM reflection_survey)
"""

OUT_OF_RANGE_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, ingest_seq, '{column}' AS column_name, {column} AS bad_value,
           CASE WHEN {column} IS NULL THEN 'missing'
                WHEN {column} = 99 AND '{column}' LIKE 'week%' THEN 'placeholder'
                WHEN {column} < {min_value} THEN 'too_low'
                WHEN {column} > {max_value} THEN 'too_high' END AS violation
    FROM {table} WHERE violation IS NOT NULL"""
    for table, column, min_value, max_value in (
        ("fellows_cohort", "cohort_number", 1, 4),
        ("alc_weekly_log", "week_number", 1, 12),
        ("alc_weekly_log", "fellows_present", 0, "NULL"),
        ("alc_weekly_log", "sessions_held", 0, "NULL"),
        ("reflection_survey", "week", 1, 12),
        ("employer_engagement", "fellows_referred", 0, "NULL"),
    )
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count,
           {count_where(f"{strip('v::VARCHAR')} = ''")} AS blank_count,
           count(DISTINCT v) AS distinct_count, coalesce(max(n), 0) AS top_count,
           first(v::VARCHAR ORDER BY n DESC, v) FILTER (typeof(v) = 'VARCHAR') AS top_text
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS n FROM {table})"""
    for table, source in SOURCES.items()
    for column in source.data_columns
)

SURVEY_LATE_ARRIVALS = f"""
SELECT week, count(*) AS responses, {count_where("late > 3600")} AS over_an_hour,
       {count_where("late > 86400")} AS over_a_day, {count_where("late > 604800")} AS over_a_week,
       max(late) AS max_lateness_seconds
FROM (SELECT week, (epoch_us(max(response_timestamp) OVER (ORDER BY ingest_seq))
                    - epoch_us(response_timestamp)) // 1000000 AS late
      FROM reflection_survey WHERE response_timestamp IS NOT NULL)
GROUP BY week
"""


def _json_field_sql(name: str, dtype: str, json_column: str = "log") -> str:
    json_types = {
        "VARCHAR": "VARCHAR",
        "BIGINT": "U?BIGINT",
        "DOUBLE": "U?BIGINT|DOUBLE",
    }[dtype]
    return f"""
    CASE WHEN json_type({json_column}, '$.{name}') SIMILAR TO '{json_types}'
    THEN try_cast(json_extract_string({json_column}, '$.{name}') AS {dtype}) END"""


def _field_by_layout_sql(
    script_field: str, batch_field: str, dtype: str = "VARCHAR"
) -> str:
    return f"if(layout = 'script', {_json_field_sql(script_field, dtype)}, {_json_field_sql(batch_field, dtype)})"


_RUNS = f"""(
    WITH parsed AS (
        SELECT DISTINCT log_id, CASE WHEN json_valid(log_json) THEN log_json END AS text
        FROM run_logs),
    sorted AS (
        SELECT log_id,
               CASE WHEN json_type(text, '$.run_timestamp_utc') <> 'NULL' THEN 'script'
                    WHEN json_type(text, '$.timestamp_utc') <> 'NULL' THEN 'batch'
                    ELSE 'unreadable' END AS layout,
               CASE WHEN layout <> 'unreadable' THEN text END AS log
        FROM parsed)
    SELECT log_id, layout,
           make_timestamp(epoch_us(try_cast(
               {_field_by_layout_sql("run_timestamp_utc", "timestamp_utc")} AS TIMESTAMPTZ))) AS run_time_utc,
           {_field_by_layout_sql("input_path", "input_file")} AS input_file,
           {_field_by_layout_sql("input_md5", "input_hash_md5")} AS input_md5,
           lower({_json_field_sql("status", "VARCHAR")}) AS status,
           {_json_field_sql("rows_in", "BIGINT")} AS rows_in, {_json_field_sql("rows_out", "BIGINT")} AS rows_out,
           rows_in - rows_out AS rows_dropped,
           CASE WHEN json_type(log, '$.issues_found') = 'ARRAY'
                THEN json_array_length(log, '$.issues_found')::INT END AS issue_count,
           {_field_by_layout_sql("processing_time_seconds", "processing_time_s", "DOUBLE")} AS seconds,
           {_json_field_sql("error", "VARCHAR")} AS error,
           json_extract(log, '$.issues_found[*]') AS issues
    FROM sorted)"""

RUN_LOG_AUDIT = f"SELECT * EXCLUDE (issues) FROM {_RUNS}"

RUN_ISSUE_TREND = f"""
WITH used AS (
    SELECT *, date_trunc('week', run_time_utc)::DATE AS week_start FROM {_RUNS}
    WHERE layout = 'script' AND status = 'success'),
named AS (
    SELECT week_start, {_json_field_sql("issue", "VARCHAR", "entry")} AS issue,
           count(DISTINCT log_id) AS runs_affected,
           sum({_json_field_sql("count", "BIGINT", "entry")})::BIGINT AS rows_affected
    FROM (SELECT log_id, week_start, unnest(issues) AS entry FROM used) GROUP BY 1, 2)
SELECT *, rows_affected / nullif(rows_in, 0) AS affected_share
FROM named JOIN (
    SELECT week_start, count(*) AS runs, sum(rows_in)::BIGINT AS rows_in FROM used GROUP BY 1
) USING (week_start)
WHERE issue IS NOT NULL
"""
