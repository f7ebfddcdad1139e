"""DuckDB reference queries for the roster merge jobs."""

from rollbook.functions.sql import FIRST_ROWS, VALID_ID

_PLACEMENT_COLUMNS = (
    "alc_code, cohort_number, track, completion_status, certification_status"
)
_VERSIONED_COLUMNS = "alc_code, track, completion_status, certification_status"

_RECORDS = f"""(
    SELECT *, false AS is_update FROM {FIRST_ROWS}
    UNION ALL BY NAME SELECT *, true AS is_update FROM roster_updates WHERE {VALID_ID})"""

ROSTER_UPSERT = f"""
SELECT fellow_id, {_PLACEMENT_COLUMNS}, export_date,
       CASE WHEN first(is_update) OVER in_time THEN 'inserted'
            WHEN first(({_PLACEMENT_COLUMNS})) OVER in_time IS DISTINCT FROM ({_PLACEMENT_COLUMNS}) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM {_RECORDS}
WINDOW in_time AS (PARTITION BY fellow_id ORDER BY is_update, export_date NULLS FIRST, ingest_seq)
QUALIFY lead(fellow_id) OVER in_time IS NULL
"""

ROSTER_STATUS_HISTORY = f"""
WITH daily AS (
    SELECT * FROM {_RECORDS} WHERE export_date IS NOT NULL OR NOT is_update
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY fellow_id, export_date)),
changes AS (
    SELECT * FROM daily
    QUALIFY lag(({_VERSIONED_COLUMNS})) OVER (PARTITION BY fellow_id ORDER BY export_date NULLS FIRST)
        IS DISTINCT FROM ({_VERSIONED_COLUMNS}))
SELECT fellow_id, (row_number() OVER in_time)::INT AS version_no, {_VERSIONED_COLUMNS},
       export_date AS valid_from, lead(export_date) OVER in_time AS valid_to,
       lead(export_date) OVER in_time IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY fellow_id ORDER BY export_date NULLS FIRST)
"""
