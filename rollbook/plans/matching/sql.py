"""DuckDB reference queries for the matching jobs. They compare all pairs, so keep tables small."""

from rollbook.functions.sql import (
    FIRST_ROWS,
    IS_KNOWN_CENTRE,
    STATE,
    NORMALISED_PHONE_OR_NULL,
    VALID_ID,
    strip,
)


def _edit_distance_sql(a: str, b: str) -> str:
    """Build SQL for the Levenshtein distance in code points.

    DuckDB counts bytes, so multi-byte characters are first mapped to single-byte placeholders.
    """
    non_ascii = f"regexp_replace({a} || {b}, '[[:ascii:]]', '', 'g')"
    distinct_chars = f"list_sort(list_distinct(string_split({non_ascii}, '')))"
    from_chars = f"coalesce(array_to_string({distinct_chars}, ''), '')"
    to_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 32)], '')"
    return f"""
    CASE WHEN {a} = {b} THEN 0
    WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b})
    ELSE levenshtein(translate({a}, {from_chars}, {to_chars}), translate({b}, {from_chars}, {to_chars}))
    END::INT"""


RECOVER_RESPONSE_IDS = f"""
WITH fellows AS (SELECT fellow_id, {NORMALISED_PHONE_OR_NULL} AS phone FROM {FIRST_ROWS}),
strays AS (
    SELECT ingest_seq, fellow_id AS given_id, {NORMALISED_PHONE_OR_NULL} AS phone FROM reflection_survey
    ANTI JOIN (SELECT * FROM fellows WHERE fellow_id <> 'PRG-F00000001') USING (fellow_id))
SELECT ingest_seq, given_id, count(fellow_id) AS candidates,
       CASE WHEN count(fellow_id) = 1 THEN min(fellow_id) END AS recovered_id,
       CASE WHEN phone IS NULL THEN 'no_phone'
            ELSE ['no_match', 'recovered', 'ambiguous'][least(count(fellow_id), 2) + 1]
       END AS outcome
FROM strays LEFT JOIN fellows USING (phone) GROUP BY ingest_seq, given_id, phone
"""

SHARED_CONTACT_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT DISTINCT fellow_id, unnest([
        {NORMALISED_PHONE_OR_NULL}, CASE WHEN email LIKE '%@%' THEN lower({strip("email")}) END]) AS contact
    FROM reflection_survey WHERE {VALID_ID}),
personal AS (
    SELECT * FROM contacts WHERE contact IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY fellow_id) <= 10
        AND count(*) OVER (PARTITION BY contact) <= 10),
links AS (
    SELECT DISTINCT a.fellow_id AS a, b.fellow_id AS b
    FROM personal a JOIN personal b USING (contact) WHERE a.fellow_id <> b.fellow_id),
reach AS (
    SELECT a, b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS fellow_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
"""

STATE_TYPO_REPAIR = f"""
WITH states AS (
    SELECT * FROM (
        SELECT {STATE} AS state, count(*) AS row_count
        FROM (SELECT state FROM fellows_cohort UNION ALL SELECT state FROM alc_weekly_log
              UNION ALL SELECT state FROM employer_engagement)
        GROUP BY 1)
    WHERE state <> ''),
pairs AS (
    SELECT a.state, b.state AS suggested_state, b.row_count AS weight,
           {_edit_distance_sql("a.state", "b.state")} AS edits
    FROM states a JOIN states b ON b.row_count >= 10 * a.row_count)
SELECT state, row_count, suggested_state, edits
FROM states LEFT JOIN (SELECT * FROM pairs WHERE edits <= 2) USING (state)
QUALIFY row_number() OVER (PARTITION BY state ORDER BY edits, weight DESC, suggested_state) = 1
"""

SIMILAR_FELLOW_PAIRS = rf"""
WITH named AS (
    SELECT fellow_id, alc_code,
           nullif(regexp_replace(lower(first_name), '\PL', '', 'g'), '') || ' '
               || nullif(regexp_replace(lower(last_name), '\PL', '', 'g'), '') AS name
    FROM {FIRST_ROWS} WHERE {IS_KNOWN_CENTRE})
SELECT a.fellow_id AS fellow_id_a, b.fellow_id AS fellow_id_b, alc_code,
       CASE WHEN abs(length(a.name) - length(b.name)) <= 1
            THEN {_edit_distance_sql("a.name", "b.name")} END AS edits
FROM named a JOIN named b USING (alc_code) WHERE a.fellow_id < b.fellow_id AND edits <= 1
"""

EMPLOYER_NAME_GROUPS = rf"""
WITH RECURSIVE spelled AS (
    SELECT employer_name, count(*) AS name_rows,
           regexp_replace(lower(employer_name), '[^\pL\p{{Nd}}]', '', 'g') AS name_key
    FROM employer_engagement GROUP BY employer_name),
keys AS (SELECT DISTINCT name_key AS k FROM spelled WHERE name_key <> ''),
links AS (
    SELECT a.k AS a, b.k AS b FROM keys a JOIN keys b ON abs(length(a.k) - length(b.k)) <= 1
    WHERE least(length(a.k), length(b.k)) >= 8 AND {_edit_distance_sql("a.k", "b.k")} = 1),
reach AS (
    SELECT k AS a, k AS b FROM keys
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT employer_name, name_rows,
       first(employer_name) OVER (PARTITION BY root ORDER BY name_rows DESC, employer_name)
           AS canonical_name,
       count(*) OVER (PARTITION BY root) AS group_names,
       sum(name_rows) OVER (PARTITION BY root)::BIGINT AS group_rows
FROM spelled JOIN (SELECT a AS name_key, min(b) AS root FROM reach GROUP BY a) USING (name_key)
"""
