"""Audit metrics for a cleaning run: row counts, issues and fingerprints, per table or per file.

Each count covers only the rows that passed the previous step, so quarantined rows, exact duplicates
and other duplicates add up to the total rows dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import sum_or_zero
from rollbook.operators.fingerprints import fingerprint, row_hash
from rollbook.plans.cleaning.rules import TRACE_COLUMNS, Cleaner
from rollbook.schemas import EXTRAS_COLUMN, POSITION_COLUMN
from rollbook.sources.tables import union_all

EXACT_DUPLICATES = "exact_duplicate_rows"
REJECTED_SAMPLE_SIZE = 5


def audit(
    cleaner: Cleaner, raw: DataFrame, cleaned: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare ``raw`` with ``cleaned`` and return one row of metrics per ``group_cols`` group.

    ``cleaned`` is the cleaner's output, including its trace columns. The result has a column for
    each count, plus ``issues_found``, which lists the detected issues in cleaning step order.
    """
    warning_checks = _build_warning_checks(cleaner, cleaned.columns)
    combined = union_all(
        [
            _aggregate_raw_counts(cleaner, raw, group_cols),
            _aggregate_cleaned_counts(cleaned, warning_checks, group_cols),
        ]
    )
    counts = (
        combined.groupBy(*group_cols)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in group_cols
            )
        )
        .fillna(0)
    )

    rows_in, rows_quarantined, distinct_rows, rows_out = map(
        F.col, ("rows_in", "_set_aside", "_versions", "rows_out")
    )
    steps = [
        (cleaner.quarantine_issue, rows_quarantined),
        (EXACT_DUPLICATES, rows_in - rows_quarantined - distinct_rows),
        (cleaner.duplicate_issue, distinct_rows - rows_out),
    ]
    dropped_counts = {name: count for name, count in steps if name}
    issues = [_build_count_issue(name) for name in (*dropped_counts, *warning_checks)]
    if "state" in cleaner.traces:
        issues.insert(len(dropped_counts), _build_state_case_issue())
    return (
        counts.withColumns({"rows_dropped": rows_in - rows_out, **dropped_counts})
        .withColumn("issues_found", F.array_compact(F.array(*issues)))
        .drop("_set_aside", "_versions")
    )


def issues_for_header() -> Column:
    """Return a file's ``issues_found``, omitting phone issues if ``header`` has no phone column."""
    has_phone_column = F.array_contains("header", "phone_number")
    issues = F.filter(
        "issues_found",
        lambda issue: has_phone_column | (issue["issue"] != "unrecognisable_phone"),
    )
    return F.coalesce(issues, F.array())


def get_rejected_sample(
    cleaner: Cleaner, raw: DataFrame, n: int = REJECTED_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``n`` quarantined rows as examples for the data provider."""
    return cleaner.quarantine(raw).orderBy(POSITION_COLUMN).limit(n)


def _get_value_columns(df: DataFrame, group_cols: Sequence[str]) -> list[str]:
    return [
        name
        for name in df.columns
        if name
        not in (POSITION_COLUMN, EXTRAS_COLUMN, *group_cols, *TRACE_COLUMNS.values())
    ]


def _repartition_by_scope(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``group_cols``, if any, so that downstream aggregations share one shuffle.

    Each group is one input file, which is small enough for a single task.
    """
    return df.repartition(*group_cols) if group_cols else df


def _aggregate_raw_counts(
    cleaner: Cleaner, raw: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    # Count duplicates by a 128-bit row hash to avoid shuffling the full table a second time.
    hash_cols = [
        row_hash(_get_value_columns(raw, group_cols), seed).alias(f"hash{seed}")
        for seed in (0, 1)
    ]
    is_rejected = F.col("rejected")
    row_count = F.col("count")
    return (
        _repartition_by_scope(
            raw.select(*group_cols, *hash_cols, cleaner.rejects().alias("rejected")),
            group_cols,
        )
        .groupBy(*group_cols, "hash0", "hash1", is_rejected)
        .count()
        .groupBy(*group_cols)
        .agg(
            sum_or_zero(row_count).alias("rows_in"),
            sum_or_zero(F.when(is_rejected, row_count)).alias("_set_aside"),
            F.count_if(~is_rejected).alias("_versions"),
            fingerprint(F.col("hash0"), row_count).alias("input_fingerprint"),
        )
    )


def _build_warning_checks(
    cleaner: Cleaner, columns: Sequence[str]
) -> dict[str, Column]:
    """Build predicates on cleaned and trace columns for issues that don't cause a row to drop."""
    date_column = cleaner.source.date_column
    available_cols = cleaner.source.types.keys() & columns
    checks = {}
    if "alc_code" in available_cols:
        checks["missing_alc_code"] = F.isnull(TRACE_COLUMNS["alc_code"])
    if date_column:
        checks[f"unparseable_{date_column}"] = F.isnull(date_column)
    if "phone_number" in available_cols:
        checks["unrecognisable_phone"] = F.col("phone_number") == ""
    return checks


def _aggregate_cleaned_counts(
    cleaned: DataFrame, warning_checks: dict[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    metrics = {
        "rows_out": F.count("*"),
        "output_fingerprint": fingerprint(
            row_hash(_get_value_columns(cleaned, group_cols))
        ),
        **{name: F.count_if(condition) for name, condition in warning_checks.items()},
    }
    if TRACE_COLUMNS["state"] in cleaned.columns:
        metrics["states_before"] = F.count_distinct(TRACE_COLUMNS["state"])
        metrics["states_after"] = F.count_distinct("state")
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return (
        _repartition_by_scope(cleaned, group_cols).groupBy(*group_cols).agg(*aggregates)
    )


def _build_issue(name: str, **metrics: Column) -> Column:
    fields = ("count", "before_unique", "after_unique")
    values = (
        metrics.get(field, F.lit(None)).cast("bigint").alias(field) for field in fields
    )
    return F.struct(F.lit(name).alias("issue"), *values)


def _build_count_issue(name: str) -> Column:
    return F.when(F.col(name) > 0, _build_issue(name, count=F.col(name)))


def _build_state_case_issue() -> Column:
    before = F.col("states_before")
    after = F.col("states_after")
    return F.when(
        before != after,
        _build_issue("mixed_case_states", before_unique=before, after_unique=after),
    )
