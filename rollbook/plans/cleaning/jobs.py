"""Cleaning jobs that read an input path and write to an output directory.

Each run writes ``<source>_cleaned.csv`` and ``<source>_quarantine.csv``, both directories of CSV
files with headers, and appends a record to ``run_logs``. Reruns are idempotent apart from the extra
log record. Row order is preserved when the input fits in a single output file.
"""

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.cleaning.audit import audit, get_rejected_sample
from rollbook.plans.cleaning.rules import (
    CLEANERS,
    EARLIEST_ENROLMENT_CLEANER,
    Cleaner,
    drop_trace_columns,
)
from rollbook.schemas import (
    ENGAGEMENTS,
    POSITION_COLUMN,
    ROSTER,
    SURVEY,
    WEEKLY_LOG,
    InputError,
)
from rollbook.sources import filesystem
from rollbook.sources.content_index import ContentIndex
from rollbook.sources.csv_files import export_csv, export_path
from rollbook.sources.inputs import Input, file_md5, read_input
from rollbook.sources.run_log import STATUS_SKIPPED, log_folder, logged_run
from rollbook.sources.tables import table_path
from rollbook.workspace import StagingArea, new_staging_path, run_concurrently, stage

_ROSTER_AUDIT_SCHEMA = (
    "status string, rows_in bigint, rows_out bigint, rows_dropped bigint, "
    "malformed_fellow_id bigint, first_bad_rows string, exact_duplicate_rows bigint, "
    "duplicate_fellow_id bigint, states_before bigint, states_after bigint, "
    "missing_alc_code bigint, unparseable_enrollment_date bigint, unrecognisable_phone bigint"
)


@dataclass(frozen=True)
class CleaningRun:
    """The result of a run: the typed output rows, with their positions, and the log record.

    ``rows`` is ``None`` if the run was skipped.
    """

    rows: DataFrame | None
    log: dict


def run_cleaning(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    cleaner: Cleaner | None = None,
    *,
    any_date_layout: bool = False,
    skip_repeats: bool = False,
) -> CleaningRun:
    """Clean one input. If ``cleaner`` is omitted, infer the default one from the input's columns.

    A missing or corrupt input, a missing required column or a null position is logged as an error
    and raises ``InputError`` before any output is written. With ``skip_repeats``, content hashes
    are recorded in the output directory's index, and inputs already indexed are logged and skipped.
    """
    index = ContentIndex(spark, output_dir)
    with logged_run(
        spark, "clean", input_path, output_dir
    ) as log, StagingArea() as staging:
        if md5 := file_md5(spark, input_path):
            log["input_md5"] = md5
        get_input = cache(
            lambda: read_input(spark, input_path, staging, cleaner and cleaner.source)
        )
        if skip_repeats and index.holds(digest := md5 or get_input().digest()):
            log["status"] = STATUS_SKIPPED
            return CleaningRun(None, log)
        cleaner = cleaner or CLEANERS[get_input().source.name]
        if any_date_layout:
            cleaner = replace(cleaner, any_date_layout=True)
        cleaned = _clean_and_export(get_input(), cleaner, output_dir, log)
        if skip_repeats:
            index.add(digest)
    return CleaningRun(cleaned, log)


def _clean_and_export(
    input_data: Input, cleaner: Cleaner, output_dir: str, log: dict
) -> DataFrame:
    """Export the cleaned and quarantined rows, update the log, and return the cleaned rows."""
    source = input_data.source
    raw = input_data.rows
    spark = input_data.rows.sparkSession
    cleaned_name = f"{source.name}_cleaned"
    quarantine_name = f"{source.name}_quarantine"
    for name in (cleaned_name, quarantine_name):
        if filesystem.is_within_folder(
            spark, log["input_path"], export_path(output_dir, name)
        ):
            raise InputError(
                "This run would replace its input. Choose another output folder."
            )
    if (
        not input_data.was_numbered
        and not raw.filter(F.isnull(POSITION_COLUMN)).isEmpty()
    ):
        raise InputError(
            f"Some rows have no whole number as {POSITION_COLUMN}. Fill it in or leave it out."
        )

    traced, rejected_positions, type_error_count = run_concurrently(
        spark,
        [
            lambda: stage(
                cleaner.traced(raw).sortWithinPartitions(POSITION_COLUMN), "cleaned"
            ),
            lambda: _set_aside(cleaner, raw, output_dir, quarantine_name),
            lambda: input_data.ill_typed and input_data.ill_typed.first()[0],
        ],
    )
    cleaned = drop_trace_columns(traced)
    export_df = cleaned.drop(POSITION_COLUMN) if input_data.was_numbered else cleaned
    output_path, metrics = run_concurrently(
        spark,
        [
            lambda: export_csv(
                export_df, output_dir, cleaned_name, input_data.headings
            ),
            lambda: audit(cleaner, raw, traced).first().asDict(recursive=True),
        ],
    )

    issues = (
        [{"issue": "ill_typed_values", "count": type_error_count}]
        if type_error_count
        else []
    )
    issues += [
        _describe_issue(issue, cleaner, rejected_positions)
        for issue in metrics["issues_found"]
    ]
    log.update(metrics, issues_found=issues, first_bad_rows=rejected_positions)
    log.update(file_type=source.name, output_path=output_path)
    return cleaned


def _set_aside(cleaner: Cleaner, raw: DataFrame, output_dir: str, name: str) -> str:
    """Export the quarantined rows and return the first few positions, comma-separated."""
    if not cleaner.quarantine_issue:
        return ""
    _, rejected_sample = run_concurrently(
        raw.sparkSession,
        [
            lambda: export_csv(cleaner.quarantine(raw), output_dir, name),
            lambda: get_rejected_sample(cleaner, raw).select(POSITION_COLUMN).collect(),
        ],
    )
    return ",".join(str(position) for (position,) in rejected_sample)


def _describe_issue(issue: dict, cleaner: Cleaner, rejected_positions: str) -> dict:
    log_entry = {name: value for name, value in issue.items() if value is not None}
    if issue["issue"] == cleaner.quarantine_issue:
        log_entry["detail"] = (
            f"Set aside; the first are at positions {rejected_positions}."
        )
    if issue["issue"] == "missing_alc_code" and cleaner.tag_centres:
        log_entry["detail"] = "Tagged as an unknown centre."
    return log_entry


def _clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, cleaner: Cleaner
) -> CleaningRun:
    name = cleaner.source.name
    output_dir = output_dir or new_staging_path(spark, f"clean-{name}")
    return run_cleaning(spark, table_path(data_dir, name), output_dir, cleaner)


def clean_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the roster, keeping the first row per valid fellow ID, and return the cleaned rows."""
    return _clean_table(spark, data_dir, output_dir, CLEANERS[ROSTER.name]).rows


def clean_roster_earliest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the roster, keeping each fellow's earliest enrolment and filling missing centre codes.

    ``source_rows`` is the fellow's row count before deduplication.
    """
    cleaner = replace(EARLIEST_ENROLMENT_CLEANER, count_as="source_rows")
    return _clean_table(spark, data_dir, output_dir, cleaner).rows


def clean_weekly_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and return the attendance log, dropping duplicates and out-of-range weeks."""
    return _clean_table(spark, data_dir, output_dir, CLEANERS[WEEKLY_LOG.name]).rows


def clean_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and return the survey, keeping first responses and standardising phone numbers."""
    return _clean_table(spark, data_dir, output_dir, CLEANERS[SURVEY.name]).rows


def clean_engagements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the employer engagements, and return the cleaned rows."""
    return _clean_table(spark, data_dir, output_dir, CLEANERS[ENGAGEMENTS.name]).rows


def roster_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the roster and return that run's log record as a single row of audit metrics."""
    output_dir = output_dir or new_staging_path(spark, "roster-audit")
    run = _clean_table(spark, data_dir, output_dir, CLEANERS[ROSTER.name])
    logs = spark.read.schema(f"run_id string, {_ROSTER_AUDIT_SCHEMA}").json(
        log_folder(output_dir)
    )
    return logs.filter(F.col("run_id") == run.log["run_id"]).drop("run_id")
