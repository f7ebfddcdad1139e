"""Clean each roster file independently, so that it can be returned to its sender."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.fields import unless_missing
from rollbook.plans.cleaning.audit import audit, issues_for_header
from rollbook.plans.cleaning.rules import RosterCleaner
from rollbook.plans.ingest.triage import rejection_message
from rollbook.schemas import INBOX, POSITION_COLUMN, ROSTER
from rollbook.sources.csv_files import write_csv_per_key
from rollbook.sources.inbox import (
    CSV,
    header_indices,
    matches_source_schema,
    open_files,
    records,
    with_digest,
)
from rollbook.sources.run_log import ERROR, SUCCESS, Run
from rollbook.sources.tables import read_table, write_table
from rollbook.workspace import new_staging_path, run_concurrently, stage, staged

# The columns the cleaner checks. All others pass through unchanged in each record's ``fields``.
_AUDITED_COLUMNS = ("fellow_id", "state", "alc_code", "enrollment_date", "phone_number")

_AUDIT_COUNT_COLUMNS = (
    "malformed_fellow_id",
    "exact_duplicate_rows",
    "duplicate_fellow_id",
    "rows_out",
    "missing_alc_code",
)


def clean_each_roster(
    inbox: DataFrame, output_dir: str, cleaner: RosterCleaner = RosterCleaner()
) -> DataFrame:
    """Clean every CSV file as a separate roster, and return one audit row per file.

    Each valid file is written with its original columns to ``rosters/file_id=<id>``. Its
    rejected records go to the ``quarantine`` table, and every file gets a record in ``run_logs``.
    """
    spark = inbox.sparkSession
    group_keys = ["file_id"]
    run = Run(spark, "clean_each_roster", output_dir)
    with staged(open_files(with_digest(inbox), [CSV]), "opened-files") as parsed_files:
        rosters = parsed_files.filter(matches_source_schema(ROSTER))
        raw_records = _extract_full_records(rosters)
        quarantined_records = cleaner.quarantine(raw_records.drop("places"))
        with staged(
            cleaner.traced(raw_records, group_keys), "cleaned"
        ) as traced_records:
            actions = [
                lambda: stage(
                    _summarise_file_results(
                        parsed_files,
                        audit(cleaner, raw_records, traced_records, group_keys),
                    ),
                    "outcomes",
                ),
                lambda: _write_files(rosters, traced_records, output_dir),
                lambda: write_table(quarantined_records, output_dir, "quarantine"),
            ]
            results, *_ = run_concurrently(spark, actions)
    run.log_each(results)
    return results


def _extract_full_records(rosters: DataFrame) -> DataFrame:
    """Extract the audited columns, their header indices and all fields (``''`` if missing)."""

    def get_field_or_empty(_name: Column, index: Column) -> Column:
        return F.coalesce(unless_missing(F.get("fields", index)), F.lit(""))

    rows = records(
        rosters.withColumn("places", header_indices(_AUDITED_COLUMNS)),
        dict.fromkeys(_AUDITED_COLUMNS, "string"),
        keep=["file_id", "header", "places", "fields"],
    )
    return rows.withColumn("fields", F.transform("header", get_field_or_empty)).drop(
        "header"
    )


def _write_files(
    rosters: DataFrame, cleaned_records: DataFrame, output_dir: str
) -> None:
    """Write each file's header, then its cleaned records in input order with normalised values."""

    def get_output_field(field: Column, index: Column) -> Column:
        audited_position = F.array_position("places", index).cast("int")
        return F.when(
            audited_position > 0, F.get("standard", audited_position - 1)
        ).otherwise(field)

    normalised_values = F.array(
        *(F.col(name).cast("string") for name in _AUDITED_COLUMNS)
    )
    body = cleaned_records.withColumn("standard", normalised_values).select(
        "file_id",
        POSITION_COLUMN,
        F.transform("fields", get_output_field).alias("fields"),
    )
    headers = rosters.select("file_id", F.lit(0), "header")
    write_csv_per_key(body.union(headers), "file_id", f"{output_dir}/rosters")


def _summarise_file_results(parsed_files: DataFrame, audits: DataFrame) -> DataFrame:
    is_roster = matches_source_schema(ROSTER)
    read_error = F.col("fault")
    reason = F.when(~is_roster, F.coalesce(read_error, F.lit("missing_columns")))
    files = parsed_files.select(
        "file_id",
        F.when(is_roster, SUCCESS).otherwise(ERROR).alias("status"),
        F.when(read_error != "not_found", "unreadable")
        .otherwise(reason)
        .alias("error"),
        rejection_message(reason).alias("message"),
        F.col("file_path").alias("input_path"),
        "input_md5",
        F.when(read_error.isNull(), F.size("records.position"))
        .cast("bigint")
        .alias("rows_in"),
        "header",
    )
    counts = {
        name: F.when(F.isnull("error"), F.coalesce(name, F.lit(0)))
        for name in _AUDIT_COUNT_COLUMNS
    }
    return (
        files.join(audits.drop("rows_in", "unrecognisable_phone"), "file_id", "left")
        .withColumns({**counts, "issues_found": issues_for_header()})
        .drop("header")
    )


def clean_roster_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the roster cleaner over every CSV file in the inbox, and return each file's counts."""
    inbox = read_table(spark, data_dir, INBOX)
    results = clean_each_roster(
        inbox, output_dir or new_staging_path(spark, "roster-files")
    )
    return results.select(
        "file_id", "status", "error", "input_md5", "rows_in", *_AUDIT_COUNT_COLUMNS
    )
