"""Weekly incremental inbox load: skip processed files and clean the rest by source type."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import with_activity_flag, salted_join
from rollbook.operators.ranking import with_row_number
from rollbook.plans.cleaning.audit import audit, issues_for_header
from rollbook.plans.cleaning.rules import (
    CLEANERS,
    EARLIEST_ENROLMENT_CLEANER,
    Cleaner,
    drop_trace_columns,
)
from rollbook.plans.ingest.cleaned_files import CleanedFiles
from rollbook.plans.ingest.triage import rejection_message, rejection_reason
from rollbook.schemas import (
    EXTRAS_COLUMN,
    INBOX,
    POSITION_COLUMN,
    PROCESSED_FILES,
    ROSTER,
    SOURCES,
    InputError,
)
from rollbook.sources.batches import BATCH_COLUMN, BatchFolder
from rollbook.sources.content_index import ContentIndex
from rollbook.sources.inbox import (
    declared_source,
    detected_source,
    file_format,
    open_files,
    records_with_extras,
    with_digest,
)
from rollbook.sources.run_log import STATUS_SKIPPED, Run
from rollbook.sources.tables import read_tables, union_all, write_source
from rollbook.workspace import StagingArea, new_staging_path, run_concurrently, stage

STATUS_LOADED = "success"

_LINEAGE_SCHEMA = f"file_id bigint, {EXTRAS_COLUMN} map<string, string>"

# Files that match on these keys parse identically, so the first file's result is reused for all.
_FILE_DEDUP_KEYS = ("input_md5", "format", "declared")


class InboxLoader:
    """Loads inboxes into one output directory, skipping duplicate file content unless forced.

    The directory holds ``cleaned/<source>`` and ``quarantine/<source>``, whose rows include their
    file id, record number and extra fields, plus one log record per file in ``run_logs`` and the
    ``index``. With ``hand_on``, each distinct file is also exported as a cleaned file to ``csv``.
    A load that finds nothing new writes only logs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        roster_cleaner: Cleaner = EARLIEST_ENROLMENT_CLEANER,
        *,
        any_date_layout: bool = False,
        hand_on: bool = False,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.cleaners = {
            name: replace(cleaner, any_date_layout=True) if any_date_layout else cleaner
            for name, cleaner in {**CLEANERS, ROSTER.name: roster_cleaner}.items()
        }
        self.index = ContentIndex(spark, output_dir)
        self.files = CleanedFiles(spark, f"{output_dir}/csv") if hand_on else None

    def load(self, inbox: DataFrame, file_type: str | None = None) -> DataFrame:
        """Load an inbox and return each file's result. ``file_type`` declares all files' source."""
        if file_type is not None:
            if file_type not in SOURCES:
                raise InputError(f"The file type must be one of {', '.join(SOURCES)}.")
            inbox = inbox.withColumn("declared_type", F.lit(file_type))
        run = Run(self.spark, "load", self.output_dir)
        load_id = self.index.next_load()

        with StagingArea() as staging:
            parsed_files, statuses, sources = self._examine(inbox, staging)
            accepted_files = statuses.filter(F.col("status") == STATUS_LOADED)
            files_to_load = parsed_files.join(accepted_files, "file_id", "left_semi")
            store_source = partial(self._store, files_to_load, load_id, staging)
            # Overwrite output from an interrupted load with this id, even if there are no new rows.
            stale_sources = {
                name
                for name in SOURCES
                if load_id in self._cleaned_folder(name).numbers()
            }
            writes = (
                [partial(store_source, name) for name in sources | stale_sources]
                if sources
                else []
            )
            results = stage(
                _with_audit_results(statuses, run_concurrently(self.spark, writes)),
                "outcomes",
            )
            if sources and self.files:
                self._hand_on(sources, parsed_files, accepted_files, load_id)
            log_records = results.withColumnRenamed("file_path", "input_path")
            run.log_each(log_records.withColumn("load", F.lit(load_id)))
            if sources:
                self.index.record(accepted_files, load_id)
        return results

    def cleaned(self, source_name: str) -> DataFrame:
        """Return a source's cleaned records, from the load and file indexed for each digest."""
        return self._records_of(source_name, self.index.entries())

    def table(self, source_name: str, by_load: bool = True) -> DataFrame:
        """Return all loaded records of a source, with positions ordered by load, file and record.

        Use ``by_load=False`` when file ids keep increasing across loads. Only the files are
        ranked; records are not sorted.
        """
        bucket_keys = [
            F.col("load") if by_load else F.lit(0),
            F.shiftright("file_id", 16),
        ]
        loaded_files = self.index.entries().dropna().withColumn("all", F.lit(0))
        ranked_files = with_row_number(
            loaded_files, ["all"], bucket_keys, "file_id", "rank"
        ).drop("all")
        # A file is a single value of under 2 GB, so its record numbers fit in 31 bits.
        position = F.shiftleft("rank", 31) + F.col(POSITION_COLUMN)
        return (
            self._records_of(source_name, ranked_files)
            .withColumn(POSITION_COLUMN, position)
            .drop("rank")
        )

    def write_tables(self, data_dir: str) -> None:
        """Write all loaded records to ``data_dir`` as source tables for the reports."""
        writes = [
            partial(write_source, self.table(name), data_dir, SOURCES[name])
            for name in SOURCES
        ]
        run_concurrently(self.spark, writes)

    def _records_of(self, source_name: str, files: DataFrame) -> DataFrame:
        stored_records = drop_trace_columns(self._cleaned_folder(source_name).read())
        return stored_records.withColumnRenamed(BATCH_COLUMN, "load").join(
            files, ["load", "file_id"]
        )

    def _cleaned_folder(self, source_name: str) -> BatchFolder:
        trace_fields = (
            f"{column} string" for column in self.cleaners[source_name].traces.values()
        )
        schema = ", ".join(
            [_LINEAGE_SCHEMA, SOURCES[source_name].cleaned_schema, *trace_fields]
        )
        return BatchFolder(
            self.spark, f"{self.output_dir}/cleaned/{source_name}", schema
        )

    def _examine(
        self, inbox: DataFrame, staging: StagingArea
    ) -> tuple[DataFrame, DataFrame, set[str]]:
        """Return the parsed files, every file's status, and the sources with files to load."""
        metadata = staging.stage(_extract_file_metadata(inbox), "digests")
        first_files = self._first_of_each_kind(metadata)
        files_to_parse = union_all(
            [
                first_files.filter("any_forced OR NOT is_known"),
                metadata.filter("is_forced"),
            ]
        )
        parsed_files = staging.stage(
            _parse_files(inbox, files_to_parse),
            "opened-files",
            partition_by="file_type",
        )
        statuses = staging.stage(
            _assign_load_status(metadata, first_files, parsed_files), "verdicts"
        )
        return (
            parsed_files,
            statuses,
            set(statuses.agg(F.collect_set("file_type")).first()[0]),
        )

    def _first_of_each_kind(self, metadata: DataFrame) -> DataFrame:
        """Return the first file per deduplication key, flagging digests already in the index."""
        first_files = metadata.groupBy(*_FILE_DEDUP_KEYS).agg(
            F.min("file_id").alias("file_id"),
            F.bool_or("is_forced").alias("any_forced"),
        )
        return with_activity_flag(
            first_files, self.index.entries(), "input_md5", "is_known"
        )

    def _store(
        self,
        files_to_load: DataFrame,
        load_id: int,
        staging: StagingArea,
        source_name: str,
    ) -> DataFrame:
        """Write one source's cleaned and quarantined records, and return per-file audit results."""
        cleaner = self.cleaners[source_name]
        source = SOURCES[source_name]
        group_keys = ["file_id"]
        source_files = files_to_load.filter(F.col("file_type") == source_name)
        raw_records = staging.stage(
            records_with_extras(source_files, source, keep=group_keys), "records"
        )
        traced_records = cleaner.traced(raw_records, group_keys).sortWithinPartitions(
            *group_keys
        )
        writes = [
            partial(self._cleaned_folder(source_name).write, traced_records, load_id)
        ]
        if cleaner.quarantine_issue:
            schema = f"{_LINEAGE_SCHEMA}, {source.schema}, quarantine_reason string"
            quarantine_folder = BatchFolder(
                self.spark, f"{self.output_dir}/quarantine/{source_name}", schema
            )
            writes.append(
                lambda: quarantine_folder.write(
                    cleaner.quarantine(raw_records), load_id
                )
            )
        stored_records = run_concurrently(self.spark, writes)[0]
        return audit(cleaner, raw_records, stored_records, group_keys).select(
            *group_keys, "rows_out", "issues_found"
        )

    def _hand_on(
        self,
        sources: set[str],
        parsed_files: DataFrame,
        accepted_files: DataFrame,
        load_id: int,
    ) -> None:
        latest_files = accepted_files.groupBy("input_md5").agg(
            F.max("file_id").alias("file_id")
        )
        files = parsed_files.drop("records").join(latest_files, "file_id")
        self.files.write(
            files,
            {name: self._cleaned_folder(name).read([load_id]) for name in sources},
        )


def _extract_file_metadata(inbox: DataFrame) -> DataFrame:
    """Return each file's metadata and digest without parsing its content."""
    return with_digest(inbox).select(
        "file_id",
        "file_path",
        "input_md5",
        file_format().alias("format"),
        declared_source().alias("declared"),
        F.col("force_rerun").eqNullSafe(True).alias("is_forced"),
    )


def _parse_files(inbox: DataFrame, files_to_parse: DataFrame) -> DataFrame:
    numbered_records = F.transform(
        "records", lambda record, index: record.withField("position", index + 1)
    )
    return open_files(inbox, only=files_to_parse).select(
        "file_id",
        "header",
        numbered_records.alias("records"),
        "fault",
        detected_source(declared_source()).alias("file_type"),
        rejection_reason().alias("reason"),
        F.size("records").cast("bigint").alias("rows_in"),
    )


def _assign_load_status(
    metadata: DataFrame, first_files: DataFrame, parsed_files: DataFrame
) -> DataFrame:
    """Assign each file a status. Only the first loadable file per digest loads, unless forced."""
    loadable_file_id = F.when(F.col("file_type").isNotNull(), F.col("file_id"))
    # Each digest has one row here per format and declared type, however many duplicates it has.
    parse_results = (
        first_files.join(parsed_files.drop("records"), "file_id", "left")
        .withColumn(
            "first_loadable",
            F.min(loadable_file_id).over(Window.partitionBy("input_md5")),
        )
        .drop("file_id")
    )
    open_error = F.when(F.isnull("input_md5"), "not_found").when(
        F.isnull("format"), "bad_extension"
    )
    is_duplicate = F.col("is_known") | (F.col("first_loadable") < F.col("file_id"))
    status = F.coalesce(
        open_error,
        F.when(is_duplicate & ~F.col("is_forced"), STATUS_SKIPPED)
        .when(F.col("fault").isNotNull(), "unreadable")
        .when(F.isnull("file_type"), "unknown_type")
        .otherwise(STATUS_LOADED),
    )
    message = rejection_message(F.coalesce(open_error, "reason"))
    return salted_join(
        metadata, parse_results, _FILE_DEDUP_KEYS, spread_by=["file_id"]
    ).select(
        "file_id",
        "file_path",
        "input_md5",
        "header",
        status.alias("status"),
        F.when(status == STATUS_LOADED, F.col("file_type")).alias("file_type"),
        F.when(status == STATUS_LOADED, F.col("rows_in")).alias("rows_in"),
        F.when(status != STATUS_SKIPPED, message).alias("error"),
    )


def _with_audit_results(files: DataFrame, audits: list[DataFrame]) -> DataFrame:
    """Add ``rows_out`` and ``issues_found``, which are populated only for loaded files."""
    if not audits:
        empty_columns = {
            "rows_out": F.lit(None).cast("bigint"),
            "issues_found": F.array().cast("array<string>"),
        }
        return files.withColumns(empty_columns).drop("header")
    is_loaded = F.col("status") == STATUS_LOADED
    audit_columns = {
        "rows_out": F.when(is_loaded, F.coalesce("rows_out", F.lit(0))),
        "issues_found": F.when(is_loaded, issues_for_header()).otherwise(F.array()),
    }
    return (
        files.join(union_all(audits), "file_id", "left")
        .withColumns(audit_columns)
        .drop("header")
    )


def ingest_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_type: str | None = None,
) -> DataFrame:
    """Load the inbox, skipping previously processed files, and return each file's result."""
    inbox, processed_files = read_tables(spark, data_dir, INBOX, PROCESSED_FILES)
    loader = InboxLoader(spark, output_dir or new_staging_path(spark, "load"))
    loader.index.start_from(processed_files)
    return loader.load(inbox, file_type).select(
        "file_id", "input_md5", "status", "file_type", "rows_in", "rows_out"
    )


def cleaned_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each new input file as a cleaned CSV file, and return all exported records.

    Dates are parsed in every supported format, and extra columns are preserved.
    """
    inbox, processed_files = read_tables(spark, data_dir, INBOX, PROCESSED_FILES)
    output_dir = output_dir or new_staging_path(spark, "handoff")
    loader = InboxLoader(spark, output_dir, any_date_layout=True, hand_on=True)
    loader.index.start_from(processed_files)
    loader.load(inbox)
    return loader.files.records(loader.index.entries())
