"""Archive raw input records, deduplicating files by content digest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import salted_join
from rollbook.plans.ingest.load import STATUS_LOADED
from rollbook.schemas import INBOX, PROCESSED_FILES
from rollbook.sources.batches import BATCH_COLUMN, BatchFolder
from rollbook.sources.content_index import ContentIndex
from rollbook.sources.inbox import (
    broadcast_if_small,
    detected_source,
    file_format,
    open_files,
    with_digest,
)
from rollbook.sources.run_log import STATUS_SKIPPED, Run
from rollbook.sources.tables import read_tables, union_all
from rollbook.workspace import StagingArea, new_staging_path

_CONTENT_SCHEMA = (
    "input_md5 string, file_id bigint, file_type string, header array<string>, "
    "records array<struct<position:int,fields:array<string>>>"
)


class Archive:
    """Stores each distinct loadable file's header and raw records, with an index and run logs."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.index = ContentIndex(spark, output_dir)
        self._contents = BatchFolder(spark, f"{output_dir}/contents", _CONTENT_SCHEMA)

    def load(self, inbox: DataFrame, stop_halfway: bool = False) -> None:
        """Archive the new files in ``inbox``. Safe to retry after an interruption at any point.

        ``stop_halfway`` simulates a failure: records are written, but the logs and index are not.
        """
        run = Run(self.spark, "archive", self.output_dir)
        load_id = self.index.next_load()
        hashed_files = with_digest(inbox).withColumn("format", file_format())
        with StagingArea() as staging:
            digests = hashed_files.select("file_id", "file_path", "input_md5", "format")
            metadata = staging.stage(digests, "digests")
            new_files = self._new_contents(hashed_files, metadata, staging)
            if has_new_files := not new_files.isEmpty():
                new_files = self._contents.write(new_files, load_id)
            if stop_halfway:
                return
            self._log(run, metadata, new_files)
        if has_new_files:
            self.index.record(new_files, load_id)

    def _new_contents(
        self, inbox: DataFrame, metadata: DataFrame, staging: StagingArea
    ) -> DataFrame:
        # Duplicates parse identically, so one file per digest and format is enough. No file is both
        # a workbook and UTF-8 text with a source's header, so at most one format per digest loads.
        first_files = (
            metadata.dropna()
            .groupBy("input_md5", "format")
            .agg(F.min("file_id").alias("file_id"))
            .join(self.index.entries().select("input_md5"), "input_md5", "left_anti")
        )
        first_files = staging.stage(first_files.select("file_id"), "firsts")
        parsed_files = open_files(inbox, only=first_files).withColumn(
            "file_type", detected_source()
        )
        loadable_files = staging.stage(
            parsed_files.dropna(subset="file_type"), "opened-files"
        )
        return loadable_files.join(
            broadcast_if_small(first_files), "file_id", "left_semi"
        )

    def _log(self, run: Run, metadata: DataFrame, new_files: DataFrame) -> None:
        known_digests = union_all(
            [
                self.index.entries().select("input_md5"),
                new_files.select("input_md5", F.col("file_id").alias("stored_from")),
            ]
        ).withColumn("held", F.lit(True))
        files = salted_join(
            metadata, known_digests, ["input_md5"], "left", spread_by=["file_id"]
        )
        status = (
            F.when(F.col("stored_from") == F.col("file_id"), STATUS_LOADED)
            .when(F.col("held"), STATUS_SKIPPED)
            .otherwise("not_loadable")
        )
        run.log_each(
            files.select(
                "file_id",
                F.col("file_path").alias("input_path"),
                "input_md5",
                status.alias("status"),
            )
        )

    def contents(self) -> DataFrame:
        """Return one row per archived file committed to the index, with its header and records."""
        entries = self.index.entries().select(
            "input_md5", F.col("load").alias(BATCH_COLUMN)
        )
        return (
            self._contents.read()
            .join(entries, entries.columns, "left_semi")
            .drop(BATCH_COLUMN)
        )

    def inventory(self) -> DataFrame:
        """Return every digest in the index with its archived record count."""
        record_counts = (
            self._contents.read()
            .groupBy("input_md5", F.col(BATCH_COLUMN).alias("load"))
            .agg(F.sum(F.size("records.position")).alias("rows_stored"))
        )
        origin = F.when(F.isnull("load"), "earlier").otherwise("new")
        return (
            self.index.entries()
            .join(record_counts, ["input_md5", "load"], "left")
            .select("input_md5", origin.alias("origin"), "file_id", "rows_stored")
        )


def ingest_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the inbox with a simulated failure, and return the final index with record counts.

    The first load aborts after writing its output but before updating the index. The second
    retries it, and the third must find nothing new to load.
    """
    inbox, processed_files = read_tables(spark, data_dir, INBOX, PROCESSED_FILES)
    archive = Archive(spark, output_dir or new_staging_path(spark, "archive"))
    archive.index.start_from(processed_files)
    archive.load(inbox, stop_halfway=True)
    archive.load(inbox)
    archive.load(inbox)
    return archive.inventory()
