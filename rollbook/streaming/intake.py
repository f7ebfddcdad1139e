"""Streaming ingestion jobs: roster ID validation and content-based file deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import with_activity_flag
from rollbook.plans.cleaning.rules import CLEANERS
from rollbook.schemas import (
    INBOX,
    POSITION_COLUMN,
    PROCESSED_FILES,
    ROSTER,
    ROSTER_UPDATES,
)
from rollbook.sources.batches import BatchFolder
from rollbook.sources.inbox import broadcast_if_small, with_digest
from rollbook.sources.tables import read_table, union_all
from rollbook.streaming.job import StreamJob
from rollbook.workspace import run_concurrently, staged


class RosterValidation(StreamJob):
    """Standardises valid rows into ``clean`` and writes invalid rows as is to ``quarantine``."""

    table = ROSTER_UPDATES

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.clean = self.folder("clean", self.table.cleaned_schema)
        self.quarantine = self.folder(
            "quarantine", f"{self.table.schema}, quarantine_reason string"
        )
        self.batch_log = self.folder(
            "batch_log", "rows_in bigint, clean bigint, quarantined bigint"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaner = CLEANERS[ROSTER.name]
        counts_df = batch_df.select(
            F.count("*").alias("rows_in"),
            F.count_if(cleaner.accepts()).alias("clean"),
            F.count_if(cleaner.rejects()).alias("quarantined"),
        )
        clean_df = cleaner.standardise(batch_df.filter(cleaner.accepts()))
        run_concurrently(
            self.spark,
            [
                lambda: self.clean.write(clean_df, batch_id),
                lambda: self.quarantine.write(cleaner.quarantine(batch_df), batch_id),
                lambda: self.batch_log.write(counts_df, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        def read_destination(
            folder: BatchFolder, destination: str, *columns: str
        ) -> DataFrame:
            df = folder.read().withColumn("destination", F.lit(destination))
            return df.select(POSITION_COLUMN, "destination", "fellow_id", *columns)

        return union_all(
            [
                read_destination(
                    self.clean, "clean", "state", "enrollment_date", "phone_number"
                ),
                read_destination(self.quarantine, "quarantine"),
            ]
        )


def stream_roster_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the roster updates through validation and return each row's destination."""
    return RosterValidation(spark, output_dir).backfill(data_dir)


class InboxWatch(StreamJob):
    """Deduplicates files by content into ``accepted`` and logs every file in ``deliveries``.

    Checkpoints track files by path and cannot detect renamed copies, so each batch is compared by
    digest with the ``processed`` files and previously accepted content.
    """

    table = INBOX

    def __init__(
        self,
        spark: SparkSession,
        processed_df: DataFrame,
        output_dir: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self.processed = processed_df
        self.accepted = self.folder(
            "accepted", "input_md5 string, file_id bigint, content binary"
        )
        self.deliveries = self.folder(
            "deliveries",
            "file_id bigint, file_path string, listed_at timestamp_ntz, input_md5 string, "
            "size_bytes bigint, status string",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.accepted.read(self.accepted.numbers(before=batch_id))
        known_digests_df = union_all(
            df.select("input_md5") for df in (self.processed, previous_df)
        )
        status = (
            F.when(F.col("is_new"), "accepted")
            .when(F.isnull("input_md5"), "not_found")
            .otherwise("skipped_duplicate")
        )
        with staged(with_digest(batch_df).drop("content"), "digests") as files_df:
            new_files_df = (
                files_df.dropna(subset="input_md5")
                .groupBy("input_md5")
                .agg(F.min("file_id").alias("file_id"))
                .join(known_digests_df.distinct(), "input_md5", "left_anti")
            )
            status_df = with_activity_flag(
                files_df, new_files_df, "file_id", "is_new"
            ).withColumn("status", status)
            deliveries_df = self.deliveries.write(status_df, batch_id)
        accepted_df = deliveries_df.filter("status = 'accepted'").select(
            "file_id", "input_md5"
        )
        self.accepted.write(
            batch_df.join(broadcast_if_small(accepted_df), "file_id"), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.deliveries.read(self.accepted.numbers())
            .groupBy("input_md5", "size_bytes")
            .agg(
                F.count("*").alias("deliveries"),
                F.min("file_id").alias("first_file_id"),
                F.min("listed_at").alias("first_listed_at"),
                F.max("listed_at").alias("last_listed_at"),
                F.bool_or(F.col("status") == "accepted").alias("is_stored"),
            )
            .filter("is_stored")
            .drop("is_stored")
        )


def stream_inbox_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the inbox and return the delivery count and time range for each accepted digest."""
    processed_df = read_table(spark, data_dir, PROCESSED_FILES)
    return InboxWatch(spark, processed_df, output_dir).backfill(data_dir)
