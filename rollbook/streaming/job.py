"""Base class for streaming jobs, covering startup, checkpoint recovery and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from math import ceil
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.schemas import Table
from rollbook.session import fallback_settings, is_local
from rollbook.sources.batches import BatchFolder, KeyedTable
from rollbook.sources.filesystem import count_input_files
from rollbook.sources.tables import read_table, table_path
from rollbook.workspace import new_staging_path

# State grows with the number of keys, so store it in RocksDB rather than on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams one table's Parquet files from a landing directory and updates the job's outputs.

    Spark's checkpoint records which files belong to each micro-batch, and every output is written
    under its batch ID. A batch replayed after a restart therefore overwrites its previous attempt,
    so no rows are lost or duplicated.
    """

    table: ClassVar[Table]

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_dir or new_staging_path(
            spark, f"stream-{self.table.name}"
        )

    def folder(self, name: str, schema: str) -> BatchFolder:
        """Return a sink to which each batch appends rows."""
        return BatchFolder(self.spark, f"{self.output_dir}/{name}", schema)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a sink into which each batch upserts rows by key."""
        return KeyedTable(self.spark, f"{self.output_dir}/{name}", schema, keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, including stateful ones, before ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new or updated rows. May be retried with the same ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches so far. Can be read while the stream is running."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        Without a ``trigger_interval`` such as ``"1 hour"``, process all available data and stop.
        """
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.schema(self.table.schema).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(landing_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        settings = dict(STATE_STORE_CONFIG)
        if is_local(self.spark):
            # Spark never coalesces state partitions, and the default of 200 overloads one machine.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with fallback_settings(self.spark, settings):
            return writer.start()

    def backfill(self, data_dir: str, num_batches: int = 3) -> DataFrame:
        """Replay a stored raw table in about ``num_batches`` micro-batches and return the result.

        The table is read in place unless it has fewer files than ``num_batches``. In that case it
        is first copied into smaller files, because a file cannot be split across batches. To resume
        after an interruption, call this again on the same table. For a table that is still growing,
        use :meth:`start`.
        """
        path = table_path(data_dir, self.table.name)
        source_df = read_table(self.spark, data_dir, self.table)
        if count_input_files(source_df) < num_batches:
            landing = self.folder("landing", self.table.schema)
            if not landing.numbers():
                landing.write(
                    source_df, 0, rows_per_file=ceil(source_df.count() / num_batches)
                )
            source_df = landing.latest()
            path = landing.path_of(0)
        files_per_batch = max(round(count_input_files(source_df) / num_batches), 1)
        self.start(path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()
