"""Parquet tables written in numbered batches, so that an interrupted job can be rerun safely.

A batch is committed once Spark writes its ``_SUCCESS`` marker. Reusing a batch number overwrites
only that batch, which makes retries idempotent. Each table supports one writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.dedup import last_per_key
from rollbook.sources import filesystem

BATCH_COLUMN = "batch"


class BatchFolder:
    """An append-only table that stores each batch in ``<path>/batch=<number>``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = filesystem.glob(self.spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS")
        batch_ids = sorted(
            int(re.search(r"=(\d+)/_SUCCESS\Z", marker)[1]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_number(self) -> int:
        """Return the number following the last committed batch, or 0 if there is none."""
        return max(self.numbers(), default=-1) + 1

    def path_of(self, batch_id: int) -> str:
        """Return the directory of the given batch."""
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def write(
        self, df: DataFrame, batch_id: int, rows_per_file: int | None = None
    ) -> DataFrame:
        """Write ``df`` as the given batch and return a DataFrame that reads it back."""
        writer = df.to(StructType.fromDDL(self.schema)).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if rows_per_file:
            writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self.path_of(batch_id), partitionBy=self.partition_by)
        return self.spark.read.schema(self.schema).parquet(self.path_of(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed ones), including the ``batch`` column."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        reader = self.spark.read.schema(f"{self.schema}, {BATCH_COLUMN} bigint")
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.path_of, batch_ids))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch."""
        return self.read(self.numbers(before)[-1:]).drop(BATCH_COLUMN)


class KeyedTable:
    """A merge-on-read table with one row per key, taken from the latest batch that contains it.

    Batches store only changed rows, except that every ``snapshot_every``-th batch is a full
    snapshot, so readers can skip earlier batches. Do not change this interval on an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.batches = BatchFolder(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self.batches.numbers())

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``changes`` (one row per key) as the given batch, or by default the next one.

        Returns the written batch: the changed rows, or the full table if it is a snapshot.
        """
        batch_id = self.batches.next_number() if batch_id is None else batch_id
        if batch_id and batch_id % self.snapshot_every == 0:
            existing = self.versions(before=batch_id)
            incoming = changes.withColumn(BATCH_COLUMN, F.lit(batch_id)).to(
                existing.schema
            )
            changes = last_per_key(existing.union(incoming), self.keys, [BATCH_COLUMN])
        return self.batches.write(changes, batch_id)

    def rows(self) -> DataFrame:
        """Return the current rows. The snapshot is not shuffled while the change set is small."""
        batch_ids = self._since_snapshot()
        snapshot = self.batches.read(batch_ids[:1])
        if len(batch_ids) <= 1:
            return snapshot.drop(BATCH_COLUMN)
        changes = self.batches.read(batch_ids[1:])
        join_key = F.struct(*self.keys).alias("_key")
        unchanged = snapshot.select("*", join_key).join(
            changes.select(join_key), "_key", "left_anti"
        )
        changed = last_per_key(changes, self.keys, [BATCH_COLUMN])
        return changed.unionByName(unchanged.drop("_key")).drop(BATCH_COLUMN)

    def look_up(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the current ``columns`` for the given keys, filtering before deduplicating."""
        versions = self.versions().select(*self.keys, *columns, BATCH_COLUMN)
        matched = versions.join(keys_df, self.keys, "left_semi")
        return last_per_key(matched, self.keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)

    def versions(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot and all later changes, including the ``batch`` column.

        If ``before`` is given, only batches with a lower number are considered.
        """
        return self.batches.read(self._since_snapshot(before))

    def _since_snapshot(self, before: int | None = None) -> list[int]:
        batch_ids = self.batches.numbers(before)
        snapshot_id = max(
            (n for n in batch_ids if n % self.snapshot_every == 0), default=0
        )
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
