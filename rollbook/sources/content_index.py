"""An index of the content digests of loaded files.

Each load takes the next load number, writes its output under that number, and commits its digests
here last. After a failure, the retry reuses the same number and overwrites the partial output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.batches import KeyedTable

_ENTRY_SCHEMA = "input_md5 string, file_id bigint, load bigint, withdrawn boolean"


class ContentIndex:
    """Maps each MD5 digest to its source file and the load that ingested it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._table = KeyedTable(
            spark, f"{output_dir}/index", _ENTRY_SCHEMA, ["input_md5"]
        )

    def start_from(self, processed: DataFrame) -> None:
        """Seed a new index with externally loaded digests. Does nothing if the index exists."""
        if not self._table.exists():
            self._table.upsert(processed.select("input_md5").distinct())

    def entries(self) -> DataFrame:
        """Return one row per active digest. ``file_id`` and ``load`` are null for external loads."""
        return self._table.rows().filter(F.isnull("withdrawn")).drop("withdrawn")

    def holds(self, digest: str) -> bool:
        """Return whether the index contains the digest."""
        return not self.entries().filter(F.col("input_md5") == digest).isEmpty()

    def add(self, digest: str) -> None:
        """Add the digest of content that was processed outside a load."""
        self._table.upsert(self.spark.range(1).select(F.lit(digest).alias("input_md5")))

    def next_load(self) -> int:
        """Return the next load number."""
        return self._table.batches.next_number()

    def record(self, files: DataFrame, load_id: int) -> None:
        """Commit a load by recording the digests of the files whose output it has written.

        Each entry points to the latest file with that digest, whose output supersedes earlier ones.
        """
        entries = files.groupBy("input_md5").agg(F.max("file_id").alias("file_id"))
        self._table.upsert(entries.withColumn("load", F.lit(load_id)), load_id)

    def forget(self, digests: Sequence[str]) -> None:
        """Soft-delete the given digests so that their content is reloaded on the next delivery."""
        digest_col = F.explode(F.lit(sorted(set(digests))).cast("array<string>")).alias(
            "input_md5"
        )
        tombstones = self.spark.range(1).select(
            digest_col, F.lit(True).alias("withdrawn")
        )
        self._table.upsert(tombstones)
