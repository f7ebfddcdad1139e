"""Upsert weekly updates into the roster and build its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID
from rollbook.operators.dedup import first_per_key, last_per_key
from rollbook.operators.records import deduplicate_roster
from rollbook.plans.quality.ids import split_by_id_validity
from rollbook.schemas import POSITION_COLUMN, ROSTER, ROSTER_UPDATES
from rollbook.sources.batches import KeyedTable
from rollbook.sources.tables import (
    read_tables,
    split_by_arrival,
    union_all,
    write_table,
)
from rollbook.workspace import new_staging_path, run_concurrently

# A change in any of these columns marks a merged record as "updated".
PLACEMENT_COLUMNS = [
    "alc_code",
    "cohort_number",
    "track",
    "completion_status",
    "certification_status",
]

# A change in any of these columns starts a new version in a fellow's history.
VERSIONED_COLUMNS = ["alc_code", "track", "completion_status", "certification_status"]

# Updates take precedence over initial rows and are ordered by export date, with nulls oldest.
_RECENCY_COLUMNS = ("is_update", "export_date", POSITION_COLUMN)


class StoredRoster:
    """An incrementally updated roster table with one full record per fellow.

    A merge writes only records that are new or supersede the stored version, so stale or replayed
    batches are no-ops. Rows with invalid ids are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        placement_ddl = ",".join(
            f"{name}:{ROSTER.types[name]}" for name in PLACEMENT_COLUMNS
        )
        self.records = KeyedTable(
            spark,
            f"{output_dir}/roster",
            f"{ROSTER_UPDATES.schema}, is_update boolean, original struct<{placement_ddl}>",
            ["fellow_id"],
        )
        self.quarantine = KeyedTable(
            spark,
            f"{output_dir}/quarantine",
            f"{ROSTER_UPDATES.schema}, is_update boolean, reason string, suggested_id string",
            ["is_update", POSITION_COLUMN],
        )

    def start_from(self, roster: DataFrame) -> None:
        """Initialise the table with the first roster row per id, unless it already exists."""
        if not self.records.exists():
            valid, invalid = split_by_id_validity(
                roster.withColumn("is_update", F.lit(False))
            )
            initial_records = first_per_key(valid, ["fellow_id"])
            self.quarantine.upsert(invalid)
            self.records.upsert(
                initial_records.withColumn("original", F.struct(*PLACEMENT_COLUMNS))
            )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of updates. If interrupted, retry with the same batch."""
        valid, invalid = split_by_id_validity(
            batch.withColumn("is_update", F.lit(True))
        )
        recency = F.struct(*_RECENCY_COLUMNS)
        stored = self.records.look_up(
            valid.select("fellow_id").distinct(), ["original", *_RECENCY_COLUMNS]
        )
        stored_versions = stored.select("fellow_id", "original", recency.alias("held"))
        upserts = (
            last_per_key(valid, ["fellow_id"], _RECENCY_COLUMNS)
            .join(stored_versions, "fellow_id", "left")
            .filter(F.isnull("held") | (recency > F.col("held")))
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.records.upsert(upserts),
                lambda: self.quarantine.upsert(invalid),
            ],
        )

    def current(self) -> DataFrame:
        """Return each fellow's current record and its ``outcome`` relative to the initial roster."""
        outcome = (
            F.when(F.isnull("original"), "inserted")
            .when(F.struct(*PLACEMENT_COLUMNS) != F.col("original"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.records.rows()
            .withColumn("outcome", outcome)
            .drop("is_update", "original")
        )


def roster_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Store the roster, upsert all updates in arrival order, and return the result."""
    roster, updates = read_tables(spark, data_dir, ROSTER, ROSTER_UPDATES)
    stored = StoredRoster(spark, output_dir or new_staging_path(spark, "roster"))
    stored.start_from(roster)
    for batch in split_by_arrival(updates, num_batches):
        stored.merge(batch)
    return stored.current().select(
        "fellow_id", *PLACEMENT_COLUMNS, "export_date", "outcome"
    )


def build_history(fellows: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each fellow's SCD Type 2 history from the roster and the dated updates.

    Updates are first deduplicated to the last row per fellow and export date, so each window
    partition has one row per date no matter how often an id was sent.
    """
    dated_updates = updates.filter(
        FELLOW_ID.is_valid() & F.col("export_date").isNotNull()
    )
    daily_updates = last_per_key(
        dated_updates.select(
            "fellow_id", "export_date", POSITION_COLUMN, *VERSIONED_COLUMNS
        ),
        ["fellow_id", "export_date"],
    )
    fellow_window = Window.partitionBy(F.xxhash64("fellow_id"), "fellow_id").orderBy(
        "export_date"
    )
    versioned_values = F.struct(*VERSIONED_COLUMNS)
    return (
        union_all([fellows.select("fellow_id", *VERSIONED_COLUMNS), daily_updates])
        .withColumn(
            "unchanged",
            versioned_values.eqNullSafe(F.lag(versioned_values).over(fellow_window)),
        )
        .filter(~F.col("unchanged"))
        .select(
            "fellow_id",
            F.row_number().over(fellow_window).alias("version_no"),
            *VERSIONED_COLUMNS,
            F.col("export_date").alias("valid_from"),
            F.lead("export_date").over(fellow_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def roster_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the history of every fellow's centre, track and statuses."""
    roster, updates = read_tables(spark, data_dir, ROSTER, ROSTER_UPDATES)
    history = build_history(deduplicate_roster(roster, VERSIONED_COLUMNS), updates)
    return write_table(
        history, output_dir or new_staging_path(spark, "history"), "roster_history"
    )
