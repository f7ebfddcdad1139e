"""Audit trail of removed rows and changed values, so data providers can trace every input row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import salted_join
from rollbook.plans.cleaning.rules import CLEANERS, Cleaner
from rollbook.schemas import POSITION_COLUMN, WEEKLY_LOG
from rollbook.sources.tables import read_sources, union_all, write_table
from rollbook.workspace import new_staging_path, run_concurrently, staged


def build_audit_trail(
    cleaner: Cleaner, raw: DataFrame, retained: DataFrame
) -> DataFrame:
    """Return one audit record per removed row and per changed value.

    ``retained`` holds the raw rows left after validation and deduplication. For a duplicate,
    ``kept_seq`` is the position of the row that superseded it. Values are compared as strings.
    """
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("old_value"),
            expr.cast("string").alias("new_value"),
        )
        for name, expr in cleaner.rewrites(retained.columns).items()
    ]
    changed = retained.select(POSITION_COLUMN, F.inline(F.array(*comparisons))).filter(
        "NOT old_value <=> new_value"
    )
    retained_positions = (
        retained.select(
            POSITION_COLUMN, F.explode(F.array(*cleaner.stands_for())).alias("record")
        )
        .groupBy("record")
        .agg(F.min(POSITION_COLUMN).alias("kept_seq"))
    )
    accepted = raw.filter(cleaner.accepts()).select(
        POSITION_COLUMN, cleaner.record().alias("record")
    )
    matched = salted_join(
        accepted, retained_positions, ["record"], spread_by=[POSITION_COLUMN]
    )
    reject_action = "out_of_range" if cleaner.source is WEEKLY_LOG else "quarantined"
    rows_by_action = {
        "changed": changed,
        "duplicate": matched.filter(F.col(POSITION_COLUMN) != F.col("kept_seq")).drop(
            "record"
        ),
        reject_action: raw.filter(cleaner.rejects()).select(POSITION_COLUMN),
    }
    action_dfs = (
        df.withColumn("action", F.lit(name)) for name, df in rows_by_action.items()
    )
    return union_all(action_dfs).select(
        F.lit(cleaner.source.name).alias("source_table"),
        POSITION_COLUMN,
        F.coalesce("column_name", F.lit("")).alias("column_name"),
        "action",
        "old_value",
        "new_value",
        "kept_seq",
    )


def cleaning_change_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each source's audit trail of removed rows and changed values, and return the union."""
    output_dir = output_dir or new_staging_path(spark, "trail")

    def write_trail(name: str, raw: DataFrame) -> DataFrame:
        cleaner = CLEANERS[name]
        with staged(
            cleaner.deduplicate(raw.filter(cleaner.accepts()), ()), "kept"
        ) as retained:
            return write_table(
                build_audit_trail(cleaner, raw, retained), f"{output_dir}/trail", name
            )

    sources = read_sources(spark, data_dir)
    return union_all(
        run_concurrently(
            spark, [partial(write_trail, *source) for source in sources.items()]
        )
    )
