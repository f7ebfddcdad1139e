"""Publish cleaned tables to the SQL catalog and export the roster as CSV for downstream tools."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import iso_date
from rollbook.plans.cleaning.rules import CLEANERS
from rollbook.schemas import ROSTER
from rollbook.sources.csv_files import export_csv, read_export
from rollbook.sources.tables import read_sources, read_table, table_path, union_all
from rollbook.workspace import new_staging_path, run_concurrently

CLEAN_DATABASE = "rollbook_clean"


def publish(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    output_dir: str,
    database: str,
) -> dict[str, DataFrame]:
    """Clean each raw source and save it as ``<database>.<source>``, overwriting any existing table.

    Data files are written to ``output_dir``. Returns the published tables keyed by name.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": database, "folder": output_dir},
        )

    def publish_table(name: str) -> DataFrame:
        path = table_path(output_dir, name)
        cleaned = CLEANERS[name].clean(sources[name])
        cleaned.write.saveAsTable(
            f"{database}.{name}", "parquet", "overwrite", path=path
        )
        return spark.table(f"{database}.{name}")

    return dict(
        zip(
            sources,
            run_concurrently(spark, [partial(publish_table, name) for name in sources]),
        )
    )


def publish_clean_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = CLEAN_DATABASE,
) -> DataFrame:
    """Publish all four sources to the catalog and reconcile their input and output row counts."""
    sources = read_sources(spark, data_dir)
    published = publish(
        spark, sources, output_dir or new_staging_path(spark, "published"), database
    )
    counts = union_all(
        table.select(F.lit(name).alias("table_name"), F.count("*").alias(count_column))
        for count_column, tables in (("rows_in", sources), ("rows_out", published))
        for name, table in tables.items()
    )
    return (
        counts.groupBy("table_name")
        .agg(F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"))
        .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out"))
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every roster row as CSV with ISO dates, then read the export back and return it."""
    roster = read_table(spark, data_dir, ROSTER)
    export_df = roster.withColumn("enrollment_date", iso_date("enrollment_date"))
    path = export_csv(
        export_df, output_dir or new_staging_path(spark, "export"), ROSTER.name
    )
    return read_export(spark, path, export_df.schema)
