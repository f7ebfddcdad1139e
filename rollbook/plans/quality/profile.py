"""Table-level checks: column profiling, and fingerprints that verify rerun consistency."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import quoted
from rollbook.functions.numbers import sum_or_zero
from rollbook.functions.text import strip
from rollbook.operators.fingerprints import fingerprint, row_hash
from rollbook.schemas import POSITION_COLUMN
from rollbook.sources.tables import read_sources, union_all, write_table
from rollbook.workspace import new_staging_path, run_concurrently


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact null, blank and distinct counts, and its most frequent value.

    The table is scanned once to count frequencies by column and value. All statistics are then
    aggregated from those frequencies.
    """
    cells = F.array(
        *(_encode_cell(index, *column) for index, column in enumerate(df.dtypes))
    )
    frequencies = df.select(F.inline(cells)).groupBy("place", "text", "number").count()
    # Add a zero count per column so that an empty table still has all its columns profiled.
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("count")
    )

    text, count = F.col("text"), F.col("count")
    is_null = text.isNull() & F.isnull("number")
    most_frequent = F.min(F.when(text.isNotNull(), F.struct(-count, text)))
    return (
        union_all([frequencies, zero_counts])
        .groupBy("place")
        .agg(
            F.get(F.lit(df.columns), "place").alias("column_name"),
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(F.when(is_null, count)).alias("null_count"),
            sum_or_zero(F.when(strip(text) == "", count)).alias("blank_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(count)).alias("top_count"),
            most_frequent["text"].alias("top_text"),
        )
        .drop("place")
    )


def _encode_cell(index: int, name: str, dtype: str) -> Column:
    """Encode a cell as a common struct: strings as ``text``, other types hashed to ``number``."""
    value = F.col(quoted(name))
    # The hash is collision-free for values of up to eight bytes, and cheaper than a string cast.
    number = F.when(value.isNotNull(), F.xxhash64(value))
    text, number = (value, F.lit(None)) if dtype == "string" else (F.lit(None), number)
    return F.struct(
        F.lit(index).alias("place"),
        text.cast("string").alias("text"),
        number.cast("bigint").alias("number"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every data column in the four source tables."""
    return union_all(
        profile_columns(table.drop(POSITION_COLUMN)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, table in read_sources(spark, data_dir).items()
    )


def _summarise_table(name: str, label: str, df: DataFrame) -> DataFrame:
    digest = fingerprint(row_hash(df.columns))
    summary = F.struct(F.count("*").alias("rows"), digest.alias("digest"))
    return df.select(F.lit(name).alias("table_name"), summary.alias(label))


def check_rerun_consistency(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Deduplicate and write each table twice with different partitioning, and compare fingerprints.

    The copy in ``output`` is unpartitioned; the copy in ``rerun`` has two hash partitions.
    """

    def run_unpartitioned(name: str) -> DataFrame:
        written_df = write_table(tables[name].distinct(), f"{output_dir}/output", name)
        return _summarise_table(name, "output", written_df)

    def run_partitioned(name: str) -> DataFrame:
        df = tables[name].distinct()
        partitioned_df = df.withColumn("half", F.pmod(row_hash(df.columns), F.lit(2)))
        written_df = write_table(
            partitioned_df, f"{output_dir}/rerun", name, partition_by="half"
        )
        return _summarise_table(name, "rerun", written_df.drop("half"))

    runs = [
        partial(run, name)
        for name in tables
        for run in (run_unpartitioned, run_partitioned)
    ]
    input_summaries = [
        _summarise_table(name, "input", table) for name, table in tables.items()
    ]
    return (
        union_all(input_summaries + run_concurrently(spark, runs))
        .groupBy("table_name")
        .agg(*(F.max(label).alias(label) for label in ("input", "output", "rerun")))
        .select(
            "table_name",
            F.col("input.rows").alias("rows_in"),
            F.col("output.rows").alias("rows_out"),
            F.col("input.digest").alias("input_fingerprint"),
            F.col("output.digest").alias("output_fingerprint"),
            F.col("rerun.digest").alias("rerun_fingerprint"),
            (F.col("output.digest") == F.col("rerun.digest")).alias("rerun_matches"),
            (F.col("input.digest") != F.col("output.digest")).alias("changed"),
        )
    )


def table_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each source yields the same distinct rows regardless of output partitioning."""
    tables = {
        name: table.drop(POSITION_COLUMN)
        for name, table in read_sources(spark, data_dir).items()
    }
    return check_rerun_consistency(
        spark, tables, output_dir or new_staging_path(spark, "fingerprints")
    )
