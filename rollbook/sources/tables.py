"""Read and write Parquet tables stored as ``<name>.parquet`` in a shared directory."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.schemas import POSITION_COLUMN, SOURCES, Table


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several raw tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_sources(
    spark: SparkSession, data_dir: str, sources: Iterable[Table] = SOURCES.values()
) -> dict[str, DataFrame]:
    """Read raw sources (all four by default) into a dict keyed by name."""
    return {source.name: read_table(spark, data_dir, source) for source in sources}


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return a DataFrame over the written files."""
    path = table_path(folder, name)
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_source(rows: DataFrame, data_dir: str, source: Table) -> None:
    """Write ``rows`` as a source table, casting to its schema and dropping undeclared columns."""
    declared_columns = [name for name in rows.columns if name in source.types]
    cast_columns = [F.col(name).cast(source.types[name]) for name in declared_columns]
    write_table(rows.select(*cast_columns), data_dir, source.name)


def create_views(spark: SparkSession, data_dir: str, prefix: str = "") -> None:
    """Register the four raw sources as temporary views named ``<prefix><source>``."""
    for name, df in read_sources(spark, data_dir).items():
        df.createOrReplaceTempView(prefix + name)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_arrival(
    df: DataFrame, num_batches: int, order_column: str = POSITION_COLUMN
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of similar size, with each row in exactly one."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = sorted(
        {
            int(boundary)
            for boundary in df.approxQuantile(order_column, probabilities, 0.01)
        }
    )
    batches = []
    for boundary in boundaries:
        batches.append(df.filter(F.col(order_column) <= boundary))
        df = df.filter(F.col(order_column) > boundary)
    return [*batches, df]
