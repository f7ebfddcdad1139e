"""Export each distinct loaded file as a cleaned CSV file for downstream tools."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.schemas import EXTRAS_COLUMN, POSITION_COLUMN, SOURCES, Table
from rollbook.sources.csv_files import read_csv_per_key, write_csv_per_key
from rollbook.sources.inbox import CSV, extra_headings, open_files
from rollbook.sources.tables import union_all

# Cleaned column types across all sources. Columns with the same name have the same type.
_CLEANED_COLUMN_TYPES = {
    name: dtype
    for source in SOURCES.values()
    for name, dtype in source.cleaned_types.items()
}


class CleanedFiles:
    """A directory with one CSV file per content digest, under ``input_md5=<digest>``.

    Each file has a header row. Its source's columns come first, starting with the record number in
    the input file, followed by any extra input columns under their original names.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self, files: DataFrame, cleaned_by_source: Mapping[str, DataFrame]
    ) -> None:
        """Write the cleaned records of the parsed ``files``, which must have distinct digests.

        An existing file with the same digest is overwritten.
        """

        def build_csv_rows(source: Table) -> DataFrame:
            source_files = files.filter(F.col("file_type") == source.name)
            values = F.array(*(F.col(name).cast("string") for name in source.types))
            fields = F.concat(values, F.map_values(EXTRAS_COLUMN)).alias("fields")
            header = F.concat(F.lit(list(source.types)), extra_headings(source))
            body = (
                cleaned_by_source[source.name]
                .join(source_files, "file_id")
                .select("input_md5", POSITION_COLUMN, fields)
            )
            return body.union(source_files.select("input_md5", F.lit(0), header))

        csv_rows = union_all(
            build_csv_rows(SOURCES[name]) for name in cleaned_by_source
        )
        write_csv_per_key(csv_rows, "input_md5", self.path, keep_others=True)

    def records(self, entries: DataFrame) -> DataFrame:
        """Read the records for the digests in ``entries``, with the columns of all sources.

        Empty fields become null. ``extras`` lists the extra columns as ``name=value;...``.
        """
        parsed_files = open_files(
            read_csv_per_key(entries, "input_md5", self.path), [CSV]
        )

        def lookup_by_header(get_value: Callable[[Table], object]) -> Column:
            return F.coalesce(
                *(
                    F.when(
                        F.slice("header", 1, len(s.types)) == F.lit(list(s.types)),
                        get_value(s),
                    )
                    for s in SOURCES.values()
                )
            )

        source_header = F.slice("header", 1, "width")
        column_indices = F.transform(
            F.lit(list(_CLEANED_COLUMN_TYPES)),
            lambda name: F.array_position(source_header, name) - 1,
        )
        rows = (
            parsed_files.withColumns(
                {
                    "file_type": lookup_by_header(lambda s: s.name),
                    "width": lookup_by_header(lambda s: len(s.types)),
                }
            )
            .withColumn("places", column_indices.cast("array<int>"))
            .select("*", F.inline("records"))
        )
        typed_columns = [
            F.nullif(F.get("fields", F.col("places")[index]), F.lit(""))
            .cast(dtype)
            .alias(name)
            for index, (name, dtype) in enumerate(_CLEANED_COLUMN_TYPES.items())
        ]
        extra_slices = (
            F.slice(name, F.col("width") + 1, F.size(name))
            for name in ("header", "fields")
        )
        extras = F.zip_with(
            *extra_slices, lambda name, value: F.concat_ws("=", name, value)
        )
        return rows.select(
            "file_id",
            F.col("fields")[0].cast("bigint").alias("record_no"),
            "file_type",
            "input_md5",
            *typed_columns,
            F.nullif(F.array_join(extras, ";"), F.lit("")).alias("extras"),
        )
