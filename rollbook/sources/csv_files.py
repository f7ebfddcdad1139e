"""Write and read CSV exports, either as a whole table or as one file per key.

Exports use the standard dialect: UTF-8, comma-delimited, a header in every file, quotes escaped by
doubling inside quoted fields, and backslashes treated as literals.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.columns import quoted
from rollbook.schemas import POSITION_COLUMN
from rollbook.sources import filesystem, mounted_files
from rollbook.workspace import run_concurrently, staged

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def export_path(folder: str, name: str) -> str:
    """Return the path of the named export under ``folder``."""
    return f"{folder}/{name}.csv"


def export_csv(
    df: DataFrame, folder: str, name: str, headings: Mapping[str, str] | None = None
) -> str:
    """Write ``df`` as CSV files, overwriting any export with the same name, and return the path.

    Null and ``''`` are both written as an empty field; all other text is preserved exactly.
    ``headings`` optionally maps column names to header names, which may include duplicates.
    """
    path = export_path(folder, name)
    # Cast timestamps to strings so that fractional seconds are written only when nonzero.
    timestamp_cols = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output = df.withColumns(
        {column: F.col(quoted(column)).cast("string") for column in timestamp_cols}
    )
    output = output.toDF(
        *((headings or {}).get(column, column) for column in df.columns)
    )
    output.write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue="", lineSep="\n"
    ).csv(path)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by :func:`export_csv`. Only empty fields are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
    )


def write_csv_per_key(
    records: DataFrame, key: str, path: str, keep_others: bool = False
) -> None:
    """Write one CSV file per ``key`` to ``<path>/<key>=<value>``, overwriting any existing file.

    ``records`` contains the key, a position and string ``fields``. The first record of each key is
    its header. All records of a key must have the same number of fields and fit in one task. The
    whole export is overwritten unless ``keep_others`` is set, which preserves the other partitions.
    """
    spark = records.sparkSession
    local_root = filesystem.mounted_path(spark, path)
    if local_root is None:
        _write_partitions(records, key, path, keep_others)
        return

    key_col = F.col(key).cast("string").alias(key)
    lines = records.select(
        key_col,
        POSITION_COLUMN,
        _to_csv_line(F.col("fields")).cast("binary").alias("line"),
    )
    ordered = (
        _repartition_by_key(lines, key)
        .sortWithinPartitions(key, POSITION_COLUMN)
        .drop(POSITION_COLUMN)
    )
    unwritten = mounted_files.write_lines(ordered, key, local_root)
    if keep_others:
        with staged(unwritten, "unwritten") as pending_keys:
            if not pending_keys.isEmpty():
                _write_partitions(
                    records.join(pending_keys, key, "left_semi"), key, path, keep_others
                )
    else:
        # The tasks run inside the overwrite job: after it deletes the old export and before it
        # writes the _SUCCESS marker.
        writer = unwritten.write.mode("overwrite").partitionBy(key)
        writer.option("partitionOverwriteMode", "static").csv(path)


def read_csv_per_key(entries: DataFrame, key: str, path: str) -> DataFrame:
    """Add each entry's ``file_path`` and ``content``, as written by :func:`write_csv_per_key`.

    Entries without a file are dropped.
    """
    spark = entries.sparkSession
    if local_root := filesystem.mounted_path(spark, path):
        return mounted_files.read_files(
            _repartition_by_key(entries, key), key, local_root
        )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    binary_files = reader.load(filesystem.glob(spark, filesystem.literal_pattern(path)))
    key_value = F.regexp_extract("path", rf"{key}=([^/]+)/[^/]+\z", 1)
    files = binary_files.select(
        key_value.alias(key), F.col("path").alias("file_path"), "content"
    )
    return entries.join(files, key)


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    # Set the partition count explicitly. Otherwise Spark would coalesce partitions by size and
    # assign thousands of small files to one task.
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _to_csv_line(fields: Column) -> Column:
    """Format string fields as a CSV line, quoting a leading ``#`` so it isn't read as a comment."""

    def quote_if_needed(field: Column, index: Column) -> Column:
        needs_quoting = field.rlike(r'[",\r\n]') | (
            (index == 0) & field.startswith("#")
        )
        quoted_field = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(needs_quoting, quoted_field).otherwise(field)

    # Fast path: most records need no quoting, so check the whole record before checking each field.
    has_special_chars = F.array_join(fields, "").rlike(r'[",\r\n#]')
    escaped = F.when(has_special_chars, F.transform(fields, quote_if_needed)).otherwise(
        fields
    )
    return F.concat(F.array_join(escaped, ",", ""), F.lit("\n"))


def _write_partitions(
    records: DataFrame, key: str, path: str, keep_others: bool
) -> None:
    """Write with Spark's CSV writer, once per field count because it requires a fixed schema."""
    spark = records.sparkSession
    width = F.col("width")
    options = {**_CSV_OPTIONS, "header": False, "emptyValue": "", "lineSep": "\n"}

    def write(df: DataFrame, num_columns: int, overwrite_mode: str) -> None:
        fields = (F.col("fields")[index] for index in range(num_columns))
        ordered = (
            _repartition_by_key(df, key)
            .sortWithinPartitions(key, POSITION_COLUMN)
            .select(key, *fields)
        )
        writer = ordered.write.mode("overwrite").partitionBy(key)
        writer.options(**options, partitionOverwriteMode=overwrite_mode).csv(path)

    with staged(
        records.withColumn("width", F.size("fields")), "csv-records", "width"
    ) as staged_df:
        widths = [row.width for row in staged_df.select(width).distinct().collect()]
        if not keep_others:
            first_width = widths.pop() if widths else 1
            write(staged_df.filter(width == first_width), first_width, "static")
        run_concurrently(
            spark,
            [
                partial(write, staged_df.filter(width == n), n, "dynamic")
                for n in widths
            ],
        )
