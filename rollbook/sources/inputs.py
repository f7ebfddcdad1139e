"""Read a single source's raw rows from a Parquet, CSV or XLSX path."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import quoted
from rollbook.functions.fields import cast_or_null, unless_missing
from rollbook.functions.numbers import sum_or_zero
from rollbook.operators.fingerprints import fingerprint, row_hash
from rollbook.schemas import (
    POSITION_COLUMN,
    SOURCES,
    InputError,
    Table,
    check_column_names,
)
from rollbook.sources import filesystem, inbox
from rollbook.sources.csv_records import read_records
from rollbook.workspace import StagingArea


@dataclass(frozen=True)
class Input:
    """Raw rows and their source.

    ``was_numbered`` is true if row positions were generated on read. ``headings`` maps columns that
    had to be renamed for Spark to their original header names. ``ill_typed`` is a single-value
    DataFrame counting the fields that were read as null because their cast failed.
    """

    source: Table
    rows: DataFrame
    was_numbered: bool
    headings: dict[str, str] = field(default_factory=dict)
    ill_typed: DataFrame | None = None

    def digest(self) -> str:
        """Compute a digest of the column names, rows and positions in one parallel pass."""
        (data_fingerprint,) = self.rows.agg(
            fingerprint(row_hash(self.rows.columns))
        ).first()
        return hashlib.md5(
            f"{self.rows.columns}{data_fingerprint}".encode()
        ).hexdigest()


def read_input(
    spark: SparkSession, path: str, scratch: StagingArea, source: Table | None = None
) -> Input:
    """Read a ``.parquet``, ``.csv`` or ``.xlsx`` input.

    If omitted, ``source`` is inferred from the columns. ``path`` may be a directory of Parquet or
    CSV files that share a schema. Required columns are validated first, and extra columns are
    preserved. For duplicate header names, the first occurrence takes precedence. Without a position
    column, rows are numbered across files in name order, or by worksheet row. The returned rows are
    readable only for the lifetime of ``scratch``.
    """
    if not filesystem.glob(spark, path):
        raise InputError(f"There is no input at {path}.")
    extension = _file_extension(path)
    if extension == "parquet":
        df = spark.read.parquet(path)
        source = _resolve_source(df.columns, source)
        if was_numbered := POSITION_COLUMN not in df.columns:
            df = _with_row_numbers(df, scratch)
        data_cols = map(quoted, df.drop(POSITION_COLUMN).columns)
        return Input(
            source,
            df.select(F.col(POSITION_COLUMN).cast("bigint"), *data_cols),
            was_numbered,
        )
    if extension not in (inbox.CSV, inbox.XLSX):
        raise InputError(f"The input must end in .parquet, .csv or .xlsx: {path}.")
    read = read_records if extension == inbox.CSV else _read_workbook
    header, records = read(spark, path, scratch)
    return _build_typed_input(_resolve_source(header, source), header, records)


def file_md5(spark: SparkSession, path: str) -> str | None:
    """Return the MD5 the inbox would compute for a single CSV or XLSX file, otherwise None.

    MD5 cannot be computed in parallel, so this also returns None for files larger than one split.
    """
    if _file_extension(path) not in (
        inbox.CSV,
        inbox.XLSX,
    ) or not filesystem.is_single_split(spark, path):
        return None
    digests = (
        spark.read.format("binaryFile").load(path).select(F.md5("content")).collect()
    )
    return digests[0][0] if digests else hashlib.md5().hexdigest()


def _file_extension(path: str) -> str:
    return path.rstrip("/").rpartition(".")[2].lower()


def _resolve_source(column_names: list[str], source: Table | None) -> Table:
    candidates = (
        table for table in SOURCES.values() if set(table.required) <= set(column_names)
    )
    if not (source := source or next(candidates, None)):
        raise InputError(inbox.FAULT_MESSAGES["unknown_columns"])
    check_column_names(column_names, source.required)
    return source


def _build_typed_input(source: Table, header: list[str], records: DataFrame) -> Input:
    """Map fields to typed columns by their index in the header."""
    columns = {POSITION_COLUMN: F.col("position").cast("bigint")}
    headings = {}
    cast_failures = F.lit(0)
    for index, name in enumerate(header):
        raw_value = F.get("fields", index)
        if name not in source.types or header.index(name) < index:
            # Spark column names are case-insensitive, and this library reserves the "_" prefix.
            if name[:1] in ("", "_") or name.lower() in map(
                str.lower, [*source.types, *columns]
            ):
                headings[f"_extra{index}"], name = name, f"_extra{index}"
            columns[name] = unless_missing(raw_value)
        elif name == POSITION_COLUMN:
            columns[name] = raw_value.try_cast("bigint")
        else:
            columns[name] = cast_or_null(raw_value, source.types[name])
            if source.types[name] != "string":
                cast_failures += (
                    unless_missing(raw_value).isNotNull() & columns[name].isNull()
                ).cast("int")
    df = records.select([value.alias(name) for name, value in columns.items()])
    return Input(
        source,
        df,
        POSITION_COLUMN not in header,
        headings,
        records.agg(sum_or_zero(cast_failures)),
    )


def _with_row_numbers(df: DataFrame, scratch: StagingArea) -> DataFrame:
    """Number Parquet rows from 1, sorting only the split summaries to avoid a global row sort."""
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    indexed = df.select("*", split, F.col("_metadata.row_index").alias("_row"))
    splits = indexed.groupBy("_split").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_split")) - F.col("last")
    offsets = scratch.stage(splits.select("_split", offset.alias("_shift")), "splits")
    numbered = indexed.join(offsets, "_split").withColumn(
        POSITION_COLUMN, F.col("_row") + F.col("_shift")
    )
    return numbered.drop("_split", "_row", "_shift")


def _read_workbook(
    spark: SparkSession, path: str, scratch: StagingArea
) -> tuple[list[str], DataFrame]:
    files = spark.read.format("binaryFile").load(path)
    if filesystem.count_input_files(files) != 1:
        raise InputError(
            f"Expected one workbook at {path}. Load several through the inbox."
        )
    inbox_df = files.withColumns({"file_id": F.lit(1), "file_path": F.col("path")})
    parsed = scratch.stage(inbox.open_files(inbox_df, [inbox.XLSX]), "sheet")
    sheet = parsed.select("header").first()
    if not sheet or not sheet.header:
        raise InputError(inbox.FAULT_MESSAGES["bad_workbook"])
    return [name or "" for name in sheet.header], parsed.select(F.inline("records"))
