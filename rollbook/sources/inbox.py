"""Represent delivered files as a DataFrame with one row per file, including its binary content.

:func:`open_files` parses files without a shuffle, repartitioning first only if the inbox is too
small to use the available cores. :func:`records` then maps columns by each file's own header to
combine files with different schemas into one typed DataFrame.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import evaluate_once
from rollbook.functions.fields import cast_or_null, unless_missing
from rollbook.schemas import EXTRAS_COLUMN, POSITION_COLUMN, SOURCES, Table
from rollbook.sources import csv_text, filesystem, workbook
from rollbook.sources.tables import union_all
from rollbook.workspace import stage

CSV = "csv"
XLSX = "xlsx"

MAX_BROADCAST_FILES = 1_000_000
_BITMAP_WORDS = 1 << 20

# Error messages by fault code, telling the sender why a file cannot be loaded.
FAULT_MESSAGES = {
    "not_found": "The file was listed but could not be found.",
    "bad_extension": "Only .csv and .xlsx files can be loaded.",
    "bad_workbook": "The workbook is damaged, or its first sheet has no header.",
    "not_utf8": "The file is not UTF-8 text. Save it as CSV UTF-8.",
    "open_quote": "A quoted field never closes. The file may have been cut off.",
    "no_header": "The file is empty.",
    "long_record": "A record has more fields than the header.",
    "missing_columns": "The header lacks columns that this type of file must have.",
    "unknown_columns": "The header fits none of the four types of file.",
}

TIME_COLUMNS = frozenset(
    name
    for source in SOURCES.values()
    for name, dtype in source.types.items()
    if dtype == "timestamp_ntz"
)


def list_files(
    spark: SparkSession,
    paths: Sequence[str],
    declared_type: str | None = None,
    force_rerun: bool = False,
) -> DataFrame:
    """Build an inbox from ``paths``, which may be files, directories or glob patterns.

    File IDs increase in path order but are not consecutive. A path with no matches gets a row with
    null content. Spark lists the directories, so the file names in them never pass through Python.
    """
    glob_results = {path: filesystem.glob(spark, path) for path in paths}
    roots = filesystem.remove_nested_paths(
        match for matches in glob_results.values() for match in matches
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(list(map(filesystem.literal_pattern, roots)))

    missing_paths = F.lit(
        [path for path, matches in glob_results.items() if not matches]
    ).cast("array<string>")
    path_dfs = [
        filesystem.input_paths(files).withColumn("exists", F.lit(True)),
        spark.range(1).select(F.explode(missing_paths).alias("path")),
    ]
    numbered = (
        union_all(path_dfs)
        .orderBy("path")
        .withColumn("file_id", F.monotonically_increasing_id() + 1)
    )
    listing = stage(numbered, "listing")
    # Spark lists empty files but returns no rows for them.
    empty_or_missing = listing.join(files, "path", "left_anti").withColumn(
        "content", F.when(F.col("exists"), F.lit(b""))
    )
    return union_all(
        [files.join(broadcast_if_small(listing), "path"), empty_or_missing]
    ).select(
        "file_id",
        F.col("path").alias("file_path"),
        F.coalesce("modificationTime", F.now())
        .cast("timestamp_ntz")
        .alias("listed_at"),
        F.lit(declared_type).cast("string").alias("declared_type"),
        F.lit(force_rerun).alias("force_rerun"),
        "content",
    )


def file_format() -> Column:
    """Return ``csv`` or ``xlsx`` from the ``file_path`` extension (case-insensitive), else null."""
    path = F.col("file_path")
    return F.when(path.rlike(r"(?i)\.csv\z"), CSV).when(
        path.rlike(r"(?i)\.xlsx\z"), XLSX
    )


def with_digest(inbox: DataFrame) -> DataFrame:
    """Add ``input_md5`` and ``size_bytes``, which are null if the file's content is null."""
    return inbox.withColumns(
        {
            "input_md5": F.md5("content"),
            "size_bytes": F.length("content").cast("bigint"),
        }
    )


def broadcast_if_small(metadata: DataFrame) -> DataFrame:
    """Broadcast file metadata (one narrow row per file) to avoid shuffling file content in a join.

    This triggers a count, so ``metadata`` should already be materialised. Above
    ``MAX_BROADCAST_FILES`` rows, the hint is omitted and the join shuffles.
    """
    return (
        F.broadcast(metadata) if metadata.count() <= MAX_BROADCAST_FILES else metadata
    )


def prefilter_files(inbox: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Filter the inbox to the given ``file_id`` values without a shuffle, allowing false positives.

    The IDs are broadcast as a fixed-size bitmap, in which only widely separated IDs can collide.
    """
    word_index = F.pmod(F.shiftright("file_id", 6), F.lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = F.expr("shiftleft(1L, int(file_id & 63))")
    bitmap = F.broadcast(
        file_ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = inbox.select("*", word_index).join(bitmap, "_word")
    return joined.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def open_files(
    inbox: DataFrame,
    formats: Collection[str] = (CSV, XLSX),
    only: DataFrame | None = None,
) -> DataFrame:
    """Parse each file, replacing ``content`` with ``header``, ``records`` and ``fault`` columns.

    Each record has its ``position`` in the file and its string ``fields``. ``fault`` is null for a
    readable file, otherwise a key of :data:`FAULT_MESSAGES`. If ``formats`` has only one format,
    all other files are dropped. ``only`` filters the files through :func:`prefilter_files`.
    """
    format_col = file_format()
    content = F.col("content")
    files = (
        inbox
        if {CSV, XLSX} <= set(formats)
        else inbox.filter(format_col.isin(*formats))
    )
    if only is not None:
        files = prefilter_files(files, only)
    num_cores = inbox.sparkSession.sparkContext.defaultParallelism
    if 2 * filesystem.count_splits(inbox) <= num_cores:
        # With so few input partitions, at least half of the cores would be idle.
        files = files.repartition(num_cores, "file_id")

    text = content.cast("string")
    lines = F.when(
        (format_col == CSV) & F.is_valid_utf8(text), csv_text.split_records(text)
    )
    files = files.withColumn("_lines", evaluate_once(lines))

    sheet = _parse_csv_sheet(F.col("_lines"))
    if XLSX in formats:
        sheet = F.coalesce(
            workbook.parse_first_sheet(
                F.when(format_col == XLSX, content), TIME_COLUMNS
            ),
            sheet,
        )
    files = files.withColumn("_sheet", evaluate_once(sheet)).select("*", "_sheet.*")

    has_extra_fields = F.exists(
        "records", lambda record: F.size(record["fields"]) > F.size("header")
    )
    fault = (
        F.when(content.isNull(), "not_found")
        .when(format_col.isNull(), "bad_extension")
        .when(format_col == XLSX, F.when(F.isnull("header"), "bad_workbook"))
        .when(F.isnull("_lines"), "not_utf8")
        .when(
            csv_text.has_open_quote(F.try_element_at("_lines", F.lit(-1))), "open_quote"
        )
        .when(F.isnull("header"), "no_header")
        .when(has_extra_fields, "long_record")
    )
    return files.withColumn("fault", evaluate_once(fault)).drop(
        "content", "_lines", "_sheet"
    )


def _parse_csv_sheet(lines: Column) -> Column:
    def parse_record(line: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("position"), csv_text.split_fields(line).alias("fields")
        )

    header = csv_text.split_fields(F.get(lines, 0))
    body = F.transform(F.slice(lines, 2, F.size(lines)), parse_record)
    return F.when(
        F.size(lines) > 0, F.struct(header.alias("header"), body.alias("records"))
    )


def missing_columns(source: Table) -> Column:
    """Return the source's required columns that are missing from a parsed file's header."""
    return F.array_except(F.lit(source.required), "header")


def matches_source_schema(source: Table) -> Column:
    """Return whether a file parsed successfully and has all of the source's required columns."""
    return F.isnull("fault") & (F.size(missing_columns(source)) == 0)


def declared_source() -> Column:
    """Return the file's ``declared_type`` if it names a known source, otherwise null."""
    declared = F.col("declared_type")
    return F.when(declared.isin(*SOURCES), declared)


def detected_source(declared: Column | None = None) -> Column:
    """Return the name of the first source whose schema matches a parsed file, or null.

    If ``declared`` is given and not null, only that source is considered.
    """
    matches = []
    for name, source in SOURCES.items():
        is_candidate = (
            F.lit(True) if declared is None else declared.isNull() | (declared == name)
        )
        matches.append(F.when(is_candidate & matches_source_schema(source), name))
    return F.coalesce(*matches)


def header_indices(names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1."""
    return F.transform(
        F.lit(list(names)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )


def records(
    parsed_files: DataFrame, types: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Explode parsed files into one row per record, with ``keep`` columns, position and values.

    ``types`` maps the columns to read to their data types. A value is null if its column or field
    is missing, or if the cast fails. ``keep`` may include the raw ``fields``.
    """
    with_indices = parsed_files.withColumn("_places", header_indices(list(types)))
    values = [
        cast_or_null(F.get("fields", F.col("_places")[index]), dtype).alias(name)
        for index, (name, dtype) in enumerate(types.items())
    ]
    exploded = with_indices.select("*", F.inline("records"))
    return exploded.select(
        *keep, F.col("position").cast("bigint").alias(POSITION_COLUMN), *values
    )


def source_records(
    parsed_files: DataFrame, source: Table, keep: Sequence[str]
) -> DataFrame:
    """Extract records from parsed files using the schema of the source's raw table."""
    return records(
        parsed_files, {name: source.types[name] for name in source.data_columns}, keep
    )


def extra_headings(source: Table) -> Column:
    """Return a parsed file's distinct, non-empty header names not in the source schema, in order."""
    return F.array_except(F.array_compact("header"), F.lit(["", *source.data_columns]))


def records_with_extras(
    parsed_files: DataFrame, source: Table, keep: Sequence[str]
) -> DataFrame:
    """Like :func:`source_records`, but also collect the :func:`extra_headings` fields in a map."""
    indices = F.transform(
        "_headings", lambda name: F.array_position("header", name).cast("int") - 1
    )
    with_indices = parsed_files.withColumn(
        "_headings", extra_headings(source)
    ).withColumn("_extra_places", indices)
    temp_cols = ["_headings", "_extra_places", "fields"]
    values = F.transform(
        "_extra_places", lambda index: unless_missing(F.get("fields", index))
    )
    df = source_records(with_indices, source, [*keep, *temp_cols])
    return df.withColumn(EXTRAS_COLUMN, F.map_from_arrays("_headings", values)).drop(
        *temp_cols
    )
