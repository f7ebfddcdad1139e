"""Pre-load checks for inbox files: source detection, validation and duplicate detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.fields import cast_or_null, unless_missing
from rollbook.operators.joins import salted_join
from rollbook.schemas import INBOX, PROCESSED_FILES, SOURCES
from rollbook.sources.inbox import (
    CSV,
    FAULT_MESSAGES,
    declared_source,
    detected_source,
    header_indices,
    missing_columns,
    open_files,
    with_digest,
)
from rollbook.sources.tables import read_table, read_tables, union_all, write_table
from rollbook.workspace import new_staging_path, stage

# Non-string columns across all sources, mapped to the data types they are validated against.
CHECKED_COLUMNS = {
    name: data_type
    for source in SOURCES.values()
    for name, data_type in source.cleaned_types.items()
    if data_type != "string"
}


def compare_headers(inbox: DataFrame) -> DataFrame:
    """Compare each readable file's header with its declared source, or else the closest match.

    Returns that source as ``checked_as``, plus sorted arrays of the ``missing`` and ``extra``
    column names.
    """
    declared = declared_source()
    candidates = [
        F.struct(
            (~declared.eqNullSafe(name)).alias("undeclared"),
            F.size(missing_columns(source)).alias("distance"),
            F.lit(precedence).alias("precedence"),
            F.lit(name).alias("name"),
            F.lit(source.required).alias("required"),
        )
        for precedence, (name, source) in enumerate(SOURCES.items())
    ]
    readable_files = open_files(inbox).filter(F.isnull("fault"))
    return readable_files.withColumn("best", F.least(*candidates)).select(
        "file_id",
        F.col("best.name").alias("checked_as"),
        declared.isNotNull().alias("overridden"),
        F.sort_array(F.array_except("best.required", "header")).alias("missing"),
        F.sort_array(F.array_except("header", "best.required")).alias("extra"),
    )


def detect_table_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable file's source (or ``unknown``) and its missing and extra columns."""
    has_required_columns = F.size("missing") == 0
    return compare_headers(read_table(spark, data_dir, INBOX)).select(
        "file_id",
        F.when(has_required_columns, F.col("checked_as"))
        .otherwise("unknown")
        .alias("file_type"),
        "checked_as",
        "overridden",
        F.array_join("missing", ",").alias("missing_columns"),
        F.array_join("extra", ",").alias("extra_columns"),
    )


def missing_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files missing each required column, to detect schema drift in templates."""
    return (
        compare_headers(read_table(spark, data_dir, INBOX))
        .select("file_id", "checked_as", F.explode("missing").alias("column_name"))
        .groupBy("checked_as", "column_name")
        .agg(F.count("*").alias("files"), F.min("file_id").alias("first_file_id"))
    )


def rejection_reason() -> Column:
    """Return the rejection reason for an opened file, or null if it can be loaded."""
    declared = declared_source()
    schema_error = F.when(declared.isNull(), "unknown_columns").otherwise(
        "missing_columns"
    )
    return F.coalesce("fault", F.when(detected_source(declared).isNull(), schema_error))


def rejection_message(reason: Column) -> Column:
    """Map a rejection reason to a human-readable message, preserving nulls."""
    messages = F.map_from_arrays(
        F.lit(list(FAULT_MESSAGES)), F.lit(list(FAULT_MESSAGES.values()))
    )
    return F.try_element_at(messages, reason)


def find_rejections(inbox: DataFrame) -> DataFrame:
    """Return files that cannot be loaded, with a ``reason`` and a ``message`` for the sender."""
    reasons = F.explode(F.array_compact(F.array(rejection_reason())))
    rejected = open_files(inbox).select("file_id", "file_path", reasons.alias("reason"))
    return rejected.withColumn("message", rejection_message(F.col("reason")))


def rejected_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rejected files table and return it without the ``message`` column."""
    rejections = find_rejections(read_table(spark, data_dir, INBOX))
    output_dir = output_dir or new_staging_path(spark, "rejections")
    return write_table(rejections, output_dir, "rejected_files").drop("message")


def find_record_errors(inbox: DataFrame) -> DataFrame:
    """Find CSV records with the wrong field count, and type errors in the remaining records."""

    def build_error(column_name: str, error_type: Column, raw_value: Column) -> Column:
        return F.struct(
            F.lit(column_name).alias("column_name"),
            error_type.alias("fault"),
            raw_value.alias("raw_value"),
        )

    length_diff = F.size("fields") - F.col("width")
    length_error = F.when(length_diff < 0, "short_record").otherwise("long_record")
    errors = [F.when(length_diff != 0, build_error("", length_error, F.lit(None)))]
    for index, (name, data_type) in enumerate(CHECKED_COLUMNS.items()):
        field = F.get("fields", F.col("places")[index])
        is_invalid = (
            (length_diff == 0)
            & unless_missing(field).isNotNull()
            & cast_or_null(field, data_type).isNull()
        )
        errors.append(F.when(is_invalid, build_error(name, F.lit("bad_value"), field)))

    return (
        open_files(inbox, [CSV])
        .filter("fault IS NULL OR fault = 'long_record'")
        .withColumns(
            {"width": F.size("header"), "places": header_indices(list(CHECKED_COLUMNS))}
        )
        .select("file_id", "width", "places", F.inline("records"))
        .select(
            "file_id",
            F.col("position").cast("bigint").alias("record_no"),
            F.inline(F.array_compact(F.array(*errors))),
        )
    )


def csv_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records and fields in inbox CSV files, for senders to correct."""
    return find_record_errors(read_table(spark, data_dir, INBOX))


def fingerprint_files(inbox: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return each file's digest, its copy count and whether its content was already processed.

    ``path_versions`` counts the distinct digests for the file's path. File contents are read
    once, and only digests are shuffled.
    """
    hashed_files = with_digest(inbox.filter(F.col("content").isNotNull()))
    files = stage(hashed_files.drop("content"), "digests")
    digest_stats = (
        union_all([files, processed_files.select("input_md5")])
        .groupBy("input_md5")
        .agg(
            F.count("file_id").alias("copies"),
            F.min("file_id").alias("first_file_id"),
            F.bool_or(F.isnull("file_id")).alias("already_processed"),
        )
    )
    path_stats = files.groupBy("file_path").agg(
        F.count_distinct("input_md5").alias("path_versions")
    )
    enriched = salted_join(files, digest_stats, ["input_md5"], spread_by=["file_id"])
    return salted_join(
        enriched, path_stats, ["file_path"], spread_by=["file_id"], sized_like=files
    )


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox file's digest, duplicate statistics and already-processed flag."""
    return fingerprint_files(
        *read_tables(spark, data_dir, INBOX, PROCESSED_FILES)
    ).select(
        "file_id",
        "size_bytes",
        "input_md5",
        "copies",
        "first_file_id",
        "already_processed",
        "path_versions",
    )


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files as ``new``, ``forced`` or ``skipped_duplicate``, comparing digests only."""
    files = fingerprint_files(*read_tables(spark, data_dir, INBOX, PROCESSED_FILES))
    is_new = ~F.col("already_processed") & (F.col("file_id") == F.col("first_file_id"))
    decision = F.when(is_new, "new").when(F.col("force_rerun"), "forced")
    return files.select(
        "file_id",
        "input_md5",
        decision.otherwise("skipped_duplicate").alias("decision"),
    )
