"""Parse the JSON logs of previous runs into tables.

Logs use either the *script* layout, which this library also writes, or a legacy *batch* layout with
different field names and free-text issues. A field of the wrong JSON type is parsed as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import evaluate_once
from rollbook.functions.text import is_full_match
from rollbook.schemas import RUN_LOGS
from rollbook.sources.tables import read_table, write_table
from rollbook.workspace import new_staging_path, stage

# Field mapping for each layout. A log matches the first layout whose time field is non-null.
LAYOUTS = {
    "script": {
        "time": "run_timestamp_utc",
        "file": "input_path",
        "digest": "input_md5",
        "seconds": "processing_time_seconds",
    },
    "batch": {
        "time": "timestamp_utc",
        "file": "input_file",
        "digest": "input_hash_md5",
        "seconds": "processing_time_s",
    },
}
UNREADABLE = "unreadable"

_COMMON_FIELDS = ["status", "rows_in", "rows_out", "issues_found", "error"]
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOCAL_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_OFFSET = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def _parse_json_object(text: Column, fields: list[str]) -> Column:
    """Parse ``fields`` as variants, returning null unless the whole text is one JSON object.

    Parsing into a struct stops after the first value and ignores errors inside a field. To validate
    the text, it is first parsed inside an array, followed by a sentinel that it cannot contain. It
    is valid only if the sentinel is parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.format_string("[%s,%s]", text, sentinel), "array<string>", _STRICT_JSON
    )
    is_single_object = text.rlike(r"\A\s*\{") & (F.get(elements, 1) == sentinel)
    schema = ", ".join(f"{name} variant" for name in fields)
    return F.when(is_single_object, F.from_json(text, schema))


def _cast_if_json_type(value: Column, json_types: str, dtype: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(f"^(?:{json_types})"), value.try_cast(dtype)
    )


def _variant_to_string(value: Column) -> Column:
    return _cast_if_json_type(value, "STRING", "string")


def _variant_to_bigint(value: Column) -> Column:
    return _cast_if_json_type(value, "BIGINT", "bigint")


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp to UTC, ignoring the session time zone. No offset means UTC."""
    with_offset = F.when(is_full_match(text, _LOCAL_TIME + _OFFSET), text).when(
        is_full_match(text, _LOCAL_TIME), F.concat(text, F.lit("Z"))
    )
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        with_offset.try_cast("timestamp_ltz")
    )
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def parse_logs(logs: DataFrame) -> DataFrame:
    """Return one typed row per ``log_id``, with parsed ``issues`` or, if unreadable, raw text."""
    fields = _COMMON_FIELDS + [
        name for layout in LAYOUTS.values() for name in layout.values()
    ]
    log = F.col("log")
    candidates = []
    for layout, field_map in LAYOUTS.items():
        mapped = (log[name].alias(alias) for alias, name in field_map.items())
        common = (log[name].alias(name) for name in _COMMON_FIELDS)
        has_time = F.schema_of_variant(log[field_map["time"]]) != "VOID"
        candidates.append(
            F.when(has_time, F.struct(F.lit(layout).alias("layout"), *mapped, *common))
        )

    def parse_issue(issue: Column) -> Column:
        name, count = (
            F.try_variant_get(issue, path, "variant") for path in ("$.issue", "$.count")
        )
        return F.struct(
            _variant_to_string(name).alias("issue"),
            _variant_to_bigint(count).alias("count"),
        )

    run = F.col("run")
    issues = run["issues_found"].try_cast("array<variant>")
    return (
        logs.distinct()
        .withColumn("log", evaluate_once(_parse_json_object(F.col("log_json"), fields)))
        .withColumn("run", F.coalesce(*candidates))
        .select(
            "log_id",
            F.coalesce(run["layout"], F.lit(UNREADABLE)).alias("layout"),
            _parse_utc_timestamp(_variant_to_string(run["time"])).alias("run_time_utc"),
            _variant_to_string(run["file"]).alias("input_file"),
            _variant_to_string(run["digest"]).alias("input_md5"),
            F.lower(_variant_to_string(run["status"])).alias("status"),
            _variant_to_bigint(run["rows_in"]).alias("rows_in"),
            _variant_to_bigint(run["rows_out"]).alias("rows_out"),
            F.try_subtract(
                _variant_to_bigint(run["rows_in"]), _variant_to_bigint(run["rows_out"])
            ).alias("rows_dropped"),
            F.array_size(issues).alias("issue_count"),
            _cast_if_json_type(run["seconds"], "BIGINT|DECIMAL|DOUBLE", "double").alias(
                "seconds"
            ),
            _variant_to_string(run["error"]).alias("error"),
            F.transform(issues, parse_issue).alias("issues"),
            F.when(run.isNull(), F.col("log_json")).alias("log_json"),
        )
    )


def run_log_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write past runs to ``run_audit``, and the text of unreadable logs to ``unreadable_logs``."""
    output_dir = output_dir or new_staging_path(spark, "run-audit")
    runs = parse_logs(read_table(spark, data_dir, RUN_LOGS)).drop("issues")
    audit = write_table(runs, output_dir, "run_audit")
    unreadable = audit.filter(F.col("layout") == UNREADABLE).select(
        "log_id", "log_json"
    )
    write_table(unreadable, output_dir, "unreadable_logs")
    return audit.drop("log_json")


def summarise_issues(logs: DataFrame) -> DataFrame:
    """Count the successful runs, and their rows, affected by each issue per calendar week."""
    runs = stage(
        parse_logs(logs)
        .filter("layout = 'script' AND status = 'success' AND run_time_utc IS NOT NULL")
        .withColumn("week_start", F.trunc(F.col("run_time_utc").cast("date"), "week"))
        .select("log_id", "week_start", "rows_in", "issues"),
        "runs",
    )
    weekly_totals = runs.groupBy("week_start").agg(
        F.count("*").alias("runs"), F.sum("rows_in").alias("rows_in")
    )
    return (
        runs.select("log_id", "week_start", F.inline("issues"))
        .dropna(subset="issue")
        .groupBy("week_start", "issue")
        .agg(
            F.count_distinct("log_id").alias("runs_affected"),
            F.sum("count").alias("rows_affected"),
        )
        .join(weekly_totals, "week_start")
        .withColumn("affected_share", F.try_divide("rows_affected", "rows_in"))
    )


def run_issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly frequency of each type of data-quality issue."""
    return summarise_issues(read_table(spark, data_dir, RUN_LOGS))
