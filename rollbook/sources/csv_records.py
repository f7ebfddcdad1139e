"""Parse large CSV files into numbered records in parallel, using the same rules as the inbox.

Each input split is read as lines. Whether a line starts inside a quoted field depends on all
preceding lines, so each split is evaluated for both initial quote states. A pass over the split
summaries then resolves each split's actual state and record offset. Malformed input is detected
regardless of file size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.schemas import InputError
from rollbook.sources import csv_text
from rollbook.sources.inbox import FAULT_MESSAGES
from rollbook.workspace import StagingArea

# Each segment (a line or split) has one flag per initial state: whether it ends inside quotes.
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def read_records(
    spark: SparkSession, path: str, scratch: StagingArea
) -> tuple[list[str], DataFrame]:
    """Return the header of a CSV file or directory, and each record's ``position`` and ``fields``.

    Positions start at 1 and continue across files in name order. Raises ``InputError`` for invalid
    UTF-8, an unclosed quote, mismatched headers, or a record with more fields than the header.
    """
    with StagingArea() as staging:
        lines = staging.stage(_lines(spark, path), "lines")
        splits = staging.stage(_summarise_splits(lines), "splits")
        if malformed := splits.dropna(subset="fault").orderBy("file", "fault").first():
            raise InputError(f"{malformed.file}: {FAULT_MESSAGES[malformed.fault]}")
        parsed = scratch.stage(_assemble_records(lines, splits), "records")
    header_col = F.when(F.col("position") == 0, F.col("fields"))
    header, max_header, max_width = parsed.agg(
        F.min(header_col), F.max(header_col), F.max(F.size("fields"))
    ).first()
    if header != max_header:
        raise InputError(
            f"The files at {path} have different headers. Load them as an inbox."
        )
    records = parsed.filter("position > 0")
    if header and max_width > len(header):
        (invalid_position,) = (
            records.filter(F.size("fields") > len(header))
            .agg(F.min("position"))
            .first()
        )
        raise InputError(f"Record {invalid_position} has more fields than the header.")
    return header or [], records


def _with_initial_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``open_<case>``: whether a segment starts inside quotes, given the window's initial state.

    Each segment sets the quote state unconditionally, preserves it, or toggles it.
    """
    preceding, (outside, inside) = window.rowsBetween(*_PRECEDING_ROWS), map(
        F.col, _INITIAL_QUOTE_STATES
    )
    flipped = F.col("flipped")
    last_set_state = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(preceding)
    start_states = {
        f"open_{case}": F.coalesce(last_set_state, F.lit(state)) != flipped
        for case, state in _INITIAL_QUOTE_STATES.items()
    }
    with_parity = segments.withColumn(
        "flipped", F.count_if(outside & ~inside).over(preceding) % 2 == 1
    )
    return with_parity.withColumns(start_states).drop("flipped")


def _select_by_quote_state(state_column: str, prefix: str = "") -> Column:
    outside, inside = (F.col(prefix + case) for case in _INITIAL_QUOTE_STATES)
    return F.when(F.col(state_column), inside).otherwise(outside)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote state and running record count, for both initial split states."""
    line = F.col("value")
    has_quote = line.contains('"')
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        line.alias("line"),
        (has_quote & csv_text.has_open_quote(line)).alias("if_outside"),
        (~has_quote | csv_text.has_open_quote(F.concat(F.lit('"'), line))).alias(
            "if_inside"
        ),
    )
    split_window = Window.partitionBy("file", "split").orderBy("row")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    non_empty = ~F.col("line").isin("", "\r")
    counts = {
        f"records_{c}": F.count_if(non_empty & ~F.col(f"open_{c}")).over(running_window)
        for c in _INITIAL_QUOTE_STATES
    }
    return _with_initial_quote_state(lines, split_window).withColumns(
        {
            **counts,
            "is_utf8": F.bool_and(F.is_valid_utf8("line")).over(running_window),
            "is_last": F.lead("row").over(split_window).isNull(),
        }
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, ``fault``, and per-file and global record offsets."""
    summaries = lines.filter("is_last").select(
        "file",
        "split",
        "is_utf8",
        *(
            _select_by_quote_state(f"open_{case}").alias(case)
            for case in _INITIAL_QUOTE_STATES
        ),
        *(f"records_{case}" for case in _INITIAL_QUOTE_STATES),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    global_window = Window.orderBy("file", "split")
    record_count = _select_by_quote_state("is_open", "records_")
    record_offset = F.col("earlier_in_file")
    header_count = ((record_offset == 0) & (record_count > 0)).cast("int")
    has_unclosed_quote = (
        _select_by_quote_state("is_open") & F.lead("split").over(file_window).isNull()
    )
    return (
        _with_initial_quote_state(summaries.repartition(1), file_window)
        .withColumnRenamed("open_if_outside", "is_open")
        .withColumn(
            "earlier_in_file", F.sum(record_count).over(file_window) - record_count
        )
        .select(
            "file",
            "split",
            "is_open",
            record_offset,
            (
                F.sum(record_count - header_count).over(global_window) - record_count
            ).alias("earlier_overall"),
            F.when(~F.col("is_utf8"), "not_utf8")
            .when(has_unclosed_quote, "open_quote")
            .alias("fault"),
        )
    )


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble lines into records, with headers at position 0. Only multiline ones are shuffled."""
    record_number = _select_by_quote_state("is_open", "records_")
    is_continuation = F.col("continues")
    is_header = F.col("earlier_in_file") + record_number == 1
    numbered = lines.join(splits, ["file", "split"]).withColumns(
        {
            "continues": _select_by_quote_state("is_open", "open_"),
            "position": F.when(is_header, 0).otherwise(
                F.col("earlier_overall") + record_number
            ),
        }
    )
    line = F.col("line")
    record_key = ["file", "position"]
    is_multiline = is_continuation | F.col("if_outside")
    parts = F.array_sort(F.collect_list(F.struct("split", "row", "line")))
    multiline = (
        numbered.filter(is_multiline)
        .groupBy(record_key)
        .agg(F.array_join(parts["line"], "\n"))
    )
    single_line = numbered.filter(~is_multiline & ~line.isin("", "\r")).select(
        *record_key, line
    )
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return single_line.union(multiline).select(
        "position", csv_text.split_fields(record).alias("fields")
    )
