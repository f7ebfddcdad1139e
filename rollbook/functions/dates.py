"""Date and timestamp parsing.

Formats are always explicit, so a parsed value never depends on other rows. Invalid input returns
null instead of raising an error. Timestamps are timezone-naive and ignore the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName, as_column
from rollbook.functions.text import is_full_match, strip

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Date formats found in source files: a regex, then the 1-based positions of year, month and day.
DATE_FORMATS = {
    "iso": (_ISO_DATE_PATTERN, 1, 6, 9),
    "iso_time": (f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}", 1, 6, 9),
    "year_first": (f"{_YEAR_PATTERN}/[0-9]{{2}}/[0-9]{{2}}", 1, 6, 9),
    "day_first": (f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}", 7, 4, 1),
    "month_name": (f"[0-9]{{2}}-[A-Za-z]{{3}}-{_YEAR_PATTERN}", 8, 4, 1),
}


def iso_date(value: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid. Date values pass through."""
    text = as_column(value).cast("string")
    return F.when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def iso_time(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    matches_format = is_full_match(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}")
    return F.when(matches_format, as_column(text).try_cast("timestamp_ntz"))


def parse_date_any_format(text: ColumnOrName) -> Column:
    """Parse trimmed text into a struct of the matched format name (``layout``) and the ``date``.

    The struct is null if no format matches. Its ``date`` is null for an invalid calendar date.
    """
    trimmed = strip(text)
    candidates = []
    for format_name, (pattern, year_pos, month_pos, day_pos) in DATE_FORMATS.items():
        if format_name == "month_name":
            month = F.array_position(
                F.lit(MONTHS), F.lower(F.substring(trimmed, month_pos, 3))
            )
        else:
            month = F.substring(trimmed, month_pos, 2)
        date_str = F.concat_ws(
            "-",
            F.substring(trimmed, year_pos, 4),
            month,
            F.substring(trimmed, day_pos, 2),
        )
        parsed = F.struct(
            F.lit(format_name).alias("layout"), date_str.try_cast("date").alias("date")
        )
        candidates.append(F.when(is_full_match(trimmed, pattern), parsed))
    return F.coalesce(*candidates)


def to_whole_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    return (
        (as_column(timestamp).cast("timestamp_ntz") - origin)
        .cast("interval second")
        .cast("bigint")
    )
