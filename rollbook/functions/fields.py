"""Null handling and type casting for the raw string fields of input files."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.dates import iso_date, iso_time
from rollbook.functions.text import is_full_match

# Missing-value markers written by spreadsheets and DataFrame libraries, besides the empty string.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERNS = {"int": "-?[0-9]{1,9}", "double": r"-?[0-9]{1,9}(?:\.[0-9]+)?"}


@cache
def _missing_value_literals() -> list[Column]:
    return [F.lit(token) for token in ("", *MISSING_TOKENS)]


def unless_missing(field: Column) -> Column:
    """Return the field, or null if it is empty or exactly matches a missing-value marker."""
    return F.when(~field.isin(_missing_value_literals()), field)


def cast_or_null(field: Column, data_type: str) -> Column:
    """Cast the field to the given Spark type, returning null if it is missing or malformed."""
    if data_type in _NUMBER_PATTERNS:
        return F.when(
            is_full_match(field, _NUMBER_PATTERNS[data_type]), field.try_cast(data_type)
        )
    return {"string": unless_missing, "date": iso_date, "timestamp_ntz": iso_time}[
        data_type
    ](field)
