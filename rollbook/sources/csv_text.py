"""Spark expressions that parse a column of CSV text into records and fields.

Spark's CSV reader expects files that share a schema, but deliveries are stored as column values,
each with its own header. The regexes use possessive quantifiers, so they never backtrack and run
in linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import is_full_match

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote starts a quoted field only as the field's first character; elsewhere it is a literal.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_INSIDE_QUOTES}"?+|"|\r(?!\n))++'
_UNFINISHED_RECORD = rf'(?:{_FIELD},)*+"{_INSIDE_QUOTES}'


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines. An unclosed quote consumes the rest."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(body, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
        quoted_text, suffix = (
            F.regexp_extract(field, pattern, group) for group in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def has_open_quote(record: Column) -> Column:
    """Return whether the record ends inside a quoted field."""
    return is_full_match(record, _UNFINISHED_RECORD)
