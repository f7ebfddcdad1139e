"""Text normalisation for names and labels. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName, as_column

# The code points with the Unicode White_Space property.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))

# Lower-case letters left unchanged because their title-case form would split the word at a non-letter.
_NO_TITLE_CASE_CHARS = "ŉ" + "".join(
    char
    for char in map(chr, range(0x2000))
    if char.isalpha() and not char.title().isalpha()
)


def strip(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` leaves tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: ColumnOrName) -> Column:
    """Convert each sequence of letters to title case: ``c.d.r`` becomes ``C.D.R``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each
    sequence.
    """
    # Lower-casing a dotted capital I adds a combining dot, which would split the word.
    undotted = F.regexp_replace(text, r"(?<=\p{L})İ", "i")
    spaced = F.regexp_replace(undotted, r"\p{L}+", " $0")
    escaped = F.regexp_replace(spaced, f" (?=[{_NO_TITLE_CASE_CHARS}])", " -")
    return F.regexp_replace(F.initcap(escaped), r" -?(?=\p{L})", "")


def normalise_label(text: ColumnOrName) -> Column:
    """Normalise a place name by trimming it and converting it to title case."""
    # Fast path: most labels are already normalised, and checking is much cheaper than rewriting.
    is_normalised = is_full_match(text, "[A-Z][a-z]*+(?:[ .'-][A-Z][a-z]*+)*+")
    return F.when(is_normalised, as_column(text)).otherwise(title_case(strip(text)))


def normalise_text(text: ColumnOrName) -> Column:
    """Trim and lower-case text for comparison, returning null if it is blank."""
    return F.nullif(F.lower(strip(text)), F.lit(""))


def extract_letters(text: ColumnOrName) -> Column:
    """Return the lower-cased letters with accents preserved, or null if there are none."""
    return F.nullif(F.regexp_replace(F.lower(text), r"\P{L}+", ""), F.lit(""))


def extract_alphanumeric(text: ColumnOrName) -> Column:
    """Return the lower-cased letters and decimal digits, or null if there are none."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", ""), F.lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))
