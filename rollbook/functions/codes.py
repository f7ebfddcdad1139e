"""Validation and normalisation of fellow ids and centre codes."""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName, as_column
from rollbook.functions.text import is_full_match, strip
from rollbook.programme import ID_DIGITS, ID_PREFIX, UNKNOWN_CENTRE

# Spark session config keys that override the id format for all jobs.
ID_PREFIX_SETTING = "spark.rollbook.id.prefix"
ID_DIGITS_SETTING = "spark.rollbook.id.digits"


@dataclass(frozen=True)
class IdFormat:
    """The format of a valid id: an upper-case prefix and a fixed number of ASCII digits.

    Unset fields fall back to the session config, then to the programme defaults.
    """

    prefix: str | None = None
    digits: int | None = None

    def _prefix(self) -> str:
        if self.prefix is not None:
            return self.prefix
        return SparkSession.active().conf.get(ID_PREFIX_SETTING, ID_PREFIX)

    def _digits(self) -> int:
        return self.digits or int(
            SparkSession.active().conf.get(ID_DIGITS_SETTING, str(ID_DIGITS))
        )

    def is_valid(self, value: ColumnOrName = "fellow_id") -> Column:
        """Check whether the value exactly matches the id format. Null input returns null."""
        return is_full_match(
            value, f"{re.escape(self._prefix())}[0-9]{{{self._digits()}}}"
        )

    def repair(self, value: ColumnOrName = "fellow_id") -> Column:
        """Trim and upper-case the id, returning null if it is still invalid."""
        normalised = F.translate(
            strip(value), string.ascii_lowercase, string.ascii_uppercase
        )
        return F.when(self.is_valid(normalised), normalised)

    def fault(self, value: ColumnOrName = "fellow_id") -> Column:
        """Return the id's validation error type, or null if the id is valid."""
        trimmed = strip(value)
        return (
            F.when(self.is_valid(value), None)
            .when(trimmed.isNull() | (trimmed == ""), "missing")
            .when(self.is_valid(trimmed), "padded")
            .when(self.repair(value).isNotNull(), "wrong_case")
            .when(
                is_full_match(trimmed, f"{re.escape(self._prefix())}[0-9]+"),
                "wrong_length",
            )
            .otherwise("malformed")
        )

    def number(self, value: ColumnOrName = "fellow_id") -> Column:
        """Extract a valid id's numeric part, which sorts like the id and is cheaper to shuffle."""
        return F.substring(value, len(self._prefix()) + 1, self._digits()).try_cast(
            "bigint"
        )

    def from_number(self, number: ColumnOrName) -> Column:
        """Build an id from its numeric part."""
        digits = F.lpad(as_column(number).cast("string"), self._digits(), "0")
        return F.concat(F.lit(self._prefix()), digits)


FELLOW_ID = IdFormat()


def is_known_centre(code: ColumnOrName = "alc_code") -> Column:
    """Check that the code is not the unknown-centre placeholder. Null input returns null."""
    return as_column(code) != UNKNOWN_CENTRE


def fill_missing_code(
    code: ColumnOrName = "alc_code", placeholder: str = UNKNOWN_CENTRE
) -> Column:
    """Replace null codes with the placeholder."""
    return F.coalesce(code, F.lit(placeholder))
