"""Sets of programme weeks stored as integer bitmasks, with week 1 as the least significant bit.

A mask has a fixed size and merges with ``bit_or``, so partial aggregation reduces any number of
rows per id to a single value before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName, as_column
from rollbook.programme import FIRST_WEEK, LAST_WEEK


def is_programme_week(week: ColumnOrName) -> Column:
    """Check whether the week number is within the programme's range."""
    return as_column(week).between(FIRST_WEEK, LAST_WEEK)


def explode_weeks(start_week: int = FIRST_WEEK) -> Column:
    """Generate one row per programme week, starting at ``start_week``."""
    return F.explode(F.sequence(F.lit(start_week), F.lit(LAST_WEEK)))


def collect_week_mask(week: ColumnOrName) -> Column:
    """Aggregate programme weeks into a bitmask."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), as_column(week) - 1))


def weeks_from(week_mask: ColumnOrName, week: Column | int) -> Column:
    """Shift out the weeks before ``week``. The result is 0 only if no remaining week is set."""
    return F.call_function("shiftright", week_mask, F.lit(week - 1))


def weeks_before(week_mask: ColumnOrName, week: Column | int) -> Column:
    """Restrict the mask to the weeks before ``week``."""
    earlier_weeks_mask = F.call_function("shiftleft", F.lit(1), F.lit(week - 1)) - 1
    return earlier_weeks_mask.bitwiseAND(as_column(week_mask))


def has_week(week_mask: ColumnOrName, week: Column | int) -> Column:
    """Check whether the given programme week is set in the mask."""
    return F.getbit(week_mask, F.lit(week - 1)) == 1


def format_week_mask(week_mask: ColumnOrName) -> Column:
    """Format the mask as a bit string with one digit per programme week, starting at week 1."""
    return F.rpad(F.reverse(F.bin(week_mask)), LAST_WEEK, "0")


def get_last_week(week_mask: ColumnOrName) -> Column:
    """Return the latest week set in the mask, or null if the mask is empty."""
    return F.when(as_column(week_mask) > 0, F.length(F.bin(week_mask)))


def longest_gap(week_mask: ColumnOrName, end_week: Column) -> Column:
    """Return the maximum number of consecutive missing weeks from week 1 through ``end_week``."""
    gaps = F.split(F.left(format_week_mask(week_mask), end_week), "1")
    return F.length(F.array_max(gaps))
