"""Row filters on value ranges, periods and record age."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName, as_column


def global_max(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the column's maximum as a scalar subquery, without collecting it to the driver."""
    return df.select(F.max(column)).scalar()


def exclude_out_of_range(
    df: DataFrame,
    column: str,
    placeholders: Sequence[int] = (),
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Drop rows whose value is null, a placeholder, or outside the inclusive ``bounds``."""
    value = F.col(column)
    in_range = value.between(*bounds) if bounds else value.isNotNull()
    return df.filter(
        in_range & ~value.isin(*placeholders) if placeholders else in_range
    )


def filter_last_n_periods(
    df: DataFrame, period_col: str, num_periods: int
) -> DataFrame:
    """Keep rows in the last ``num_periods`` periods, counting back from the maximum in ``df``."""
    return df.filter(
        F.col(period_col) > global_max(df, period_col).cast("bigint") - num_periods
    )


def filter_older_than(
    df: DataFrame, date_col: ColumnOrName, as_of: date | Column, days: int
) -> DataFrame:
    """Keep rows dated strictly more than ``days`` days before ``as_of``."""
    return df.filter(as_column(date_col) < F.date_sub(F.lit(as_of), days))
