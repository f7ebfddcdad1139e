"""Deduplication operators that keep one row per key.

These use aggregates rather than ``row_number`` windows. With partial aggregation, even a heavily
skewed key contributes only one row per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName, quoted
from rollbook.schemas import POSITION_COLUMN

_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}


def sorted_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, tuned for sort-based aggregation of strings or structs.

    Spark's sort is fast only when keys differ in their eight-byte prefix, so a composite key is
    prefixed with its hash, which doesn't change the groups. A single-column key is not hashed, so
    the result stays partitioned and sorted for the join on that column that usually follows.
    """
    key_cols = [quoted(key) for key in keys]
    hash_prefix = [F.xxhash64(*key_cols).alias("_hash")] if len(keys) > 1 else []
    return df.groupBy(*hash_prefix, *key_cols).agg(*aggregates).drop("_hash")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (POSITION_COLUMN,),
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, nulls first. Null keys form a group.

    End ``order_by`` with a unique column to break ties deterministically. If given, ``count_as``
    names an extra column with the key's row count before deduplication.
    """
    return _one_per_key(df, keys, F.min_by, order_by, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (POSITION_COLUMN,),
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key. See :func:`first_per_key` for details."""
    return _one_per_key(df, keys, F.max_by, order_by, count_as)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[ColumnOrName, ColumnOrName], Column],
    order_by: Sequence[ColumnOrName],
    count_as: str | None,
) -> DataFrame:
    value_dtypes = {name: dtype for name, dtype in df.dtypes if name not in keys}
    if len(order_by) == 1 and set(value_dtypes.values()) <= _FIXED_WIDTH_TYPES:
        # Aggregating fixed-width columns separately allows hash aggregation, avoiding a sort.
        row = F.struct(
            *(agg_func(quoted(name), order_by[0]).alias(name) for name in value_dtypes)
        )
    else:
        sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
        row = agg_func(F.struct(*map(quoted, value_dtypes)), sort_key)
    deduplicated = sorted_aggregate(
        df, keys, row.alias("_row"), F.count("*").alias("_rows")
    )
    columns = [
        f"_row.{quoted(name)}" if name in value_dtypes else quoted(name)
        for name in df.columns
    ]
    if count_as:
        return deduplicated.select(*columns, F.col("_rows").alias(count_as))
    return deduplicated.select(*columns)


def drop_exact_duplicates(
    df: DataFrame, position_col: str = POSITION_COLUMN, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns but ``position_col``, keeping the first. Nulls compare equal."""
    value_cols = [quoted(name) for name in df.columns if name != position_col]
    deduplicated = df.groupBy(*value_cols).agg(
        F.min(position_col).alias(position_col), F.count("*").alias("_rows")
    )
    if count_as:
        return deduplicated.select(
            *map(quoted, df.columns), F.col("_rows").alias(count_as)
        )
    return deduplicated.select(*map(quoted, df.columns))
