"""Per-group rates, ranks and row numbers, computed without sorting a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName
from rollbook.functions.numbers import percentage
from rollbook.operators.joins import salted_join


def rate_by_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    condition: Column,
    output_cols: tuple[str, str, str],
    min_size: int = 1,
) -> DataFrame:
    """Compute the rate of rows matching ``condition`` per group of at least ``min_size`` rows.

    ``output_cols`` names the total count, match count and rate columns. The rate is a percentage
    with two decimal places. Rows where the condition is null still count in the denominator.
    """
    total_col, matched_col, rate_col = output_cols
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(total_col), F.count_if(condition).alias(matched_col))
        .filter(F.col(total_col) >= min_size)
        .withColumn(rate_col, percentage(matched_col, total_col))
    )


def _count_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """For each key and bucket, count the key's rows in preceding buckets as ``_ahead``."""
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy(*order_by))
    bucket_counts = df.groupBy(*keys, *bucket_cols).count()
    return bucket_counts.select(
        *keys, *bucket_cols, (running_total - F.col("count")).alias("_ahead")
    )


def rank_by_percentage(
    df: DataFrame, rate_col: str, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank rows by a two-decimal percentage, descending. Ties share a rank and leave gaps.

    ``rank_specs`` maps each output column to its partition keys; no keys means a global rank. There
    are only 10,001 possible percentages, so ranks come from a histogram without sorting the rows.
    """
    ranked = df
    for rank_col, keys in rank_specs.items():
        offsets = _count_preceding_rows(df, keys, [rate_col], [F.desc(rate_col)])
        rank_lookup = offsets.select(
            *keys, rate_col, (F.col("_ahead") + 1).alias(rank_col)
        )
        if keys:
            ranked = salted_join(
                ranked,
                rank_lookup,
                [*keys, rate_col],
                spread_by=df.columns,
                sized_like=df,
            )
        else:
            ranked = ranked.join(F.broadcast(rank_lookup), rate_col, "left")
    return ranked.select(*df.columns, *rank_specs)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[Column],
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ascending by ``bucket_cols`` and then ``tiebreaker``.

    Choose ``bucket_cols`` so that each bucket is small. Buckets are sorted independently, and their
    row numbers are offset by the number of rows in the key's preceding buckets.
    """
    bucketed = df.withColumns(
        {"_keys": F.struct(*keys), "_band": F.struct(*bucket_cols)}
    )
    offsets = _count_preceding_rows(bucketed, ["_keys"], ["_band"], ["_band"])
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_keys", "_band").orderBy(tiebreaker)
    )
    joined = bucketed.join(offsets, ["_keys", "_band"])
    return joined.select(
        *df.columns, (F.col("_ahead") + bucket_row_number).alias(output_col)
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group with their row numbers.

    Each task shuffles only its local top ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)
