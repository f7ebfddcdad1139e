"""Operators on ordered rows: gap detection and a global running maximum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 64-bit positions are grouped into blocks of 2**20, and those blocks into groups of 2**22. That
# leaves at most 2**22 top-level blocks, so no task processes more than about four million rows,
# regardless of how positions are distributed.
BLOCK_BITS = (20, 22)


def with_following_gap(
    df: DataFrame, key: str, period_col: str, last: Column
) -> DataFrame:
    """Add the range of missing periods after each row, up to the key's next row or ``last``.

    ``df`` must have one row per key and period. Add a row at period 0 to detect a leading gap too.
    Only rows followed by a gap are returned, with ``gap_start``, ``gap_end``, the key's
    ``first_period``, and ``next_period``, which is null for a trailing gap.
    """
    window = Window.partitionBy(F.xxhash64(key), key).orderBy(period_col)
    window_cols = {
        "first_period": F.first(period_col).over(window),
        "next_period": F.lead(period_col).over(window),
    }
    return (
        df.withColumns(window_cols)
        .withColumn("gap_end", F.coalesce(F.col("next_period") - 1, last))
        .filter(F.col("gap_end") > F.col(period_col))
        .withColumn("gap_start", F.col(period_col) + 1)
    )


def with_preceding_max(
    df: DataFrame,
    position_col: str,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows with a lower ``position_col``.

    Positions must be unique. The window is partitioned into blocks of consecutive positions, and
    the maximum before each block is computed recursively from the per-block maxima.
    """
    preceding_window = Window.orderBy(position_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not block_bits:
        return df.withColumn(output_col, F.max(value_col).over(preceding_window))
    block_col = f"_block{len(block_bits)}"
    prefix_max_col = f"_carried{len(block_bits)}"
    with_blocks = df.withColumn(block_col, F.shiftright(position_col, block_bits[0]))
    block_maxima = with_blocks.groupBy(block_col).agg(F.max(value_col).alias(value_col))
    prefix_maxima = with_preceding_max(
        block_maxima, block_col, value_col, prefix_max_col, block_bits[1:]
    ).drop(value_col)
    max_within_block = F.max(value_col).over(preceding_window.partitionBy(block_col))
    return with_blocks.join(prefix_maxima, block_col).select(
        *df.columns, F.greatest(prefix_max_col, max_within_block).alias(output_col)
    )
