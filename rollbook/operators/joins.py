"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 25_000

# More buckets than shuffle partitions adds no parallelism, so past this limit buckets get larger.
MAX_SALT_BUCKETS = 250_000

# Only the most frequent keys are salted, which bounds the broadcast size. Any other key holds less
# than 1 / MAX_SALTED_KEYS of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sized_like: DataFrame | None = None,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` with null-safe equality, salting the skewed keys in ``facts``.

    A key with more than ``rows_per_slice`` fact rows is split into salt buckets of that size, and
    only its lookup rows are replicated, once per bucket. Spark's built-in skew join handling is not
    reliable here: it skips joins whose other side is an aggregate on the same key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The salt is a hash of the
    ``spread_by`` columns, which should vary within a key. If ``facts`` is expensive to compute
    twice, pass ``sized_like`` to count keys there instead. The counts affect only partitioning,
    never the result.
    """
    bucket_size = rows_per_slice or ROWS_PER_SALT_BUCKET
    join_key = F.struct(*keys)
    skewed_keys = F.broadcast(
        (facts if sized_like is None else sized_like)
        .groupBy(F.xxhash64(join_key).alias("_hash"))
        .agg(
            F.least(F.ceil(F.count("*") / bucket_size), F.lit(MAX_SALT_BUCKETS)).alias(
                "_slices"
            )
        )
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), "_hash")
        .limit(MAX_SALTED_KEYS)
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.withColumns({"_hash": F.xxhash64(join_key), "_key": join_key}).join(
            skewed_keys, "_hash", "left"
        )

    num_buckets = F.coalesce("_slices", F.lit(1))
    left = with_bucket_count(facts).withColumn(
        "_slice", F.pmod(F.xxhash64(*spread_by), num_buckets)
    )
    right = with_bucket_count(lookup).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_key = ["_hash", "_slice", "_key"]
    return left.join(right.drop("_slices", *keys), salted_key, how).drop(
        "_slices", *salted_key
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a large group into a single task.

    ``df`` is read more than once, so stage it first unless it is a plain scan.
    """
    return salted_join(
        df, df.groupBy(*keys).agg(*aggregates), keys, spread_by=spread_by
    )


def with_activity_summary(
    df: DataFrame, activity: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Left join per-key aggregates of ``activity`` to ``df``, which has one row per key.

    The aggregates are null for keys with no activity. Null keys never match.
    """
    return df.join(activity.groupBy(key).agg(*aggregates), key, "left")


def with_activity_flag(
    df: DataFrame, activity: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the key exists in ``activity``."""
    flagged = df.join(
        activity.select(key).distinct().withColumn(output_col, F.lit(True)), key, "left"
    )
    return flagged.fillna({output_col: False})


def anti_join_activity(df: DataFrame, activity: DataFrame, key: str) -> DataFrame:
    """Return rows whose key isn't in ``activity``. Unlike ``NOT IN``, nulls there are ignored."""
    return df.join(activity.select(key).distinct(), key, "left_anti")
