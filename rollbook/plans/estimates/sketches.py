"""Approximate survey metrics for dashboards, using fixed-size sketches to avoid shuffling rows.

Each task sketches the rows it reads. With very many tasks even the sketches would overload a single
reducer, so they are merged in two stages: within :data:`MERGE_GROUPS` groups, then across them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import to_whole_seconds
from rollbook.functions.weeks import is_programme_week
from rollbook.operators.records import filter_programme_responses
from rollbook.programme import FIRST_DAY, FIRST_WEEK, LAST_WEEK
from rollbook.schemas import SURVEY
from rollbook.sources.tables import read_table

MERGE_GROUPS = 512

# Theta sketches of 2**14 entries are exact up to that many ids, and then have a standard error of
# 0.8%. They retain the lowest hashes, so duplicates and row order do not affect them.
_DISTINCT_PRECISION = 14

# KLL sketches of this size estimate quantiles with a rank error within 0.05%.
_QUANTILE_PRECISION = 8_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

FREQUENT_VALUE_THRESHOLD = 0.002
CONTACT_COLUMNS = ("fellow_id", "phone_number", "email")

_WEEK_SECONDS = 7 * 86_400


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    )


def estimate_reach(survey: DataFrame) -> DataFrame:
    """Estimate weekly, rolling three-week and cumulative distinct responder counts."""
    week, sketch_week = F.col("week"), F.col("part")
    weekly_sketches = (
        _with_merge_group(filter_programme_responses(survey))
        .groupBy(week.alias("part"), "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("fellow_id", _DISTINCT_PRECISION).alias("ids"),
        )
        .groupBy("part")
        .agg(
            F.sum("rows").alias("rows"),
            F.theta_union_agg("ids", _DISTINCT_PRECISION).alias("ids"),
        )
    )
    window_starts = {
        "responders": week,
        "responders_3_weeks": week - 2,
        "responders_to_date": FIRST_WEEK,
    }
    reach_estimates = (
        F.theta_sketch_estimate(
            F.theta_union_agg(
                F.when(sketch_week >= start_week, F.col("ids")), _DISTINCT_PRECISION
            )
        ).alias(name)
        for name, start_week in window_starts.items()
    )
    return (
        weekly_sketches.withColumn(
            "week", F.explode(F.sequence(sketch_week, F.lit(LAST_WEEK)))
        )
        .groupBy("week")
        .agg(
            F.sum(F.when(sketch_week == week, F.col("rows"))).alias("submissions"),
            *reach_estimates,
        )
        .dropna(subset="submissions")
    )


def approx_responder_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct fellows who respond to the survey."""
    return estimate_reach(read_table(spark, data_dir, SURVEY))


def estimate_delays(survey: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the response delay per week.

    Delays are measured in seconds from the start of the survey week.
    """
    week_start = (
        to_whole_seconds(F.lit(FIRST_DAY))
        + (F.col("week") - FIRST_WEEK) * _WEEK_SECONDS
    )
    responses = survey.filter(
        is_programme_week("week") & F.col("response_timestamp").isNotNull()
    )
    delays = responses.select(
        "week", (to_whole_seconds("response_timestamp") - week_start).alias("delay")
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_PRECISION)
    return (
        _with_merge_group(delays)
        .groupBy("week", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint("delay", _QUANTILE_PRECISION).alias("sketch"),
            F.max("delay").alias("longest"),
        )
        .groupBy("week")
        .agg(
            F.sum("rows").alias("responses"),
            *(
                F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank)).alias(name)
                for name, rank in QUANTILES.items()
            ),
            F.max("longest").alias("max_seconds"),
        )
    )


def approx_response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail response delays for each survey week."""
    return estimate_delays(read_table(spark, data_dir, SURVEY))


def find_frequent_values(
    df: DataFrame,
    columns: tuple[str, ...] = CONTACT_COLUMNS,
    threshold: float = FREQUENT_VALUE_THRESHOLD,
) -> DataFrame:
    """Find every value with a relative frequency of at least ``threshold`` in a string column.

    Values below half the threshold are never returned. A frequent-items sketch with n counters has
    an error of at most 3.5/n of the row count. It is sized to keep that error under a quarter of
    ``threshold``, and the cutoff is set at three quarters.
    """
    num_counters = int(16 / threshold)
    top_k = int(2 / threshold)
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        _with_merge_group(unpivoted)
        .groupBy("place", "merge_group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("place")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select("place", "total_rows", F.inline(top_items))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * threshold * F.col("total_rows"))
        )
        .select(
            F.get(F.lit(list(columns)), "place").alias("column_name"),
            F.col("item").alias("frequent_value"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def frequent_survey_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: unusually frequent ids, phone numbers and emails in the survey."""
    return find_frequent_values(read_table(spark, data_dir, SURVEY))
