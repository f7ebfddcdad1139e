"""Reports on employers' engagements and referrals.

Employers are matched by name, ignoring case and padding. Exact duplicate rows count once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre
from rollbook.functions.dates import iso_date
from rollbook.functions.numbers import non_negative_or_null, sum_or_zero
from rollbook.functions.text import normalise_text
from rollbook.operators.dedup import drop_exact_duplicates
from rollbook.operators.ranking import top_k_per_group
from rollbook.schemas import ENGAGEMENTS
from rollbook.sources.tables import read_table
from rollbook.workspace import stage


def summarise_referrals(engagements: DataFrame) -> DataFrame:
    """Count engagements, active and new employers, and referrals to date per sector and month."""
    month = F.trunc(iso_date("engagement_date"), "month")
    first_month = F.min("month_start").over(Window.partitionBy("sector", "employer"))
    cumulative_window = Window.partitionBy("sector").orderBy("month_start")
    return (
        drop_exact_duplicates(engagements.filter(month.isNotNull()))
        .groupBy(
            "sector",
            normalise_text("employer_name").alias("employer"),
            month.alias("month_start"),
        )
        .agg(
            F.count("*").alias("rows"),
            sum_or_zero(non_negative_or_null("fellows_referred")).alias("referred"),
        )
        .withColumn(
            "newcomer", F.when(F.col("month_start") == first_month, F.col("employer"))
        )
        .groupBy("sector", "month_start")
        .agg(
            F.sum("rows").alias("engagements"),
            F.count("employer").alias("employers"),
            F.count("newcomer").alias("new_employers"),
            F.sum("referred").alias("referrals"),
        )
        .withColumn("referrals_to_date", F.sum("referrals").over(cumulative_window))
    )


def employer_referral_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly employer activity for each sector."""
    return summarise_referrals(read_table(spark, data_dir, ENGAGEMENTS))


def rank_employers(engagements: DataFrame, k: int = 10) -> DataFrame:
    """Return each zone's top ``k`` employers by referrals, with their share of the zone total."""
    zone = "geopolitical_zone"
    referrals = engagements.filter(
        (F.col("fellows_referred") > 0) & F.col(zone).isNotNull()
    )
    employers = stage(
        drop_exact_duplicates(referrals)
        .groupBy(zone, normalise_text("employer_name").alias("employer"))
        .agg(
            F.sum("fellows_referred").alias("referrals"),
            F.count_distinct(F.when(is_known_centre(), F.col("alc_code"))).alias(
                "centres"
            ),
        )
        .dropna(subset="employer"),
        "employers",
    )
    zone_totals = employers.groupBy(zone).agg(
        F.sum("referrals").alias("zone_referrals")
    )
    share = F.col("referrals") / F.col("zone_referrals")
    return (
        top_k_per_group(employers, [zone], [F.desc("referrals"), "employer"], k)
        .join(zone_totals, zone)
        .select(
            zone, "place", "employer", "referrals", "centres", share.alias("zone_share")
        )
    )


def top_employers_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten employers with the most referrals in each zone."""
    return rank_employers(read_table(spark, data_dir, ENGAGEMENTS))
