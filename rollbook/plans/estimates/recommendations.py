"""Recommend employers to each centre using collaborative filtering on past meetings.

Centres with similar employers are clustered into neighbourhoods by weighted MinHash (Das, Datar,
Garg and Rajaram, "Google News Personalization", 2007). Every centre also belongs to its state's
neighbourhood and to a global one. An employer's score for a centre is the highest share of centres
it has met in any of that centre's neighbourhoods. There are no pairwise comparisons of centres or
employers, so cost scales with the number of meetings even if one employer has met every centre.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre
from rollbook.functions.dates import iso_date
from rollbook.functions.text import normalise_text
from rollbook.operators.joins import salted_join
from rollbook.operators.ranking import with_row_number, top_k_per_group
from rollbook.schemas import ENGAGEMENTS
from rollbook.sources.tables import read_table
from rollbook.workspace import stage

HISTORY_CUTOFF = date(2024, 11, 1)
NUM_MINHASHES = 4

# Shares are smoothed as (centres met - DISCOUNT) / (centres + PRIOR_CENTRES), so that a single
# meeting in a tiny neighbourhood doesn't produce an overconfident score.
DISCOUNT = 0.7
PRIOR_CENTRES = 2

# Most employers operate in one region, so global popularity is a weak signal for a given centre.
GLOBAL_NEIGHBOURHOOD = 0
GLOBAL_NEIGHBOURHOOD_WEIGHT = 0.25

# Neighbourhood rankings are joined to their centres in pages of 2**4 employers.
_PAGE_BITS = 4

_PAIR_KEYS = ["alc_code", "employer"]


def _aggregate_meetings(engagements: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the past meeting count, one past state and ``met_later`` per centre and employer."""
    normalised = engagements.filter(is_known_centre()).select(
        "alc_code",
        normalise_text("employer_name").alias("employer"),
        (iso_date("engagement_date") < F.lit(cutoff_date)).alias("past"),
        F.xxhash64(normalise_text("state")).alias("state"),
    )
    is_past = F.col("past")
    return (
        normalised.dropna()
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count_if(is_past).alias("meetings"),
            F.min(F.when(is_past, F.col("state"))).alias("state"),
            F.bool_or(~is_past).alias("met_later"),
        )
    )


def _assign_neighbourhoods(history: DataFrame) -> DataFrame:
    """Return each centre's ``neighbourhoods`` and the number of employers it has ``met``."""

    def weighted_minhash(seed: int) -> Column:
        # The argmin of exponential variates samples each employer in proportion to its meetings.
        employer_hash = F.xxhash64(F.lit(seed), "employer")
        uniform = (F.shiftrightunsigned(employer_hash, 11) + 1) / 2.0**53
        return F.min_by(employer_hash, -F.log(uniform) / F.col("meetings"))

    modal_state = F.mode("state", deterministic=True)
    neighbourhoods = F.array(
        *map(weighted_minhash, range(NUM_MINHASHES)),
        modal_state,
        F.lit(GLOBAL_NEIGHBOURHOOD)
    )
    return history.groupBy("alc_code").agg(
        neighbourhoods.alias("neighbourhoods"),
        F.count("*").alias("met"),
    )


def _rank_neighbourhood_employers(history: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each neighbourhood's employers with their ``score`` and 1-based ``rank`` by score."""
    neighbourhood = F.explode("neighbourhoods").alias("neighbourhood")
    sizes = (
        centres.select(neighbourhood)
        .groupBy("neighbourhood")
        .agg(F.count("*").alias("size"))
    )
    reach = stage(
        salted_join(history, centres, ["alc_code"], spread_by=["employer"])
        .select("employer", "meetings", neighbourhood)
        .groupBy("neighbourhood", "employer")
        .agg(F.count("*").alias("centres"), F.sum("meetings").alias("meetings")),
        "reach",
    )
    # The hash tie-breaker splits the long tail of employers with one meeting into small buckets.
    bucket_keys = [
        -F.col("centres"),
        -F.col("meetings"),
        F.shiftright(F.xxhash64("employer"), 54),
    ]
    ranked = with_row_number(reach, ["neighbourhood"], bucket_keys, "employer", "rank")
    with_sizes = salted_join(
        ranked, sizes, ["neighbourhood"], spread_by=["employer"], sized_like=reach
    )
    weight = F.when(
        F.col("neighbourhood") == GLOBAL_NEIGHBOURHOOD, GLOBAL_NEIGHBOURHOOD_WEIGHT
    ).otherwise(1.0)
    score = weight * (F.col("centres") - DISCOUNT) / (F.col("size") + PRIOR_CENTRES)
    return with_sizes.select("neighbourhood", "employer", "rank", score.alias("score"))


def recommend_employers(
    engagements: DataFrame, cutoff_date: date = HISTORY_CUTOFF, k: int = 10
) -> DataFrame:
    """Return each centre's top ``k`` employers, excluding those it met before ``cutoff_date``.

    Later meetings are held out from scoring; ``met_later`` flags the recommendations they confirm.
    """
    meetings = stage(_aggregate_meetings(engagements, cutoff_date), "meetings")
    history = meetings.filter("meetings > 0")
    centres = stage(_assign_neighbourhoods(history), "centres")

    # A centre has met at most `met` employers in any ranking, so its top k new employers are within
    # the first k + met. Pruning below that depth cannot change the result.
    depth = F.col("met") + k
    page_requests = centres.withColumn(
        "neighbourhood", F.explode("neighbourhoods")
    ).select(
        "alc_code",
        "met",
        "neighbourhood",
        F.explode(F.sequence(F.lit(0), F.shiftright(depth - 1, _PAGE_BITS))).alias(
            "page"
        ),
    )
    page = F.shiftright(F.col("rank") - 1, _PAGE_BITS)
    pages = _rank_neighbourhood_employers(history, centres).withColumn("page", page)
    candidates = (
        salted_join(
            page_requests, pages, ["neighbourhood", "page"], spread_by=["alc_code"]
        )
        .filter(F.col("rank") <= depth)
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .join(meetings, _PAIR_KEYS, "left")
        .fillna({"meetings": 0, "met_later": False})
        .filter("meetings = 0")
    )
    recommendations = top_k_per_group(
        candidates, ["alc_code"], [F.desc("score"), "employer"], k
    )
    return recommendations.select("alc_code", "place", "employer", "met_later")


def employer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new employers per centre as of November 2024, backtested on later meetings."""
    return recommend_employers(read_table(spark, data_dir, ENGAGEMENTS))
