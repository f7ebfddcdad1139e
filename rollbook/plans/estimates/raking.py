"""Survey weights that make each week's respondents representative of the roster.

Raking, or iterative proportional fitting, rescales the weights to match the roster's marginal
totals by cohort, track and outcome in turn. Fellows with the same values for all three get the same
weight, so the fit runs on aggregated cells rather than on individual fellows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.weeks import explode_weeks, has_week
from rollbook.operators.joins import salted_join, with_group_totals
from rollbook.operators.records import deduplicate_roster, with_answered_weeks
from rollbook.programme import COMPLETE, WEEKS
from rollbook.schemas import ROSTER, SURVEY
from rollbook.sources.tables import read_tables
from rollbook.workspace import StagingArea, stage

RAKING_ITERATIONS = 20
MARGINS = ["cohort_number", "track", "completed"]

# Fit up to this many cells (a few megabytes) on the driver. Larger inputs use Spark joins.
MAX_CELLS_IN_MEMORY = 50_000


def rake_weights(
    fellows: DataFrame,
    survey: DataFrame,
    sweeps: int = RAKING_ITERATIONS,
    max_cells_in_memory: int = MAX_CELLS_IN_MEMORY,
) -> DataFrame:
    """Return each respondent's weekly ``weight`` after ``sweeps`` iterations over all margins."""
    completed = F.col("completion_status").eqNullSafe(COMPLETE)
    classified = fellows.withColumn("completed", completed).select(
        "fellow_id", *MARGINS
    )
    responses = stage(with_answered_weeks(classified, survey), "answers")
    respondents = F.array(*(F.count_if(has_week("weeks", week)) for week in WEEKS))
    cells = responses.groupBy(*MARGINS).agg(
        F.count("*").alias("enrolled"), respondents.alias("respondents")
    )
    if cells.count() <= max_cells_in_memory:
        cell_key = F.struct(*MARGINS).alias("cell")
        fitted = F.broadcast(_fit_in_memory(cells, sweeps).select(cell_key, "weights"))
        weighted = responses.select("*", cell_key).join(fitted, "cell")
    else:
        fitted = _fit_with_joins(cells, sweeps)
        weighted = salted_join(responses, fitted, MARGINS, spread_by=["fellow_id"])
    week = F.col("week")
    return (
        weighted.withColumn("week", explode_weeks())
        .filter(has_week("weeks", week))
        .select(week, "fellow_id", F.element_at("weights", week).alias("weight"))
    )


def _fit_in_memory(cells: DataFrame, sweeps: int) -> DataFrame:
    table = cells.toArrow()
    enrolled = table["enrolled"].to_numpy()
    respondents = np.array(table["respondents"].to_pylist(), dtype=float).reshape(
        -1, len(WEEKS)
    )
    categories = [
        table[margin].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for margin in MARGINS
    ]
    weights = np.ones_like(respondents)
    for category in categories * sweeps:
        targets = np.bincount(category, enrolled)[:, np.newaxis]
        sums = np.zeros((len(targets), len(WEEKS)))
        np.add.at(sums, category, weights * respondents)
        weights *= np.divide(targets, sums, out=np.ones_like(sums), where=sums > 0)[
            category
        ]
    fitted = pa.array(weights.tolist(), pa.list_(pa.float64()))
    fitted_cells = table.select(MARGINS).append_column("weights", fitted)
    return cells.sparkSession.createDataFrame(fitted_cells)


def _fit_with_joins(cells: DataFrame, sweeps: int) -> DataFrame:
    weighted_counts = (
        F.get("weights", i) * F.get("respondents", i) for i in range(len(WEEKS))
    )
    factors = F.array(
        *(F.try_divide(F.sum("enrolled"), F.sum(count)) for count in weighted_counts)
    )
    scaled = F.zip_with(
        "weights",
        "factors",
        lambda weight, factor: weight * F.coalesce(factor, F.lit(1)),
    )
    with StagingArea() as staging:
        initial_weights = F.array_repeat(F.lit(1.0), len(WEEKS))
        fitted = staging.stage(cells.withColumn("weights", initial_weights), "cells")
        for margin in MARGINS * sweeps:
            totals = with_group_totals(
                fitted, [margin], factors.alias("factors"), spread_by=MARGINS
            )
            adjusted = totals.withColumn("weights", scaled).drop("factors")
            fitted = staging.replace(fitted, adjusted, "cells")
        return stage(fitted.select(*MARGINS, "weights"), "weights")


def survey_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that correct each week's survey scores for non-response bias."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    fellows = deduplicate_roster(
        roster, ["cohort_number", "track", "completion_status"]
    )
    return rake_weights(fellows, survey)
