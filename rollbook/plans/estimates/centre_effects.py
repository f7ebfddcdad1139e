"""Estimate each centre's effect on completion, adjusted for its size and cohort and track mix.

The model is a logistic regression with one effect per centre, cohort and track. An L2 penalty (half
the sum of squares) shrinks all effects towards 0, so a small centre needs strong evidence to stand
out. Given the *shared* cohort and track effects, each centre's effect is a one-dimensional problem
solved locally on the executors. Newton's method then needs only sums over the centres, so centre
effects are never collected to the driver.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre
from rollbook.operators.records import deduplicate_roster
from rollbook.programme import COMPLETE
from rollbook.schemas import ROSTER, InputError
from rollbook.sources.tables import read_table
from rollbook.workspace import stage, staged

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The shared effects are held in memory, like any model's coefficients. The Hessian is exact for the
# most frequent levels and diagonal for the rest, which only affects the number of iterations.
MAX_SHARED_EFFECTS = 100_000
_COUPLED = 64

_FACTORS = ("cohort_number", "track")
_TOLERANCE = 1e-6


def estimate_effects(fellows: DataFrame) -> DataFrame:
    """Return each centre's counts, ``odds_ratio`` and expected completions without its effect."""
    completed = F.count_if(F.col("completion_status") == COMPLETE)
    grouped = fellows.filter(is_known_centre()).groupBy("alc_code", *_FACTORS)
    with staged(
        grouped.agg(F.count("*").alias("size"), completed.alias("done")), "cells"
    ) as cells:
        levels = F.array(*(F.to_json(F.struct(F.lit(name), name)) for name in _FACTORS))
        sizes = (
            cells.select(F.explode(levels).alias("level"), "size")
            .groupBy("level")
            .sum("size")
        )
        ranked_levels = (
            sizes.orderBy(F.desc("sum(size)"), "level")
            .limit(MAX_SHARED_EFFECTS + 1)
            .toArrow()
        )
        if len(ranked_levels) > MAX_SHARED_EFFECTS:
            raise InputError(
                f"The roster has over {MAX_SHARED_EFFECTS} cohorts and tracks."
            )
        for i in range(len(_FACTORS)):
            lookup = pa.table(
                {
                    "level": ranked_levels["level"],
                    f"effect{i}": np.arange(len(ranked_levels)),
                }
            )
            lookup = F.broadcast(fellows.sparkSession.createDataFrame(lookup))
            cells = cells.withColumn("level", levels[i]).join(lookup, "level")
        cell_list = F.collect_list(
            F.struct("effect0", "effect1", "size", "done")
        ).alias("cells")
        centres = stage(cells.groupBy("alc_code").agg(cell_list), "centres")
    shared_effects = _fit_shared_effects(centres, len(ranked_levels))

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_CentreEffects(batch, shared_effects).summary() for batch in batches)

    return centres.mapInArrow(
        summarise_batches,
        "alc_code string, total_enrolled bigint, total_completed bigint, "
        "expected_completed double, odds_ratio double",
    )


def _fit_shared_effects(centres: DataFrame, num_effects: int) -> np.ndarray:
    """Fit the shared effects by Newton's method, halving the step while it overshoots too far."""
    shared_effects = np.zeros(num_effects)
    gradient, step = _newton_step(centres, shared_effects)
    while np.abs(step).max(initial=0) > _TOLERANCE:
        new_gradient, new_step = _newton_step(centres, shared_effects - step)
        if new_gradient @ step < -0.5 * (gradient @ step):
            step = step / 2
        else:
            shared_effects = shared_effects - step
            gradient = new_gradient
            step = new_step
    return shared_effects - step


def _newton_step(
    centres: DataFrame, shared_effects: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss gradient with respect to the shared effects, and the Newton step."""
    num_effects = len(shared_effects)
    num_coupled = min(len(shared_effects), _COUPLED)

    def sum_derivatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.zeros(2 * num_effects + num_coupled**2)
        for batch in batches:
            terms += _CentreEffects(batch, shared_effects).derivatives(
                num_effects, num_coupled
            )
        yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

    sums = (
        centres.mapInArrow(sum_derivatives, "place bigint, term double")
        .groupBy("place")
        .sum("term")
    )
    terms = sums.toArrow().sort_by("place")[1].to_numpy()
    gradient, diagonal, block = np.split(terms, [num_effects, 2 * num_effects])
    gradient = gradient + shared_effects
    step = gradient / (diagonal + 1)
    hessian = block.reshape(num_coupled, num_coupled) + np.diag(
        diagonal[:num_coupled] + 1
    )
    step[:num_coupled] = np.linalg.solve(hessian, gradient[:num_coupled])
    return gradient, step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _CentreEffects:
    """Optimal effects for a batch of centres, with the shared effects held fixed."""

    def __init__(self, batch: pa.RecordBatch, shared_effects: np.ndarray):
        self.codes = batch["alc_code"]
        self.centre = batch["cells"].value_parent_indices().to_numpy()
        *self.levels, self.size, self.done = (
            x.to_numpy() for x in batch["cells"].flatten().flatten()
        )
        self.baseline = sum(shared_effects[level] for level in self.levels)
        # A centre's loss gradient increases with its effect, so bisection finds the root.
        self.effects = np.zeros(len(batch))
        for step_size in 32 * 0.5 ** np.arange(52):
            self.chance = _sigmoid(self.baseline + self.effects[self.centre])
            gradient = (
                self._per_centre(self.size * self.chance - self.done) + self.effects
            )
            self.effects -= step_size * np.sign(gradient)

    def _per_centre(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.centre, values)

    def derivatives(self, num_effects: int, num_coupled: int) -> np.ndarray:
        """Return this batch's contribution to the gradient, Hessian diagonal and coupled block."""
        residual = self.size * self.chance - self.done
        weight = self.size * self.chance * (1 - self.chance)
        gradient, diagonal = (
            sum(np.bincount(level, values, num_effects) for level in self.levels)
            for values in (residual, weight)
        )
        # Map all effects outside the coupled block to a single overflow row and column.
        cohort_idx, track_idx = (
            np.minimum(level, num_coupled) for level in self.levels
        )
        cross_terms = np.zeros((num_coupled + 1, num_coupled + 1))
        centre_weights = np.zeros((len(self.codes), num_coupled + 1))
        for level_idx, other_idx in ((cohort_idx, track_idx), (track_idx, cohort_idx)):
            np.add.at(cross_terms, (level_idx, other_idx), weight)
            np.add.at(centre_weights, (self.centre, level_idx), weight)
        # Schur complement: centre effects offset changes in the shared effects, reducing curvature.
        block = (
            cross_terms
            - (centre_weights.T / (self._per_centre(weight) + 1)) @ centre_weights
        )
        return np.concatenate(
            [gradient, diagonal, block[:num_coupled, :num_coupled].ravel()]
        )

    def summary(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "alc_code": self.codes,
                "total_enrolled": self._per_centre(self.size).astype(np.int64),
                "total_completed": self._per_centre(self.done).astype(np.int64),
                "expected_completed": self._per_centre(
                    self.size * _sigmoid(self.baseline)
                ),
                "odds_ratio": np.exp(self.effects),
            }
        )


def adjusted_centre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate centres' completion odds ratios to separate underperformance from sampling noise."""
    columns = ["alc_code", *_FACTORS, "completion_status"]
    roster = read_table(spark, data_dir, ROSTER)
    return estimate_effects(deduplicate_roster(roster, columns, keep="earliest"))
