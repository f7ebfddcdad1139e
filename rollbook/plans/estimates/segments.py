"""Segment fellows by their weekly response patterns using k-means.

Twelve weeks allow only 4,096 patterns. Spark counts the fellows per pattern, and clustering those
weighted patterns is equivalent to clustering all fellows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.weeks import format_week_mask
from rollbook.operators.records import deduplicate_roster, with_answered_weeks
from rollbook.programme import WEEKS
from rollbook.schemas import ROSTER, SURVEY
from rollbook.sources.tables import read_tables
from rollbook.workspace import stage

NUM_SEGMENTS = 5

_RANDOM_STARTS = 8


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    membership = (labels == np.unique(labels)[:, np.newaxis]) * weights
    return membership @ points / membership.sum(axis=1, keepdims=True)


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm, returning each point's label and squared distance to its centroid."""
    while True:
        labels = np.unique(labels, return_inverse=True)[1]
        centroids = _compute_centroids(points, weights, labels)
        distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(points)), labels]
        should_reassign = distances.min(axis=1) < assigned_distances - 1e-12
        if len(centroids) < num_segments:
            labels[np.argmax(assigned_distances * weights)] = len(centroids)
        elif should_reassign.any():
            labels = np.where(should_reassign, distances.argmin(axis=1), labels)
        else:
            return labels, assigned_distances


def cluster_patterns(
    week_masks: np.ndarray, weights: np.ndarray, num_segments: int = NUM_SEGMENTS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct mask's segment (1 is most active) and squared distance to its centroid.

    One initialisation groups by the number of weeks answered, so the result is never worse than
    that baseline.
    """
    if len(week_masks) == 0:
        return np.zeros(0, dtype=int), np.zeros(0)
    points = ((week_masks[:, np.newaxis] >> np.arange(len(WEEKS))) & 1).astype(float)
    initialisations = [points.sum(axis=1) * (num_segments - 1) // len(WEEKS)]
    num_segments = min(num_segments, len(points))
    rng = np.random.default_rng(0)
    for _ in range(_RANDOM_STARTS):
        centroids = rng.choice(
            points, num_segments, replace=False, p=weights / weights.sum()
        )
        initialisations.append(
            np.abs(points[:, np.newaxis] - centroids).sum(axis=2).argmin(axis=1)
        )
    labels, distances = min(
        (
            _run_kmeans(points, weights, initial_labels, num_segments)
            for initial_labels in initialisations
        ),
        key=lambda clustering: clustering[1] @ weights,
    )
    activity_order = np.argsort(
        -_compute_centroids(points, weights, labels).sum(axis=1), kind="stable"
    )
    return np.argsort(activity_order)[labels] + 1, distances


def segment_fellows(
    fellows: DataFrame, survey: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each fellow's weekly ``pattern``, ``segment`` and squared centroid ``distance``."""
    fellow_weeks = stage(
        with_answered_weeks(fellows.select("fellow_id"), survey), "answers"
    )
    patterns = fellow_weeks.groupBy("weeks").count().toArrow().sort_by("weeks")
    segment_ids, distances = cluster_patterns(
        patterns["weeks"].to_numpy(), patterns["count"].to_numpy(), num_segments
    )
    assignments = pa.table(
        {
            "weeks": patterns["weeks"],
            "segment": segment_ids.astype("int32"),
            "distance": distances,
        }
    )
    segment_lookup = F.broadcast(fellows.sparkSession.createDataFrame(assignments))
    return fellow_weeks.join(segment_lookup, "weeks").select(
        "fellow_id", format_week_mask("weeks").alias("pattern"), "segment", "distance"
    )


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all fellows into five engagement segments, ordered from most to least active."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    return segment_fellows(deduplicate_roster(roster), survey)
