"""Dense cluster detection: group near-duplicates without all-pairs comparison.

An LSH forest cell with millions of distinct near-duplicates has too many pairs to verify. Instead,
a small *reference sample* of its texts is replicated to every block of the cell, and each text is
compared only with that sample. Both membership tests below are exact: a text that fails one falls
back to pairwise verification, so the sample affects performance but never the result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.minhash import ShingleSets
from rollbook.operators.components import compute_component_labels

REFERENCE_SAMPLE_SIZE = 24

# With fewer blocks per cell, all-pairs verification costs little more than the reference pass.
MIN_BLOCKS = 4

# Membership test: (shingle sets, reference sample indices, threshold) -> mask of passing sets.
Test = Callable[[ShingleSets, np.ndarray, float], np.ndarray]


def all_similar(sets: ShingleSets, jurors: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of sets whose pairwise similarity is guaranteed to reach ``threshold``.

    Take the ``n`` shingles found in most reference sets (indexed by ``jurors``). If a set lacks
    ``m`` of them and has ``e`` extra, two sets are at least ``(n - m1 - m2) / (n + e1 + e2)``
    similar. That bound lies between their individual values of ``(n - 2m) / (n + 2e)``, so it is
    sufficient for each of those to reach the threshold.
    """
    majority_size, overlap = sets.overlap_with_majority(jurors)
    return (2 * overlap - majority_size) / (
        majority_size + 2 * (sets.sizes - overlap)
    ) >= threshold


def all_connected(
    sets: ShingleSets, jurors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of sets linked to the largest connected component of the reference sample.

    ``jurors`` holds the indices of the reference sets.
    """
    adjacency = np.arange(len(sets.sizes))[:, None] == jurors
    set_idx, ref_idx = np.nonzero(~adjacency)
    adjacency[set_idx, ref_idx] = sets.jaccard(set_idx, jurors[ref_idx]) >= threshold
    components = compute_component_labels(*np.nonzero(adjacency[jurors]), len(jurors))
    return adjacency[:, components == np.bincount(components).argmax()].any(axis=1)


def find_dense_clusters(
    members: DataFrame,
    texts: DataFrame,
    predicate: Callable[[pa.Array, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return ``node``, ``copies`` and cluster id (``crowd``) for members that pass ``predicate``.

    Each member is tested against its cell's reference sample. ``members`` must already be assigned
    to blocks, and ``texts`` maps each ``digest`` to its text. The cluster id is the cell id, and a
    text that passes in several cells is assigned to the largest cell's cluster.
    """

    def filter_block(key: tuple, rows: pa.Table) -> pa.Table:
        # Sort so that every block sees the reference sample in one order and breaks ties alike.
        rows = rows.sort_by("node")
        passed = predicate(
            rows["text"].combine_chunks(), np.flatnonzero(rows["is_juror"])
        )
        in_block = rows["block"].to_numpy() == key[1].as_py()
        return rows.select(["cell", "blocks", "node", "copies"]).filter(
            passed & in_block
        )

    row_num = F.row_number().over(Window.partitionBy("cell", "block").orderBy("digest"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    target_blocks = F.when(F.col("is_juror"), all_blocks).otherwise(F.array("block"))
    return (
        members.select("cell", "block", "blocks", "node", "digest", "copies")
        .withColumn(
            "is_juror", (F.col("block") == 0) & (row_num <= REFERENCE_SAMPLE_SIZE)
        )
        .join(texts, "digest")
        .withColumn("visit", F.explode(target_blocks))
        .groupBy("cell", "visit")
        .applyInArrow(filter_block, "cell long, blocks long, node long, copies long")
        .groupBy("node", "copies")
        .agg(F.max(F.struct("blocks", "cell"))["cell"].alias("crowd"))
    )
