"""Connected components by randomised contraction.

Each iteration merges nodes by relabelling every node with the lowest-hashing node among itself and
its neighbours. This removes a constant fraction of the nodes regardless of topology, so even a path
graph takes a logarithmic number of iterations, each on a smaller graph (Bögeholz, Brand and Todor,
"In-database Connected Component Analysis", 2020). Once the edge count shows that the graph fits in
a few megabytes, a single task finishes it in memory, avoiding a long tail of small iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import salted_join
from rollbook.workspace import StagingArea, stage

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame,
    max_edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    scratch: StagingArea | None = None,
) -> DataFrame:
    """Find the connected components of ``edges``, given as bigint ``node_a`` and ``node_b``.

    Returns a staged table of ``node`` and ``component`` for each node with an edge to another node.
    The label is one of the component's node ids. If given, ``scratch`` owns the staged table.
    """
    with StagingArea() as staging:
        label_mappings = []
        remaining_edges = staging.stage(_simplify_edges(edges), "edges")
        while remaining_edges.count() > max_edges_in_memory:
            mapping = staging.stage(
                _find_min_neighbours(remaining_edges, seed=len(label_mappings)), "names"
            )
            label_mappings.append(mapping)
            partly_relabelled = _relabel_nodes(
                remaining_edges, "node_a", "node_b", mapping
            ).distinct()
            relabelled = _relabel_nodes(partly_relabelled, "node_b", "node_a", mapping)
            remaining_edges = staging.replace(
                remaining_edges, _simplify_edges(relabelled), "edges"
            )

        # Resolve each node's final label. Reverse order joins the smallest mappings first.
        labels = _label_components_in_memory(remaining_edges)
        for mapping in reversed(label_mappings):
            labels = _relabel_nodes(mapping, "name", "node", labels)
        components = labels.select("node", F.col("name").alias("component"))
        return (scratch.stage if scratch else stage)(components, "components")


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node id in each node's component, given edges ``src[i]`` to ``dst[i]``.

    Nodes are numbered from 0.
    """
    roots = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("node_a", "node_b")
    canonical_edges = edges.select(
        F.least(*endpoints).alias("node_a"), F.greatest(*endpoints).alias("node_b")
    )
    return canonical_edges.filter("node_a < node_b").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node_a", "node_b")
    )
    min_hash_node = F.when(hash_a < hash_b, F.col("node_a")).otherwise(F.col("node_b"))
    return (
        edges.withColumn("node", F.explode(F.array("node_a", "node_b")))
        .groupBy("node")
        .agg(F.min_by(min_hash_node, F.least(hash_a, hash_b)).alias("name"))
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, other_col: str, mapping: DataFrame
) -> DataFrame:
    """Relabel the nodes in ``node_col`` using ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(F.col("node").alias(node_col), F.col("name").alias("_name"))
    joined = salted_join(df, lookup, [node_col], "left", spread_by=[other_col])
    return joined.select(F.coalesce("_name", node_col).alias(node_col), other_col)


def _label_components_in_memory(edges: DataFrame) -> DataFrame:
    """Label each node of a small graph with its component's minimum node id, in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = compute_component_labels(*node_indices.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "name": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_partition, "node bigint, name bigint")
