"""Jaccard similarity self-join over documents' word shingles, using an LSH forest.

1. Exact duplicates are collapsed, and each distinct text is hashed to one leaf per tree.
2. The tries are split into subtrees at the shortest prefix that the target recall can require.
   Heavily overlapping subtrees are grouped into one *cell*, so each text is shuffled about once
   rather than once per tree or per candidate pair.
3. In a very large cell, one linear pass verifies a whole *dense cluster* of near-duplicates
   (identified by the ``crowd`` column).
4. Large cells are split into blocks. Each pair of blocks (a *tile*) goes to a task, unless both
   belong to the cell's dense cluster. There, each text looks up its full-length labels in the
   sorted tries, verifies the candidates exactly, and shortens its prefixes while its estimated
   recall is below the target. A task emits a count and one edge per text, never the pairs.
5. The connected components of those edges are the duplicate classes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import crowds, minhash
from rollbook.llm.arrays import matrix_to_list_array, padded
from rollbook.llm.columns import ROWS_PER_SALT_BUCKET, quoted_col, sanitise_text
from rollbook.llm.minhash import (
    DIGITS,
    NUM_TREES,
    shift_for_depth,
    collision_probability,
)
from rollbook.llm.tasks import groups, map_text_batches
from rollbook.operators.components import connected_components, compute_component_labels
from rollbook.operators.joins import salted_join
from rollbook.workspace import StagingArea, stage


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is lowercased and split on whitespace. A text shorter than ``width`` words is a single
    shingle, so null, empty and blank texts are all duplicates of each other. Every link is verified
    exactly, and the expected recall is at least ``target_recall``.

    A block holds about ``block_texts`` texts or ``block_bytes`` bytes, whichever is less, which
    bounds task memory. The dense cluster in a large group of near-duplicates takes linear time.
    Each remaining text in the group is compared with all the others, spread evenly across tasks.
    """

    threshold: float = 0.8
    width: int = 5
    target_recall: float = 0.9999
    block_texts: int = 256
    block_bytes: int = 2 << 20
    key: str = "doc_id"
    text: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return only ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

        A class is a connected component of linked documents, identified by its lowest id.
        ``n_links`` counts the other rows that meet the threshold, including exact duplicates and
        repeated rows. Rows with a null id are included, and a class containing only such rows has
        a null id. Empty input returns no rows.
        """
        with StagingArea() as staging:
            rows, texts = self._classified(docs, crowds.all_similar, staging)
            joined = _skew_join(rows, texts, "digest", spread_by="row")
            return stage(joined.select("doc_id", "class_id", "n_links"), "classes")

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Return the full row with the lowest id in each class, breaking ties arbitrarily."""
        with StagingArea() as staging:
            texts = self._classified(docs, crowds.all_connected, staging)[1]
            digests = stage(
                texts.filter("represents").select("digest"), "representatives"
            )
        hashed = docs.select(
            self._digest(),
            F.struct("*").alias("row"),
            quoted_col(self.key).alias("key"),
        )
        first_row = F.min_by("row", F.struct(F.isnull("key"), "key")).alias("row")
        return (
            hashed.groupBy("digest")
            .agg(first_row)
            .join(digests, "digest", "left_semi")
            .select("row.*")
        )

    def _digest(self) -> Column:
        return F.unhex(F.md5(sanitise_text(self.text))).alias("digest")

    def _classified(
        self, docs: DataFrame, cluster_test: crowds.Test, staging: StagingArea
    ) -> tuple[DataFrame, DataFrame]:
        """Return each row's digest, and each digest's ``class_id``, ``n_links`` and ``represents``.

        All texts in a dense cluster, as selected by ``cluster_test``, count as pairwise linked.
        """
        contents = docs.select(
            quoted_col(self.key).alias("doc_id"),
            sanitise_text(self.text).alias("text"),
            self._digest(),
        )
        signatures = staging.stage(self._with_leaves(contents), "signatures")
        deduplicated = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.first("bytes").alias("bytes"),
            F.first("leaves").alias("leaves"),
        )
        texts = staging.stage(deduplicated, "texts")

        with StagingArea() as search_staging:
            links = staging.stage(
                self._search(texts, contents, cluster_test, search_staging), "links"
            )

        edges = links.select(
            F.col("node").alias("node_a"), F.col("root").alias("node_b")
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(edges, scratch=staging).join(degrees, "node")
        assignments = texts.join(components, "node", "left").select(
            "digest",
            F.struct(F.isnull("first_id").alias("no_id"), "first_id", "digest").alias(
                "rank"
            ),
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        assignments = staging.stage(assignments, "placed")
        leaders = assignments.groupBy("component").agg(F.min("rank").alias("leader"))
        classified = _skew_join(
            assignments, leaders, "component", spread_by="digest"
        ).select(
            "digest",
            F.col("leader.first_id").alias("class_id"),
            "n_links",
            (F.col("leader.digest") == F.col("digest")).alias("represents"),
        )
        return signatures.select("row", "doc_id", "digest"), classified

    def _with_leaves(self, contents: DataFrame) -> DataFrame:
        def compute_signatures(texts: pa.Array) -> dict[str, pa.Array]:
            return {
                "leaves": matrix_to_list_array(
                    minhash.compute_leaves(*minhash.hash_shingles(texts, self.width))
                )
            }

        signatures = map_text_batches(
            contents, "text", lambda: compute_signatures, "leaves array<long>"
        )
        metadata_cols = {
            "bytes": F.octet_length("text"),
            "row": F.monotonically_increasing_id(),
        }
        return signatures.withColumns(metadata_cols).drop("text")

    @property
    def _shortest_prefix(self) -> int:
        return minhash.depth_for_recall(self.threshold, self.target_recall)

    def _search(
        self,
        texts: DataFrame,
        contents: DataFrame,
        cluster_test: crowds.Test,
        staging: StagingArea,
    ) -> DataFrame:
        """Return rows of a ``node``, a partial ``links`` count and a ``root`` it connects to."""
        members = self._members(texts, staging)
        distinct = contents.groupBy("digest").agg(F.first("text").alias("text"))
        candidates = staging.stage(
            distinct.join(members, "digest", "left_semi"), "candidates"
        )
        unclustered = members.withColumn("crowd", F.lit(None).cast("long"))
        blocks = staging.stage(
            self._in_blocks(unclustered, settled=F.lit(False)), "blocks"
        )
        large_cells = blocks.filter(F.col("blocks") >= crowds.MIN_BLOCKS)
        if large_cells.isEmpty():
            return self._verify(blocks, candidates)

        def check_membership(batch: pa.Array, reference_idx: np.ndarray) -> np.ndarray:
            return cluster_test(self._sets(batch), reference_idx, self.threshold)

        clusters = staging.stage(
            crowds.find_dense_clusters(large_cells, candidates, check_membership),
            "crowds",
        )
        members = members.join(clusters.select("node", "crowd"), "node", "left")
        members = staging.stage(members, "crowd-members")
        largest_clusters = members.groupBy("cell").agg(
            F.mode("crowd", True).alias("largest")
        )
        regrouped = _skew_join(members, largest_clusters, "cell", spread_by="node")
        in_largest_cluster = F.coalesce(
            F.col("crowd") == F.col("largest"), F.lit(False)
        )
        regrouped = staging.replace(members, regrouped, "regrouped")
        blocks = staging.replace(
            blocks, self._in_blocks(regrouped, in_largest_cluster), "blocks"
        )
        return self._verify(blocks, candidates).unionByName(
            _build_intra_cluster_edges(clusters)
        )

    def _members(self, texts: DataFrame, staging: StagingArea) -> DataFrame:
        """Return each cell's members, with a bitmask of the ``trees`` that assign them to it."""
        leaves = texts.select("node", F.posexplode("leaves").alias("tree", "leaf"))
        prefix = F.shiftright("leaf", shift_for_depth(self._shortest_prefix))
        leaves = leaves.select("node", "tree", prefix.alias("prefix"))
        shared_prefixes = leaves.groupBy("prefix").agg(
            F.min("node").alias("anchor"), F.count("*").alias("size")
        )
        shared_prefixes = staging.stage(
            shared_prefixes.filter("size > 1").drop("size"), "shared-nodes"
        )
        anchored = (
            _skew_join(leaves, shared_prefixes, "prefix", spread_by="node")
            .groupBy("anchor", "node")
            .agg(F.expr("bit_or(shiftleft(1L, tree))").alias("trees"))
        )
        anchored = staging.stage(anchored, "anchored")

        # A subtree's cell is the lowest node its anchor (lowest member) collides with in any tree.
        cells = anchored.groupBy("node").agg(F.min("anchor")).toDF("anchor", "cell")
        members = (
            _skew_join(anchored, cells, "anchor", spread_by="node")
            .groupBy("cell", "node")
            .agg(F.bit_or("trees").alias("trees"))
            .join(texts.drop("first_id"), "node")
        )
        return staging.stage(members, "members")

    def _in_blocks(self, members: DataFrame, settled: Column) -> DataFrame:
        """Assign each member a ``block`` and the number of leading ``blocks`` to compare it with.

        Members matching ``settled`` need no comparison with each other, so they go in separate
        blocks at the end of their cell.
        """

        def count_blocks(condition: Column) -> Column:
            count = F.count_if(condition)
            total_bytes = F.sum(F.when(condition, F.col("bytes")))
            return F.ceil(
                F.greatest(count / self.block_texts, total_bytes / self.block_bytes)
            )

        block_counts = members.groupBy("cell").agg(
            count_blocks(~settled).alias("front"), count_blocks(settled).alias("back")
        )
        joined = _skew_join(
            members, block_counts.filter("front > 0"), "cell", spread_by="node"
        )
        front = F.col("front")
        back = F.col("back")
        node_hash = F.xxhash64("node")
        block = F.when(settled, front + F.pmod(node_hash, back)).otherwise(
            F.pmod(node_hash, front)
        )
        blocks = F.when(settled, front).otherwise(front + back)
        member_cols = ["cell", "node", "digest", "copies", "leaves", "trees", "crowd"]
        return joined.select(*member_cols, block.alias("block"), blocks.alias("blocks"))

    def _verify(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify candidates and return each node's ``links`` count and ``root`` per tile."""
        tile_keys = ["cell", "low", "high"]

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (_, low, high), rows in groups(batches, tile_keys):
                yield from self._links_in(rows, low, high)

        # Partition a cell's tiles round-robin. Hashing would give some tasks several large tiles.
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = F.pmod(
            F.hash("cell") + F.expr("high * (high + 1) div 2 + low"),
            F.lit(num_partitions),
        )
        return (
            candidates.join(members, "digest")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .drop("digest", "blocks", "other")
            .repartitionById(num_partitions, partition_id.cast("int"))
            .sortWithinPartitions(tile_keys)
            .mapInArrow(verify_tiles, "node long, root long, links long")
        )

    def _links_in(
        self, tile: pa.Table, low: int, high: int
    ) -> Iterator[pa.RecordBatch]:
        blocks = tile["block"].to_numpy()
        trees = tile["trees"].to_numpy()
        leaves = padded(tile["leaves"])
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        first_shared = cache(
            partial(minhash.first_shared_trees, leaves[left], leaves[right])
        )
        # Assign each pair to the cell of its first shared subtree to avoid double counting.
        pair_mask = (
            trees[left, None] >> first_shared(self._shortest_prefix) & 1
        ).astype(bool)
        cluster_ids = tile["crowd"].fill_null(-1).to_numpy()
        pair_mask &= (cluster_ids[left, None] != cluster_ids[right]) | (
            cluster_ids[right] < 0
        )
        rows, columns = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
        if not len(rows):
            return
        endpoints = np.array([left[rows], right[columns]])
        has_candidate = np.bincount(endpoints.ravel(), minlength=len(tile)) > 0
        tile = tile.filter(has_candidate)
        pairs = (np.cumsum(has_candidate) - 1)[endpoints]

        def collides_at(depth: int) -> np.ndarray:
            return first_shared(depth)[rows, columns] < NUM_TREES

        src, dst = self._ascend(tile["text"].combine_chunks(), pairs, collides_at)
        nodes = tile["node"].to_numpy()
        links = np.zeros(len(tile), np.int64)
        np.add.at(
            links, np.append(src, dst), tile["copies"].to_numpy()[np.append(dst, src)]
        )
        roots = nodes[compute_component_labels(src, dst, len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots, "links": links}).filter(
            links > 0
        )

    def _sets(self, texts: pa.Array) -> minhash.ShingleSets:
        return minhash.ShingleSets(*minhash.hash_shingles(texts, self.width))

    def _ascend(
        self,
        texts: pa.Array,
        pairs: np.ndarray,
        collides_at: Callable[[int], np.ndarray],
    ) -> np.ndarray:
        """Return the matching ``pairs``, shortening each text's prefixes to meet the target recall.

        Recall is estimated per text by weighting a link found with probability ``p`` by ``1 / p``.
        One extra link at the threshold is assumed, so finding few links is not read as high recall.
        """
        sets = self._sets(texts)
        similarity = np.full(pairs.shape[1], np.nan)
        active = np.ones(len(texts), bool)
        for depth in range(DIGITS, self._shortest_prefix - 1, -1):
            pending = np.isnan(similarity) & active[pairs].any(axis=0)
            if not pending.any():
                break
            to_verify = pending & collides_at(depth)
            similarity[to_verify] = sets.jaccard(*pairs[:, to_verify])

            is_match = similarity >= self.threshold
            endpoints = np.append(pairs[:, is_match], range(len(texts)))
            scores = np.append(
                np.tile(similarity[is_match], 2), [self.threshold] * len(texts)
            )
            expected_links = np.bincount(
                endpoints, 1 / collision_probability(scores, depth)
            )
            active &= np.bincount(endpoints) < self.target_recall * expected_links
        return pairs[:, similarity >= self.threshold]


def _build_intra_cluster_edges(clusters: DataFrame) -> DataFrame:
    """Connect each text to its cluster root, counting a link for every row of the other texts."""
    totals = clusters.groupBy("crowd").agg(F.min("node"), F.sum("copies"))
    joined = _skew_join(
        clusters, totals.toDF("crowd", "root", "rows"), "crowd", spread_by="node"
    )
    return joined.select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("links")
    )


def _skew_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    return salted_join(
        facts,
        lookup,
        [join_key],
        spread_by=[spread_by],
        rows_per_slice=ROWS_PER_SALT_BUCKET,
    )
