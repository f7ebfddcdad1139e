"""Shingling, MinHash signatures, and an LSH forest for finding similar shingle sets.

A forest has several trees (Bawa, Condie and Ganesan, "LSH Forest", 2005). In each, a set's label is
a string of digits, one per min-hash. A *leaf* packs the tree index and the label into one integer,
so the sorted leaves represent the prefix tries: a node is a range of leaves, and shifting off a
digit gives its parent. Two sets of Jaccard similarity s share a prefix of d digits with
probability s**d.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import sizes_to_offsets, owners, concat_ranges
from rollbook.llm.words import split_on_white_space

NUM_TREES = 32
DIGITS = 7
DIGIT_BITS = 8

_SHINGLES_PER_BATCH = 1 << 15
_WORDS_PER_BATCH = 1 << 19
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MULTIPLIER
    return values ^ values >> np.uint64(29)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ``width``-word shingles, in order, and their offsets.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    words = split_on_white_space(texts)
    lengths = np.diff(words.offsets)
    starts = sizes_to_offsets(np.maximum(lengths, width))
    hashes = np.zeros(starts[-1] + width - 1, np.uint64)
    hashes[concat_ranges(starts[:-1], lengths)] = words.hashes()
    windows = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        windows = _mix_bits(windows + hashes[position : position + len(windows)])
    counts = np.maximum(lengths - width + 1, 1)
    return windows[concat_ranges(starts[:-1], counts)], sizes_to_offsets(counts)


def compute_leaves(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's leaf in each tree."""
    rng = np.random.RandomState(0)
    multipliers = rng.randint(1 << 32, size=NUM_TREES * DIGITS, dtype=np.uint32) | 1
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
    batch_starts = np.unique(offsets[:-1] // _SHINGLES_PER_BATCH, return_index=True)[1]
    for first, end in pairwise([*batch_starts, len(offsets) - 1]):
        batch = values[offsets[first] : offsets[end]]
        starts = offsets[first:end] - offsets[first]
        for row, multiplier in zip(min_hashes, multipliers):
            row[first:end] = np.minimum.reduceat(batch * multiplier, starts)
    digits = (min_hashes * _MULTIPLIER >> np.uint64(64 - DIGIT_BITS)).astype(np.int64)
    leaves = np.arange(NUM_TREES)[:, None]
    for level in digits.reshape(DIGITS, NUM_TREES, -1):
        leaves = leaves << DIGIT_BITS | level
    return leaves.T


def shift_for_depth(depth: int) -> int:
    """Return the right shift, in bits, that maps a leaf to its node at ``depth``."""
    return DIGIT_BITS * (DIGITS - depth)


def collision_probability(
    similarity: float | np.ndarray, depth: int
) -> float | np.ndarray:
    """Return the probability that two sets share a node at ``depth`` in at least one tree."""
    return 1 - (1 - similarity**depth) ** NUM_TREES


def depth_for_recall(similarity: float, recall: float) -> int:
    """Return the greatest depth whose collision probability at ``similarity`` meets ``recall``."""
    valid_depths = (
        d
        for d in range(DIGITS, 0, -1)
        if collision_probability(similarity, d) >= recall
    )
    if not (depth := next(valid_depths, 0)):
        raise ValueError(
            f"The forest cannot reach a recall of {recall} at similarity {similarity}."
        )
    return depth


def first_shared_trees(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Return the first tree in which each pair of leaf rows shares a node, or ``NUM_TREES``."""
    order = np.argsort(right, axis=None)
    right_nodes = right.ravel()[order] >> shift_for_depth(depth)
    set_ids = order // NUM_TREES
    left_nodes = left.ravel() >> shift_for_depth(depth)
    starts = np.searchsorted(right_nodes, left_nodes)
    sizes = np.searchsorted(right_nodes, left_nodes, side="right") - starts
    first_trees = np.full(len(left) * len(right), NUM_TREES, np.int8)
    row, tree = np.divmod(np.arange(left.size), NUM_TREES)
    pair_indices = (
        np.repeat(row * len(right), sizes) + set_ids[concat_ranges(starts, sizes)]
    )
    np.minimum.at(first_trees, pair_indices, np.repeat(tree.astype(np.int8), sizes))
    return first_trees.reshape(len(left), len(right))


class ShingleSets:
    """Shingle sets, stored as their sizes and bitmaps of the shingles found in two or more sets."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        set_ids = owners(offsets)[order]
        is_new_shingle = np.append(True, hashes[1:] != hashes[:-1])
        is_distinct = is_new_shingle | np.append(True, set_ids[1:] != set_ids[:-1])
        set_ids = set_ids[is_distinct]
        is_new_shingle = is_new_shingle[is_distinct]
        self.sizes = np.bincount(set_ids)

        is_shared = ~(is_new_shingle & np.append(is_new_shingle[1:], True))
        bits = np.cumsum(is_new_shingle[is_shared], dtype=np.uint64)
        self._bitmaps = np.zeros(
            (len(self.sizes), int(bits.max(initial=0)) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self._bitmaps, (set_ids[is_shared], bits // 64), np.uint64(1) << bits % 64
        )

    def jaccard(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute each pair's exact Jaccard similarity. A set must not be paired with itself."""
        intersection_sizes = np.zeros(len(a), np.int64)
        batch_size = max(1, _WORDS_PER_BATCH // self._bitmaps.shape[1])
        for start in range(0, len(a), batch_size):
            batch = slice(start, start + batch_size)
            intersections = self._bitmaps[a[batch]] & self._bitmaps[b[batch]]
            intersection_sizes[batch] = np.bitwise_count(intersections).sum(axis=1)
        return intersection_sizes / (self.sizes[a] + self.sizes[b] - intersection_sizes)

    def overlap_with_majority(self, set_ids: np.ndarray) -> tuple[int, np.ndarray]:
        """Count the shingles shared by a majority of ``set_ids``, in total and within each set."""
        counts = sum(
            np.unpackbits(row.view(np.uint8)).astype(int)
            for row in self._bitmaps[set_ids]
        )
        in_majority = counts > max(len(set_ids) // 2, 1)
        overlaps = np.bitwise_count(
            self._bitmaps & np.packbits(in_majority).view(np.uint64)
        )
        return int(in_majority.sum()), overlaps.sum(axis=1, dtype=np.int64)
