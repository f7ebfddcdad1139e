"""Bin packing of document chunks into as few training sequences as possible, by local search.

Chunks are hash-partitioned into groups of bounded size, so that every group has the same length
distribution, regardless of skew in sources or texts. Each group starts from best-fit decreasing.
Underfull bins then move a single chunk, or swap chunks one for one or two for one. Each step makes
the fuller bin fuller, which raises the sum of squared loads and drains the emptiest bins until they
can be dropped. The search ends when no improving step is left. Only lengths are sent to Python;
the tokens stay in Spark.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import unique_column_name
from rollbook.llm.pieces import SEQUENCE_TOKENS
from rollbook.llm.tasks import ship_library
from rollbook.workspace import stage

# Each group leaves about one partially filled sequence, an overhead of one in ten thousand.
CHUNKS_PER_GROUP = 30_000

Bin = list[int]


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, such as document chunks.

    The chunks of a sequence are contiguous from offset 0, up to ``capacity``. Every row is
    assigned, including duplicates; ties between chunks of equal length are broken arbitrarily.
    Both columns are null for a length that is null, below 1 or above ``capacity``. Existing columns
    with these names are replaced and others are kept. Empty input returns no rows.
    """
    ship_library(chunks.sparkSession)
    id_col = unique_column_name(chunks, "number")
    indexed_chunks = chunks.drop("sequence_id", "offset").withColumn(
        id_col, F.monotonically_increasing_id()
    )
    indexed_chunks = stage(indexed_chunks, "pieces")
    lengths = indexed_chunks.filter(F.col("length").between(1, capacity)).select(
        id_col, "length"
    )
    num_groups = max(1, math.ceil(lengths.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        ids_by_length = defaultdict(list)
        for chunk_id, length in zip(*group.sort_by(id_col).to_pydict().values()):
            ids_by_length[length].append(chunk_id)
        chunk_ids, sequence_ids, offsets = [], [], []
        for bin_items in consolidate_bins(
            best_fit_decreasing(group["length"].to_pylist(), capacity), capacity
        ):
            # Use the first chunk's id as the sequence id, since it is unique across groups.
            sequence_id = ids_by_length[bin_items[0]][-1]
            offset = 0
            for length in bin_items:
                chunk_ids.append(ids_by_length[length].pop())
                sequence_ids.append(sequence_id)
                offsets.append(offset)
                offset += length
        return pa.table(
            {id_col: chunk_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = lengths.groupBy(
        F.pmod(F.xxhash64(id_col), F.lit(num_groups))
    ).applyInArrow(pack_group, f"{id_col} long, sequence_id long, offset long")
    return indexed_chunks.join(assignments, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids`` and chunk offsets."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins, bins_by_free_space = [], defaultdict(list)
    # Bit r is set if some bin has free space of exactly r. A new bin is always available.
    free_space_mask = 1 << capacity
    for length in sorted(lengths, reverse=True):
        fit_mask = free_space_mask >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        if free_space == capacity:
            bins.append(best_bin := [])
        else:
            best_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def consolidate_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap chunks between underfull bins until none can be filled further from an emptier one."""
    improved = True
    while improved:
        improved = False
        underfull = sorted(
            (bin_items for bin_items in bins if 0 < sum(bin_items) < capacity), key=sum
        )
        pool = _SwapCandidatePool(reversed(underfull))
        # Bins are removed from the pool fullest first, so a donor is never fuller than the receiver.
        for receiver in reversed(underfull):
            pool.withdraw(receiver)
            while receiver and pool.trade(receiver, capacity - sum(receiver)):
                improved = True
    return [bin_items for bin_items in bins if bin_items]


def _get_swap_candidates(bin_items: Bin) -> tuple[dict[int, tuple], dict[int, tuple]]:
    """Return a bin's single chunks and its pairs of chunks, each keyed by total length."""
    counts = Counter(bin_items)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    pairs = {sum(pair): pair for pair in [*combinations(counts, 2), *equal_pairs]}
    return {length: (length,) for length in counts}, pairs


class _CandidatesByLength:
    """Swap candidates by total length. Ties go to the last added, which is from an emptier bin."""

    def __init__(self) -> None:
        self._by_total: dict[int, dict[int, tuple[Bin, tuple]]] = defaultdict(dict)
        self._totals = 0

    def add(self, donor: Bin, candidates: dict[int, tuple]) -> None:
        for total, candidate in candidates.items():
            self._by_total[total][id(donor)] = donor, candidate
            self._totals |= 1 << total

    def remove(self, donor: Bin, candidates: dict[int, tuple]) -> None:
        for total in candidates:
            del self._by_total[total][id(donor)]
            self._totals ^= (not self._by_total[total]) << total

    def longest(self, limit: int) -> int:
        """Return the largest available total up to ``limit``, or -1 if there is none."""
        return (self._totals & (2 << limit) - 1).bit_length() - 1

    def of(self, total: int) -> tuple[Bin, tuple]:
        return next(reversed(self._by_total[total].values()))


class _SwapCandidatePool:
    """The single chunks and pairs of chunks that can be swapped out of the donor bins."""

    def __init__(self, donors: Iterable[Bin]):
        self._singles = _CandidatesByLength()
        self._pairs = _CandidatesByLength()
        for donor in donors:
            self._enter(donor)

    def _enter(self, donor: Bin) -> None:
        for lookup, candidates in zip(
            (self._singles, self._pairs), _get_swap_candidates(donor)
        ):
            lookup.add(donor, candidates)

    def withdraw(self, donor: Bin) -> None:
        for lookup, candidates in zip(
            (self._singles, self._pairs), _get_swap_candidates(donor)
        ):
            lookup.remove(donor, candidates)

    def trade(self, receiver: Bin, free_space: int) -> bool:
        """Apply the move or swap that best fills ``receiver``. Return False if none improves it."""
        singles, pairs = _get_swap_candidates(receiver)
        choices = [
            (candidate, self._singles)
            for candidate in [(), *singles.values(), *pairs.values()]
        ]
        choices += [(candidate, self._pairs) for candidate in singles.values()]
        gains = [
            lookup.longest(sum(candidate) + free_space) - sum(candidate)
            for candidate, lookup in choices
        ]
        if (gain := max(gains)) <= 0:
            return False
        outgoing, lookup = choices[gains.index(gain)]
        donor, incoming = lookup.of(sum(outgoing) + gain)
        self.withdraw(donor)
        for source, target, lengths in (
            (donor, receiver, incoming),
            (receiver, donor, outgoing),
        ):
            for length in lengths:
                source.remove(length)
                target.append(length)
        self._enter(donor)
        return True
