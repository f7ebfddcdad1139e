"""Tests for chunking documents and bin-packing the chunks into sequences."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    consolidate_bins,
    pack_chunks,
)
from rollbook.llm.pieces import chunk_documents
from rollbook.llm.vocabulary import DEFAULT_TOKENIZER
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_texts,
    read_texts_by_id,
)


def compute_expected_pieces(texts: dict, chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    chunks = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range((len(ids) - 1) % chunk_size + 1, len(ids), chunk_size)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def get_validated_sequence_lengths(packed_rows: list) -> list[int]:
    """Return each sequence's token count, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def test_chunks_match_reference_tokenizer_with_remainder_in_first_chunk(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(),
        *(" a" * count for count in (6, 7, 8, 15, 16)),
    ]
    assert_rows(
        chunk_documents(documents(spark, texts), 8),
        compute_expected_pieces(dict(enumerate(texts)), 8),
    )


def test_consolidation_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert [sorted(items) for items in consolidate_bins(initial_bins, 10)] == [
        [3, 3, 4]
    ] * 2


@pytest.mark.parametrize("seed", range(20))
def test_consolidation_preserves_items_and_reaches_local_optimum(seed):
    rng = Random(seed)
    lengths = [
        rng.randint(rng.choice([1, 20]), rng.choice([45, 100])) for _ in range(80)
    ]
    initial_bins = best_fit_decreasing(lengths, 100)
    initial_count = len(initial_bins)
    initial_score = sum(sum(items) ** 2 for items in initial_bins)
    bins = consolidate_bins(initial_bins, 100)
    assert Counter(length for items in bins for length in items) == Counter(lengths)
    assert max(map(sum, bins)) <= 100 and len(bins) <= initial_count
    assert sum(sum(items) ** 2 for items in bins) >= initial_score
    for source, target in combinations(sorted(bins, key=sum), 2):
        for num_moved, num_returned in ((1, 0), (1, 1), (2, 1), (1, 2)):
            gains = {
                sum(moved) - sum(returned)
                for moved in combinations(source, num_moved)
                for returned in combinations(target, num_returned)
            }
            assert sum(source) == sum(target) or gains.isdisjoint(
                range(1, 101 - sum(target))
            )


def test_packing_handles_multiple_groups_duplicate_rows_and_invalid_lengths(spark):
    lengths = [*[3] * 200, *range(1, 11)] * 3
    rows = [(length, "old", "kept") for length in [*lengths, None, 0, 11]]
    chunks_df = spark.createDataFrame(rows, "length long, offset string, number string")
    packed_rows = pack_chunks(chunks_df, capacity=10, pieces_per_group=100).collect()
    assert {row.number for row in packed_rows} == {"kept"}
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        11,
    }
    seq_lengths = get_validated_sequence_lengths(
        [row for row in packed_rows if row.sequence_id is not None]
    )
    assert max(seq_lengths) <= 10 and sum(seq_lengths) == sum(lengths)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = documents(
        spark, [{"doc_id": None}] * 2 + ["one two three", "four " * 30, "five"]
    )
    packed_df = pack_chunks(
        chunk_documents(docs_df.withColumn("pieces", F.lit(1)), 8), 8
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
    assert sum(len(row.ids) for row in sequences.values()) == 4 * (1 + 1 + 4 + 32 + 2)


def test_empty_input_returns_no_chunks(spark):
    assert_rows(queries.packing_plan(documents(spark, [])), [])


def test_sample_data_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    chunks = compute_expected_pieces(read_texts_by_id(sample_dir), 2048)
    assert_rows(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in chunks],
    )
    seq_lengths = get_validated_sequence_lengths(packed_rows)
    assert (
        max(seq_lengths) <= 2048
        and len(seq_lengths) <= math.ceil(sum(seq_lengths) / 2048) + 1
    )
