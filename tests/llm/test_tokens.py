"""Tests for pre-tokenization, token counting, encoding and decoding against reference tokenizers."""

import hashlib
import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm import bpe, queries
from rollbook.llm.splitter import PRETOKENIZE_PATTERN
from rollbook.llm.tasks import iter_slices
from rollbook.llm.token_counts import CountingTransducer, count_tokens
from rollbook.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    MergeTokenizer,
    WordCache,
    read_ranks,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_random_texts,
    read_texts_by_id,
)

TEXTS = [*EDGE_CASE_TEXTS, *generate_random_texts(), "A very long text. " * 150_000]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))


def load_rank_encoder(path: str | None = None):
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_splitter_matches_regex_on_all_short_texts():
    alphabet = "' \n\N{EM SPACE}srela1."
    texts = [
        "".join(chars) for size in range(6) for chars in product(alphabet, repeat=size)
    ]
    words = MergeTokenizer.read().splitter()(pa.array(texts))
    flat_words = words.distinct.take(words.codes).cast(pa.string())
    actual = pa.LargeListArray.from_arrays(words.offsets, flat_words).to_pylist()
    assert actual == [regex.findall(PRETOKENIZE_PATTERN, text) for text in texts]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "abc", "x" * 50, "", "de", "fgh", ""])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 5)] == [
        ["", "abc", "x" * 50],
        ["", "de"],
        ["fgh", ""],
    ]
    assert list(iter_slices(texts[:0])) == []


def test_token_counts_match_reference_tokenizer(spark, library):
    counts_df = count_tokens(documents(spark, TEXTS))
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "").ids))
        for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


@pytest.mark.parametrize("chunk_bytes", [1, 3, 7, 32])
def test_chunked_transducer_counts_match_whole_word_counts(library, chunk_bytes):
    words = [
        "a" * 301,
        "b" + "a" * 300,
        "=" * 200,
        " internationalisation",
        "ab" * 90,
        EDGE_CASE_TEXTS[-1],
    ]
    transducer = CountingTransducer(
        MergeTokenizer.read().merges, chunk_bytes, max_transitions=50
    )
    for _ in range(2):
        counts = transducer.count(pa.array(words)).tolist()
        assert counts == [len(library.encode(word).ids) for word in words]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTokenizer.read(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    path = get_tokenizer_path(name)
    encode = load_rank_encoder(path)
    decoded_df = bpe.decode(bpe.encode(documents(spark, TEXTS), path), path)
    expected = [
        (doc_id, encode(text), (text or "").encode())
        for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows(decoded_df.select("doc_id", "ids", "decoded"), expected)


def test_unknown_or_truncated_ids_decode_to_null(spark):
    hello = load_rank_encoder()("Hello")
    unknown = np.array([60_000], "<u4").tobytes()
    cases = [
        (hello, b"Hello"),
        (None, b""),
        (b"", b""),
        (hello + unknown, None),
        (hello[:3], None),
    ]
    encoded_df = spark.createDataFrame(
        [case[:1] for case in cases], "ids binary"
    ).coalesce(1)
    assert_rows(bpe.decode(encoded_df), cases)


def test_word_cache_resets_when_full():
    split = MergeTokenizer.read().splitter()
    cache = WordCache(max_bytes=300)
    cache_misses = []

    def encode(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return words

    for text in ("a b", "a c", "a"):
        assert cache.ids_of(split(pa.array([text])), encode).to_pylist() == [
            text.encode()
        ]
    assert cache_misses == [b"a", b" b", b" c", b"a"]


@pytest.mark.parametrize(
    ("operator", "column", "value"),
    [(count_tokens, "n_tokens", 0), (bpe.encode_and_decode, "ids", b"")],
)
def test_handles_duplicate_rows_column_name_collisions_and_empty_input(
    spark, operator, column, value
):
    docs_df = spark.createDataFrame(
        [(None, None, "old", "kept")] * 2,
        f"doc_id long, text string, {column} string, record string",
    )
    assert_rows(
        operator(docs_df).select("doc_id", column, "record"),
        [(None, value, "kept")] * 2,
    )
    assert_rows(operator(documents(spark, [])), [])
    assert "Exchange" not in get_physical_plan(operator(docs_df))


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.lit(b"a\xffb\xc3").cast("string").alias("text")
    )
    assert_rows(
        bpe.encode_and_decode(invalid_df).select("decoded"), [("a�b�".encode(),)]
    )


def test_token_queries_match_reference_tokenizers_on_sample_data(
    spark, sample_dir, library
):
    texts = read_texts_by_id(sample_dir)
    encode = load_rank_encoder()
    counts = {doc_id: len(library.encode(text).ids) for doc_id, text in texts.items()}
    assert_rows(
        queries.token_counts(spark, sample_dir),
        [
            (doc_id, len(texts[doc_id].encode()), count, count > 512)
            for doc_id, count in counts.items()
        ],
    )
    digests = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, text in texts.items()
        for ids in [encode(text)]
    ]
    assert_rows(queries.token_round_trip(spark, sample_dir), digests)
