"""Tokenize documents and split them into chunks that fit a training sequence."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rollbook.llm.arrays import numpy_to_binary_array
from rollbook.llm.columns import quoted_col
from rollbook.llm.tasks import TextBatchFn, map_text_batches
from rollbook.llm.vocabulary import TOKEN_ID_DTYPE, MergeTokenizer, WordCache

SEQUENCE_TOKENS = 2048

# This byte never occurs in UTF-8, so it can delimit words passed to the tokenizer in one string.
_SEPARATOR = b"\xff"
_WORDS_PER_CALL = 32


def chunk_documents(
    docs: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    *,
    tokenizer: str | None = None,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each whole text, append ``end_id``, and split into chunks of at most ``max_tokens``.

    Returns only ``doc_id``, ``piece`` (the chunk index, from 0), ``start`` (its token offset in the
    document), ``length`` and the packed ``ids``. Only a document's first chunk can be partial.
    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library, by default the one in
    ``$TOKENIZER_DIR``. A null or empty text produces one chunk of just ``end_id``. Every row is a
    document, including duplicates and rows with a null id. Empty input returns no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        MergeTokenizer.read(tokenizer)
    )
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    max_bytes = max_tokens * TOKEN_ID_DTYPE.itemsize

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[max(stop - max_bytes, 0) : stop]
            for stop in reversed(range(len(ids), 0, -max_bytes))
        ]

    def make_batch_fn() -> TextBatchFn:
        encoder = _CachingEncoder(tokenizer_bc.value)
        return lambda texts: {
            "pieces": pa.array(split_ids(ids + end_token) for ids in encoder(texts))
        }

    texts = docs.select(quoted_col(key).alias("doc_id"), quoted_col(text).alias("text"))
    length = F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize
    offset = (
        F.col("first_bytes") / TOKEN_ID_DTYPE.itemsize
        + (F.col("piece") - 1.0) * max_tokens
    )
    return (
        map_text_batches(texts, "text", make_batch_fn, "pieces array<binary>")
        .withColumn("first_bytes", F.octet_length(F.col("pieces")[0]))
        .select("doc_id", "first_bytes", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            F.greatest(offset, F.lit(0)).cast("long").alias("start"),
            length.cast("long").alias("length"),
            "ids",
        )
    )


class _CachingEncoder:
    """Produces the same ids as ``tokenizers``, but runs its BPE model once per distinct word."""

    def __init__(self, tokenizer: MergeTokenizer):
        vocabulary = {
            token.decode("latin-1"): token_id
            for token, token_id in tokenizer.ids.items()
        }
        merges = [
            (left.decode("latin-1"), right.decode("latin-1"))
            for left, right in tokenizer.merges
            if _SEPARATOR not in left + right
        ]
        self._model = Tokenizer(models.BPE(vocabulary, merges, cache_capacity=0))
        self._separator_id = tokenizer.ids[_SEPARATOR]
        self._specials = tokenizer.specials
        self._split = tokenizer.splitter()
        self._cache = WordCache()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        return self._cache.ids_of(self._split(texts), self._encode_words).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_bytes = words.to_numpy(zero_copy_only=False).tolist()
        raw_ids = []
        for start in range(0, len(word_bytes), _WORDS_PER_CALL):
            joined = (
                _SEPARATOR.join(word_bytes[start : start + _WORDS_PER_CALL])
                + _SEPARATOR
            )
            raw_ids += self._model.encode(joined.decode("latin-1")).ids
        ids = np.array(raw_ids, TOKEN_ID_DTYPE)
        separators = np.flatnonzero(ids == self._separator_id)
        offsets = np.append(0, separators - np.arange(len(separators)))
        encoded = numpy_to_binary_array(np.delete(ids, separators), offsets)
        for special_token, token_id in self._specials.items():
            packed = np.array(token_id, TOKEN_ID_DTYPE).tobytes()
            encoded = pc.if_else(pc.equal(words, special_token), packed, encoded)
        return encoded
