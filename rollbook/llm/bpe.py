"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each Spark partition.

A word starts as one row per byte. A recursive query joins adjacent tokens to the merge table,
merges each word's leftmost lowest-rank pair, and repeats until no mergeable pairs remain. Each
distinct word is encoded once per partition. Decoding joins token ids to their bytes and aggregates
them in order. Texts are never shuffled, and each task uses its own in-memory database.
"""

from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import numpy_to_binary_array, binary_array_to_numpy, owners
from rollbook.llm.columns import quoted_col, sanitise_text, with_struct_fields
from rollbook.llm.splitter import PreTokenizer
from rollbook.llm.tasks import TextBatchFn, apply_text_udf
from rollbook.llm.vocabulary import TOKEN_ID_DTYPE, WordCache, read_ranks

# Merging one pair per iteration is quadratic in word length, so longer words use batched merges.
LONG_WORD_BYTES = 64

BYTE_IDS_SQL = "SELECT id::INTEGER FROM vocabulary WHERE octet_length(content) = 1 ORDER BY content"

# Each row is a token: its word, byte span, id, and the next token's id. When a pair is merged, the
# right token's span is extended to cover the left token, whose row is dropped.
ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, done) AS (
    SELECT word, start, start + 1, id, next_id, false FROM word_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT
                word,
                min(rank) AS rank,
                (min(rank::BIGINT << 31 | start) & 2147483647)::INTEGER AS pair_start,
                (min(rank::BIGINT << 31 | stop) & 2147483647)::INTEGER AS seam
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT done
            GROUP BY word
        )
        SELECT
            word,
            if(start = seam, pair_start, start),
            stop,
            if(start = seam, rank, id),
            if(stop = pair_start, rank, next_id),
            rank IS NULL
        FROM tokens LEFT JOIN lowest USING (word)
        WHERE NOT done AND stop IS DISTINCT FROM seam
    )
)
SELECT start, id FROM tokens WHERE done
"""

# In a BPE-trained vocabulary, a merge only creates pairs of higher rank. After the leftmost pair,
# the next iterations would therefore merge its remaining occurrences from left to right. This query
# batches those merges into one iteration, taking every other occurrence where they overlap.
ENCODE_LONG_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, done) AS (
    SELECT word, start, start + 1, id, next_id, false FROM word_bytes
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, start, stop, rank
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT done
        ),
        lowest AS MATERIALIZED (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
        occurrences AS (
            SELECT *, start - (stop - start) * row_number() OVER in_word AS run
            FROM pairs JOIN lowest USING (word, rank)
            WINDOW in_word AS (PARTITION BY word ORDER BY start)
        ),
        chosen AS MATERIALIZED (
            FROM occurrences
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY start) % 2 = 1
        )
        SELECT
            t.word,
            coalesce(absorbed.start, t.start),
            t.stop,
            coalesce(absorbed.rank, t.id),
            coalesce(ahead.rank, t.next_id),
            lowest.rank IS NULL
        FROM tokens t
        LEFT JOIN lowest ON lowest.word = t.word
        LEFT JOIN chosen absorbed ON absorbed.stop = t.start
        LEFT JOIN chosen ahead ON ahead.start = t.stop AND ahead.word = t.word
        ANTI JOIN chosen ON chosen.start = t.start
        WHERE NOT t.done
    )
)
SELECT start, id FROM tokens WHERE done
"""

DECODE_IDS_SQL = """
SELECT text, list(content ORDER BY place) AS contents, bool_and(content IS NOT NULL) AS known
FROM text_ids LEFT JOIN vocabulary USING (id)
GROUP BY text
"""


def encode(docs: DataFrame, ranks: str | None = None, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with each full text's token ids, packed as little-endian uint32.

    ``ranks`` is the path to a ``tiktoken`` rank file and defaults to the one in ``$TOKENIZER_DIR``.
    The ids match ``tiktoken`` output without special tokens. Null and empty texts produce no ids.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    An existing ``ids`` column is overwritten, and all other columns are preserved.
    """
    return _apply_codec(
        docs,
        ranks,
        sanitise_text(text),
        "ids binary",
        lambda codec, texts: {"ids": codec.encode(texts)},
    )


def decode(
    encoded_df: DataFrame, ranks: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with each row's decoded bytes, which may include partial characters.

    Null input is treated as empty. The result is null if an id is unknown or truncated. Rows and
    other columns are handled as in :func:`encode`.
    """
    packed_ids = F.coalesce(quoted_col(ids_col), F.lit(b""))
    return _apply_codec(
        encoded_df,
        ranks,
        packed_ids,
        "decoded binary",
        lambda codec, ids: {"decoded": codec.decode(ids)},
    )


def encode_and_decode(
    docs: DataFrame, ranks: str | None = None, text: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python UDF pass."""

    def round_trip(codec: BpeCodec, texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return _apply_codec(
        docs, ranks, sanitise_text(text), "ids binary, decoded binary", round_trip
    )


def _apply_codec(
    df: DataFrame,
    ranks: str | None,
    input_col: Column,
    output_schema: str,
    codec_fn: Callable,
) -> DataFrame:
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        _tables(read_ranks(ranks))
    )

    def make_batch_fn() -> TextBatchFn:
        codec = BpeCodec(*broadcast_tables.value)
        return lambda batch: codec_fn(codec, batch)

    return with_struct_fields(
        df, apply_text_udf(df.sparkSession, input_col, make_batch_fn, output_schema)
    )


def _tables(ranks: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary table and the merge table of all token pairs that form another token."""
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    vocabulary = pa.table(
        {"id": pa.array(ranks.values(), pa.uint32()), "content": list(ranks)}
    )
    return vocabulary, pa.table(list(columns), ["id", "next_id", "rank"])


def _build_char_matcher(pattern: str) -> Callable[[str], bool]:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return lambda char: bool(encoding.encode_ordinary(char))


class BpeCodec:
    """Per-task BPE codec backed by a DuckDB database holding the vocabulary and merge tables."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.from_arrow(merges).create("merges")
        self._byte_ids = self._query(BYTE_IDS_SQL)[0].to_numpy()
        data, offsets = binary_array_to_numpy(vocabulary["content"].combine_chunks())
        non_start_positions = np.delete(np.arange(len(data)), offsets[:-1])
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[data[non_start_positions - 1], data[non_start_positions]] = True
        self._split = PreTokenizer(_build_char_matcher)
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._cache.ids_of(self._split(texts), self._encode_words)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes, or null if an id is unknown or truncated."""
        is_aligned = (
            np.diff(binary_array_to_numpy(packed_ids)[1]) % TOKEN_ID_DTYPE.itemsize == 0
        )
        data, offsets = binary_array_to_numpy(pc.if_else(is_aligned, packed_ids, b""))
        ids = data.view(TOKEN_ID_DTYPE)
        text_indices = owners(offsets // TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        token_table = pa.table(
            {
                "text": text_indices,
                "place": np.arange(len(ids), dtype=np.int32),
                "id": ids,
            }
        )
        result = self._query(DECODE_IDS_SQL, text_ids=token_table)

        contents = result["contents"].combine_chunks()
        data, offsets = binary_array_to_numpy(contents.flatten().fill_null(b""))
        decoded = numpy_to_binary_array(
            data, offsets[contents.offsets.to_numpy()]
        ).cast(pa.binary())
        # Texts without ids are absent from the grouped result, so map them to an appended empty value.
        take_indices = np.full(len(packed_ids), len(decoded))
        take_indices[result["text"].to_numpy()] = np.arange(len(decoded))
        is_valid = (
            is_aligned & np.append(result["known"].to_numpy(), True)[take_indices]
        )
        return pa.concat_arrays([decoded, pa.array([b""])]).take(
            pa.array(take_indices, mask=~is_valid)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = binary_array_to_numpy(words)
        # Split words between bytes that are never adjacent in any token, since no merge can span them.
        bounds = np.union1d(
            offsets, np.flatnonzero(~self._adjacent[data[:-1], data[1:]]) + 1
        )
        word_indices = owners(bounds).astype(np.int32)
        ids = self._byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[bounds[1:] - 1] = -1
        starts = np.arange(len(data), dtype=np.int32)
        byte_table = pa.table(
            {"word": word_indices, "start": starts, "id": ids, "next_id": next_ids}
        )

        is_long_word = (np.diff(bounds) > LONG_WORD_BYTES)[word_indices]
        id_by_offset = np.full(len(data), -1)
        for query, mask in (
            (ENCODE_WORDS_SQL, ~is_long_word),
            (ENCODE_LONG_WORDS_SQL, is_long_word),
        ):
            if mask.any():
                tokens = self._query(query, word_bytes=byte_table.filter(mask))
                id_by_offset[tokens["start"].to_numpy()] = tokens["id"].to_numpy()
        starts = np.flatnonzero(id_by_offset >= 0)
        return numpy_to_binary_array(
            id_by_offset[starts].astype(TOKEN_ID_DTYPE),
            np.searchsorted(starts, offsets),
        )

    def _query(self, query: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return pa.table(self._database.sql(query))
