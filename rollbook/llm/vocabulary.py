"""Byte-level BPE tokenizer file readers and utilities shared by the tokenization operators.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers,
which is also the format that training data loaders read.
"""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from rollbook.llm.arrays import numpy_to_binary_array, binary_array_to_numpy
from rollbook.llm.splitter import PreTokenizer
from rollbook.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Limit the size because tokenizer files are broadcast. The largest public ones are tens of MB.
MAX_FILE_BYTES = 128 << 20

# Tokenizer files store printable bytes as is and map the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read ``path``, or ``default_name`` in ``$TOKENIZER_DIR`` if no path is given.

    The file only needs to exist on the driver.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer.")
    return file.read_bytes()


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file, which has one base64-encoded token and its rank per line."""
    lines = read_tokenizer_file(path, DEFAULT_RANKS).splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for each byte.")
    return ranks


@dataclass(frozen=True)
class MergeTokenizer:
    """Token ids, merges in priority order and special tokens from a ``tokenizers`` JSON file."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    specials: dict[bytes, int]

    @classmethod
    def read(cls, path: str | None = None) -> "MergeTokenizer":
        """Read a tokenizer file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(read_tokenizer_file(path, DEFAULT_TOKENIZER))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            spec["normalizer"]
            or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (
                pre_tokenizer["add_prefix_space"]
                or not pre_tokenizer.get("use_regex", True)
            )
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        def token_to_bytes(token: str) -> bytes:
            return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if token not in special_tokens
            },
            [
                (token_to_bytes(left), token_to_bytes(right))
                for left, right in merge_pairs
            ],
            {
                content.encode(): token_id
                for content, token_id in special_tokens.items()
            },
        )

    def splitter(self) -> PreTokenizer:
        """Return a pre-tokenizer that splits text the same way as the ``tokenizers`` library."""

        def build_matcher(pattern: str) -> Callable[[str], bool]:
            regex_splitter = pre_tokenizers.Split(Regex(pattern), "removed")
            return lambda character: not regex_splitter.pre_tokenize_str(character)

        return PreTokenizer(build_matcher, self.specials)


class WordCache:
    """Per-task cache of token ids by word, cleared once it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = 64 << 20):
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def ids_of(self, words: Words, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return each text's packed token ids. ``encode`` maps uncached words to packed ids."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        if uncached_words := [
            word for word in distinct_words if word not in self._known
        ]:
            uncached_array = pa.array(uncached_words, pa.large_binary())
            encoded = encode(uncached_array)
            self._known.update(
                zip(uncached_words, encoded.to_numpy(zero_copy_only=False))
            )
            # Allow about 120 bytes of Python overhead per entry.
            self._bytes += (
                uncached_array.nbytes + encoded.nbytes + 120 * len(uncached_words)
            )
        ids_per_word = pa.array(
            [self._known[word] for word in distinct_words], pa.large_binary()
        )
        data, offsets = binary_array_to_numpy(ids_per_word.take(words.codes))
        return numpy_to_binary_array(data, offsets[words.offsets]).cast(pa.binary())
