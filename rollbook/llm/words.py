"""Vectorized word tokenization for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rollbook.llm.arrays import numpy_to_binary_array, binary_array_to_numpy

# The class assigned to UTF-8 continuation bytes.
CONTINUATION = 0
_UNKNOWN = 255
_LETTER, _SPACE, _MARK = 1, 2, 3


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with ``offsets`` marking text boundaries."""
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            self.codes
        ]


class CharClassifier:
    """Maps characters to classes numbered from 1, caching ``classify`` results by code point."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._of_byte = np.array(
            [classify(chr(byte)) for byte in range(128)] + [0] * 128, np.uint8
        )
        self._of_point = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of each byte in ``data``, which must be valid UTF-8."""
        lead_indices = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[lead_indices].astype(np.int32)
        continuation_counts = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x3F >> continuation_counts)
        for offset in (1, 2, 3):
            pending = np.flatnonzero(continuation_counts >= offset)
            code_points[pending] = (
                code_points[pending] << 6 | data[lead_indices[pending] + offset] & 0x3F
            )
        for code_point in np.unique(
            code_points[self._of_point[code_points] == _UNKNOWN]
        ).tolist():
            self._of_point[code_point] = self._classify(chr(code_point))
        classes = self._of_byte.take(data)
        classes[lead_indices] = self._of_point[code_points]
        return classes


def _classify_prose_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _LETTER
    return _SPACE if character.isspace() and character != "\n" else _MARK


_PROSE_CLASSIFIER = CharClassifier(_classify_prose_char)
_WHITE_SPACE_CLASSIFIER = CharClassifier(
    lambda character: _SPACE if character.isspace() else _LETTER
)


def split_on_white_space(texts: pa.Array) -> Words:
    """Lowercase each text and split it on whitespace."""
    # Arrow's built-in split reads one byte past the last text and may keep its trailing space.
    data, offsets = binary_array_to_numpy(pc.utf8_lower(texts))
    return _extract_tokens(
        data, offsets, _classify_bytes(_WHITE_SPACE_CLASSIFIER, data)
    )


def split_words_and_punctuation(texts: pa.Array) -> Words:
    """Split texts into alphanumeric words and individual punctuation marks, symbols and newlines.

    Apostrophes inside a word are kept as part of that word.
    """
    data, offsets = binary_array_to_numpy(texts)
    classes = _classify_bytes(_PROSE_CLASSIFIER, data)
    apostrophes = np.flatnonzero(data[1:-1] == ord("'")) + 1
    apostrophes = apostrophes[~np.isin(apostrophes, [offsets, offsets - 1])]
    is_inside_word = (classes[apostrophes - 1] == _LETTER) & (
        classes[apostrophes + 1] == _LETTER
    )
    classes[apostrophes[is_inside_word]] = _LETTER
    return _extract_tokens(data, offsets, classes)


def _classify_bytes(classifier: CharClassifier, data: np.ndarray) -> np.ndarray:
    """Classify each byte, forward-filling each character's class to its continuation bytes."""
    classes = classifier.classes(data)
    continuation_indices = np.flatnonzero(classes == CONTINUATION)
    for _ in range(3):
        classes[continuation_indices] = classes[continuation_indices - 1]
    return classes


def _extract_tokens(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> Words:
    """Extract one token per run of ``_LETTER`` characters and one per ``_MARK`` character."""
    is_boundary = np.append((classes == _MARK) & (data & 0xC0 != 0x80), True)
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    is_token = classes[starts[:-1]] != _SPACE
    words = numpy_to_binary_array(data, starts).filter(is_token)
    return Words.of(words, np.searchsorted(starts[:-1][is_token], offsets))
