"""The pre-tokenization pattern of byte-level BPE, compiled into a deterministic transducer.

The transducer reads character classes and emits flags for word boundaries. Where the pattern uses
lookahead, the flag is emitted one character late. Any substring defines a transition map from state
to state, and these maps form a small monoid, so a prefix scan over the text's maps gives the state
before every byte without a sequential pass.
"""

import re
from collections.abc import Callable, Collection
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import numpy_to_binary_array, binary_array_to_numpy
from rollbook.llm.words import CONTINUATION, CharClassifier, Words

# The regex that the transducer implements.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_Char = IntEnum("_Char", "LETTER STMD RV E L DIGIT OTHER APOSTROPHE SPACE WHITE")
_State = IntEnum(
    "_State",
    "START LETTERS DIGITS OTHERS SPACE WHITE LATER_SPACE LATER_WHITE APOSTROPHE AFTER_RV AFTER_L",
    start=0,
)
_LITERAL_CHAR_CLASSES = {
    **dict.fromkeys("stmd", _Char.STMD),
    **dict.fromkeys("rv", _Char.RV),
    **{"e": _Char.E, "l": _Char.L, "'": _Char.APOSTROPHE, " ": _Char.SPACE},
}
_RUN_STATES = {
    _Char.DIGIT: _State.DIGITS,
    _Char.OTHER: _State.OTHERS,
    _Char.APOSTROPHE: _State.OTHERS,
}
_CONTRACTION_TRANSITIONS = {
    (_State.APOSTROPHE, _Char.STMD): _State.START,
    (_State.APOSTROPHE, _Char.RV): _State.AFTER_RV,
    (_State.APOSTROPHE, _Char.L): _State.AFTER_L,
    (_State.AFTER_RV, _Char.E): _State.START,
    (_State.AFTER_L, _Char.L): _State.START,
}
_PARTIAL_CONTRACTION_STATES = (_State.AFTER_RV, _State.AFTER_L)

# Boundary flags: a word starts at this character, or at the previous one.
_HERE, _BEFORE = 1, 2

# Added to the class of a text's first character.
_FIRST = 16


def _transition(state: int, char: int) -> tuple[int, int]:
    """Return the next state and the boundary flags."""
    if char >= _FIRST:
        return _transition(_State.START, char - _FIRST)[0], _HERE | _BEFORE * (
            state in _PARTIAL_CONTRACTION_STATES
        )
    if char == CONTINUATION:
        return state, 0
    if (state, char) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, char], 0
    if state in _PARTIAL_CONTRACTION_STATES:
        next_state, flags = _transition(_State.LETTERS, char)
        return next_state, flags | _BEFORE
    if char in (_Char.SPACE, _Char.WHITE):
        if _State.SPACE <= state <= _State.LATER_WHITE:
            return _State.LATER_SPACE if char == _Char.SPACE else _State.LATER_WHITE, 0
        return _State.SPACE if char == _Char.SPACE else _State.WHITE, _HERE

    # The last character of a white space run is split off. If it is a space, it prefixes the word.
    run_state = _RUN_STATES.get(char, _State.LETTERS)
    flags = _BEFORE * (state in (_State.LATER_SPACE, _State.LATER_WHITE))
    current_state = _State.OTHERS if state == _State.APOSTROPHE else state
    if current_state in (run_state, _State.SPACE, _State.LATER_SPACE):
        return run_state, flags
    return _State.APOSTROPHE if char == _Char.APOSTROPHE else run_state, flags | _HERE


@cache
def _compile_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables over map ids: each class's map, compositions, and flags after each map."""
    chars = range(2 * _FIRST)
    char_maps = [
        tuple(_transition(state, char)[0] for state in _State) for char in chars
    ]
    maps = list(dict.fromkeys(char_maps))

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for known_map in maps:
        maps.extend(
            {compose(known_map, char_map) for char_map in char_maps} - set(maps)
        )
    map_ids = {state_map: map_id for map_id, state_map in enumerate(maps)}
    compositions, flags = np.zeros((2, 256, 256), np.uint8)
    for first, map_id in map_ids.items():
        compositions[map_id, : len(maps)] = [
            map_ids[compose(first, second)] for second in maps
        ]
        flags[map_id, : len(chars)] = [
            _transition(first[_State.START], char)[1] for char in chars
        ]
    return (
        np.array([map_ids[state_map] for state_map in char_maps], np.uint8),
        compositions,
        flags,
    )


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)


def _prefix_scan(maps: np.ndarray, compositions: np.ndarray) -> np.ndarray:
    """Compute the composition of each prefix in linear work, by recursively composing pairs."""
    if len(maps) < 2:
        return maps
    pair_prefixes = _prefix_scan(
        _look_up(compositions, maps[:-1:2], maps[1::2]), compositions
    )
    prefixes = maps.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = _look_up(
        compositions, pair_prefixes[: (len(maps) - 1) // 2], maps[2::2]
    )
    return prefixes


class PreTokenizer:
    """Splits texts into matches of ``PRETOKENIZE_PATTERN`` and occurrences of ``special_tokens``.

    ``matcher`` turns a character class of the pattern into a single-character predicate. Tokenizer
    libraries use different Unicode versions, so it must come from the library being reproduced.
    """

    def __init__(
        self,
        matcher: Callable[[str], Callable[[str], bool]],
        special_tokens: Collection[bytes] = (),
    ):
        classes = {r"\p{L}": _Char.LETTER, r"\p{N}": _Char.DIGIT, r"\s": _Char.WHITE}
        predicates = {char: matcher(pattern) for pattern, char in classes.items()}

        def classify(character: str) -> int:
            matching = (
                char for char, predicate in predicates.items() if predicate(character)
            )
            return _LITERAL_CHAR_CLASSES.get(character) or next(matching, _Char.OTHER)

        self._alphabet = CharClassifier(classify)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def __call__(self, texts: pa.Array) -> Words:
        char_maps, compositions, flag_table = _compile_transition_tables()
        data, offsets = binary_array_to_numpy(texts)
        chars = np.append(self._alphabet.classes(data), np.uint8(_Char.OTHER))
        for start, end in self._special_spans(data, offsets):
            chars[start:end] = CONTINUATION
            chars[start] = _FIRST | _Char.OTHER
            chars[end] |= _FIRST
        chars[offsets] |= _FIRST

        prefixes = _prefix_scan(char_maps.take(chars[:-1]), compositions)
        flags = _look_up(flag_table, prefixes, chars[1:])
        is_word_start = np.append(True, (flags & _HERE).view(bool))
        delayed_starts = np.flatnonzero(flags >= _BEFORE)
        for _ in range(3):
            delayed_starts -= chars[delayed_starts] == CONTINUATION
        is_word_start[delayed_starts] = True
        starts = np.flatnonzero(is_word_start)
        return Words.of(
            numpy_to_binary_array(data, starts), np.searchsorted(starts, offsets)
        )

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._specials or not self._specials.search(data.data):
            return []
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._specials.finditer(data.data, *span)
        ]
