"""Token counting with a tokenizer compiled into two deterministic transducers.

The first, in ``splitter``, marks word boundaries. The second, defined here, consumes a word's
bytes. Its state is the pending bytes whose tokenization could still change with more input, and
each transition emits the number of tokens it finalises (see Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). Token ids are never produced. Transitions are compiled
lazily, since few of the possible ones ever occur.

Words are split into short chunks, which are processed together with vectorised operations. A
chunk's state map gives the exit state and token count for each possible entry state. A prefix scan
composes the maps, so even a word of millions of bytes needs no sequential pass.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    binary_array_to_numpy,
    sizes_to_offsets,
    owners,
    concat_ranges,
    row_sums,
)
from rollbook.llm.tasks import TextBatchFn, map_text_batches
from rollbook.llm.vocabulary import MergeTokenizer

CHUNK_BYTES = 32

# A task clears its transition cache once it exceeds this many entries (about 100 MB).
MAX_TRANSITIONS = 1_000_000

_START_STATE = 0


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: the UTF-8 byte length and token count of each full text.

    ``tokenizer`` is a byte-level BPE file in the ``tokenizers`` library's format, and defaults to
    the one in ``$TOKENIZER_DIR``. Counts match that library's without added special tokens; a
    special token within a text counts as one. Both counts are 0 for null and empty texts. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with these two names are replaced; all others are preserved.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        MergeTokenizer.read(tokenizer)
    )

    def make_batch_fn() -> TextBatchFn:
        split = tokenizer_bc.value.splitter()
        transducer = CountingTransducer(tokenizer_bc.value.merges)
        special_tokens = pa.array(list(tokenizer_bc.value.specials), pa.large_binary())

        def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            words = split(texts)
            tokens_per_word = transducer.count(words.distinct)
            tokens_per_word[
                pc.is_in(words.distinct, special_tokens).to_numpy(zero_copy_only=False)
            ] = 1
            n_tokens = row_sums(tokens_per_word[words.codes], words.offsets)
            return {
                "n_bytes": np.diff(binary_array_to_numpy(texts)[1]),
                "n_tokens": n_tokens,
            }

        return count_batch

    return map_text_batches(docs, text, make_batch_fn, "n_bytes long, n_tokens long")


class CountingTransducer:
    """A deterministic transducer, built from BPE merges, that maps bytes to token counts."""

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        chunk_bytes: int = CHUNK_BYTES,
        max_transitions: int = MAX_TRANSITIONS,
    ):
        self._chunk_bytes = chunk_bytes
        self._max_transitions = max_transitions
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._unfinished = {b""} | {
            token[:end] for token in tokens for end in range(len(token))
        }
        self._forget()

    def _forget(self) -> None:
        # Indexed by state: the pending bytes, and their token count if the word ends there.
        self._pending, self._final_counts, self._states = (
            [b""],
            [0],
            {b"": _START_STATE},
        )
        self._token_lengths: dict[bytes, bytes] = {}
        # Transitions are sorted by key (state * 256 + byte) and end with a sentinel.
        self._keys = np.array([np.iinfo(np.int64).max])
        self._targets, self._emitted = np.zeros((2, 1), np.int32)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word. Words must be non-empty."""
        if len(self._keys) > self._max_transitions:
            self._forget()
        data, offsets = binary_array_to_numpy(words)
        chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // self._chunk_bytes))
        word_idx = owners(chunk_offsets)
        starts = offsets[word_idx] + self._chunk_bytes * concat_ranges(
            0, np.diff(chunk_offsets)
        )
        ends = np.minimum(starts + self._chunk_bytes, offsets[word_idx + 1])
        counts, successors = self._state_maps(
            data, starts, ends, ends == offsets[word_idx + 1]
        )

        # Pointer-jumping scan: each step composes an entry with its successor, doubling its span.
        while len(active := np.flatnonzero(successors >= 0)):
            counts[active] += counts[successors[active]]
            successors[active] = successors[successors[active]]
        return counts[chunk_offsets[:-1]]

    def _state_maps(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ends_word: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each state map entry's token count and its successor in the next chunk, or -1.

        Entry ``i`` is chunk ``i`` run from the start state. Further entries cover the previous
        chunk's possible exit states, which are few because the state depends only on recent input.
        """
        chunks = np.arange(len(starts))
        states = np.full(len(chunks), _START_STATE)
        entry_ids: dict[tuple[int, int], int] = {}
        counts, successors = [chunks[:0]], [chunks[:0]]
        while len(chunks):
            exit_states, emitted = self._run(data, starts[chunks], ends[chunks], states)
            is_last = ends_word[chunks]
            emitted[is_last] += np.array(self._final_counts)[exit_states[is_last]]
            next_keys = list(
                zip((chunks[~is_last] + 1).tolist(), exit_states[~is_last].tolist())
            )
            new_keys = [key for key in dict.fromkeys(next_keys) if key not in entry_ids]
            for key in new_keys:
                entry_ids[key] = len(starts) + len(entry_ids)
            next_ids = np.full(len(chunks), -1)
            next_ids[~is_last] = [entry_ids[key] for key in next_keys]
            counts.append(emitted)
            successors.append(next_ids)
            chunks, states = np.array(new_keys, np.int64).reshape(-1, 2).T
        return np.concatenate(counts), np.concatenate(successors)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from ``states`` and return exit states and token counts."""
        states, emitted = states.copy(), np.zeros(len(states), np.int64)
        for step in range((ends - starts).max()):
            active = np.flatnonzero(starts + step < ends)
            keys = states[active] << 8 | data[starts[active] + step]
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            transitions = self._transitions(unique_keys)[inverse]
            states[active] = self._targets[transitions]
            emitted[active] += self._emitted[transitions]
        return states, emitted

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Return the table indices of ascending ``keys``, compiling any missing transitions."""
        indices = np.searchsorted(self._keys, keys)
        missing = self._keys[indices] != keys
        if missing.any():
            compiled = [
                self._compile(*divmod(key, 256)) for key in keys[missing].tolist()
            ]
            targets, emitted = zip(*compiled)
            self._keys = np.insert(self._keys, indices[missing], keys[missing])
            self._targets = np.insert(self._targets, indices[missing], targets)
            self._emitted = np.insert(self._emitted, indices[missing], emitted)
        return indices + np.cumsum(missing) - missing

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        pending = self._pending[state] + bytes([byte])
        emitted = 0
        while token_length := self._settled_length(pending):
            pending = pending[token_length:]
            emitted = emitted + 1
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
            self._final_counts.append(len(self._lengths(pending)))
        return self._states[pending], emitted

    def _settled_length(self, pending: bytes) -> int:
        """Return the length of the first token if no further input can change it, otherwise 0.

        For any continuation, a token boundary falls either at the end of ``pending`` or where its
        suffix is a prefix of a longer token. The bytes before that boundary tokenize exactly as
        they would on their own.
        """
        if pending in self._unfinished:
            return 0
        first_length = self._lengths(pending)[0]
        for boundary in range(1, len(pending)):
            if boundary != first_length and pending[boundary:] in self._unfinished:
                if (
                    boundary < first_length
                    or self._lengths(pending[:boundary])[0] != first_length
                ):
                    return 0
        return first_length

    def _lengths(self, data: bytes) -> bytes:
        """Apply the BPE merges to a short byte string and return the resulting token lengths."""
        if data not in self._token_lengths:
            tokens = [data[i : i + 1] for i in range(len(data))]
            while ranks := [
                self._ranks.get(pair, math.inf) for pair in pairwise(tokens)
            ]:
                if (min_rank := min(ranks)) == math.inf:
                    break
                i = ranks.index(min_rank)
                tokens[i] += tokens.pop(i + 1)
            self._token_lengths[data] = bytes(map(len, tokens))
        return self._token_lengths[data]
