"""Vectorized byte-pair encoding (BPE): apply merges in rank order to all distinct words of a corpus."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkmart.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    local_indices,
    run_offsets,
)

_NONE = -1
_INDEX_BATCH_SIZE = 1 << 17


class Vocabulary(NamedTuple):
    """Maps byte strings to ranks, which are also token ids. Adjacent tokens merge if their concatenation has a rank.

    ``pairs`` holds the mergeable pairs, packed as ``left << 32 | right`` in ascending order, and ``merged`` holds
    the resulting token ids. ``out_of_order`` flags tokens that can merge into a token of lower rank.
    """

    ranks: dict[bytes, int]
    pairs: np.ndarray
    merged: np.ndarray
    out_of_order: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        # The first entry is a sentinel for pairs that do not merge.
        left, right, merged = np.array([(_NONE, _NONE, _NONE), *sorted(merge_rules)]).T
        out_of_order = np.zeros(max(ranks.values()) + 1, bool)
        out_of_order[np.concatenate([left[left > merged], right[right > merged]])] = (
            True
        )
        return cls(
            dict(ranks), left << 32 | right, merged.astype(np.int32), out_of_order
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair does not merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return self.merged[indices * (self.pairs.take(indices, mode="clip") == pairs)]


class EncodedWords(NamedTuple):
    """A dictionary-encoded word sequence: ``numbers`` indexes into the ``distinct`` words and their ``tokens``."""

    numbers: np.ndarray
    distinct: pa.Array
    tokens: pa.ListArray

    @classmethod
    def of(
        cls, word_chunks: Sequence[pa.Array], vocabulary: Vocabulary
    ) -> EncodedWords:
        encoded = pa.chunked_array(word_chunks).dictionary_encode()
        words = (
            encoded.combine_chunks()
            if len(encoded)
            else word_chunks[0].dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        return cls(
            words.indices.to_numpy(),
            words.dictionary,
            replay_merges(distinct_words, vocabulary),
        )

    def tokens_before(self, positions: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(
            self.tokens.value_lengths().to_numpy().take(self.numbers)
        )[positions]

    def chars_before(self, positions: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(
            pc.utf8_length(self.distinct.cast(pa.string()))
            .to_numpy()
            .take(self.numbers)
        )[positions]


def replay_merges(words: Sequence[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Tokenize each word by repeatedly merging its lowest-rank pair, leftmost first.

    A word that is already in the vocabulary becomes a single token. Words are stored contiguously as linked
    lists of tokens, and an inverted index holds the positions of every mergeable pair. Merges are popped from
    the index in rank order. Each is applied at all its positions at once, and only the adjacent pairs are
    looked up again.
    """
    linked_list = _TokenLinkedList(words, vocabulary)
    index = _PairIndex()
    for start in range(0, len(linked_list.tokens), _INDEX_BATCH_SIZE):
        positions = start + np.flatnonzero(
            linked_list.tokens[start : start + _INDEX_BATCH_SIZE] != _NONE
        )
        index.add(linked_list.relabel(positions), positions)
    while index.queue:
        rank, positions = index.pop()
        positions = positions[linked_list.pending[positions] == rank]
        if vocabulary.out_of_order[rank] and linked_list.would_be_overtaken(
            positions, rank
        ):
            leftmost = run_offsets(linked_list.bounds.searchsorted(positions, "right"))[
                :-1
            ]
            deferred = np.delete(positions, leftmost)
            positions = positions[leftmost]
            index.add(linked_list.pending[deferred], deferred)
        if len(positions):
            affected = linked_list.merge_at(positions, rank)
            index.add(linked_list.relabel(affected), affected)
    token_positions = np.flatnonzero(linked_list.tokens != _NONE)
    return make_list_array(
        token_positions.searchsorted(linked_list.bounds),
        linked_list.tokens[token_positions],
    )


class _TokenLinkedList:
    """A doubly linked list of tokens, with a sentinel after each word.

    ``pending`` holds the rank of the merge between each token and its successor, or -1 if there is none.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary) -> None:
        word_ranks = np.array(
            [vocabulary.ranks.get(word, _NONE) for word in words], np.int32
        )
        words = [
            word if rank == _NONE else word[:1]
            for word, rank in zip(words, word_ranks.tolist())
        ]
        byte_tokens = np.array(
            [vocabulary.ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.vocabulary = vocabulary
        self.bounds = lengths_to_offsets([len(word) + 1 for word in words])
        self.tokens = byte_tokens[np.frombuffer(b" ".join([*words, b""]), np.uint8)]
        self.tokens[self.bounds[:-1][word_ranks != _NONE]] = word_ranks[
            word_ranks != _NONE
        ]
        self.tokens[self.bounds[1:] - 1] = _NONE
        self.before = np.arange(-1, len(self.tokens) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.pending = np.full(len(self.tokens), _NONE, np.int32)

    def relabel(self, positions: np.ndarray) -> np.ndarray:
        self.pending[positions] = ranks = self.vocabulary.merge(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        return ranks

    def would_be_overtaken(self, positions: np.ndarray, rank: int) -> bool:
        """Return whether a merge could create a lower-rank pair that takes priority over the word's next merge."""
        merged = np.full(len(positions), rank)
        left = np.concatenate([self.tokens[self.before[positions]], merged, [rank]])
        right = np.concatenate(
            [merged, self.tokens[self.after[self.after[positions]]], [rank]]
        )
        ranks = self.vocabulary.merge(left, right)
        return bool(((ranks != _NONE) & (ranks < rank)).any())

    def merge_at(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Merge at ascending ``positions``, skipping every other overlapping pair. Return the new pairs' positions."""
        if (overlaps := self.after[positions[:-1]] == positions[1:]).any():
            positions = positions[
                local_indices(np.diff(run_offsets(lengths_to_offsets(~overlaps)))) % 2
                == 0
            ]
        removed = self.after[positions]
        self.tokens[removed] = self.pending[removed] = _NONE
        self.tokens[positions] = rank
        self.after[positions] = self.after[removed]
        self.before[self.after[positions]] = positions
        previous = self.before[positions]
        return np.concatenate(
            [
                positions,
                previous[
                    (self.tokens[previous] != _NONE) & (self.pending[previous] != rank)
                ],
            ]
        )


class _PairIndex:
    """An inverted index from merge rank to int32 pair positions. Callers must filter out stale entries."""

    def __init__(self) -> None:
        self.queue: list[int] = []
        self._postings: dict[int, bytearray] = defaultdict(bytearray)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = memoryview(entries.astype(np.int32))
        bounds = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._postings:
                heapq.heappush(self.queue, rank)
            self._postings[rank] += positions[start:end]

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.queue)
        return rank, np.sort(np.frombuffer(self._postings.pop(rank), np.int32))
