"""Shingle sets, b-bit MinHash signatures (Li and König, 2010) and signature index keys."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from sparkmart.llm.arrays import (
    NOT_SPACE,
    Words,
    distinct,
    lengths_to_offsets,
    local_indices,
    splitmix64,
    slices,
    to_bytes,
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace and A-Z is lower-cased. A text with fewer than ``width`` words yields
    a single shingle of all its words, and a text with no words yields an empty set.
    """
    shingle_sets = []
    for batch in slices(texts):
        words = Words.of(batch, NOT_SPACE)
        word_hashes = splitmix64(np.diff(words.running_hash()[words.bounds]))
        n_words = np.diff(words.firsts)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        starts = np.repeat(words.firsts[:-1], n_shingles) + local_indices(n_shingles)
        text_lengths = np.repeat(n_words, n_shingles)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            shingles = splitmix64(
                shingles
                + word_hashes.take(starts + offset, mode="clip")
                * (offset < text_lengths)
            )
        shingle_sets += map(
            distinct, np.split(shingles, lengths_to_offsets(n_shingles)[1:-1])
        )
    return shingle_sets


@dataclass(frozen=True)
class SignatureScheme:
    """Builds and indexes signatures of ``chunks * chunk_size`` symbols, each ``bits`` bits of one MinHash value.

    By the pigeonhole principle, two signatures that differ in at most ``max_distance`` symbols have a
    chunk with at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet, "Fast Search in Hamming
    Space with Multi-Index Hashing", 2012). Each combination of mismatch positions in a chunk produces one
    key, hashed from the remaining symbols, so such signatures always share a key.

    The defaults allow a Hamming distance of 47 over 120 symbols. The false negative rate is 1 in 5,000 at
    Jaccard similarity 0.75, and below 1 in a million at 0.8.
    """

    chunks: int = 24
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.chunks > 0
            and 0 <= self.chunk_errors < self.chunk_size
            and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "a scheme needs chunks with more symbols than errors, and symbols of 1 to 16 bits"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def _symbol_type(self) -> type:
        return np.uint8 if self.bits <= 8 else np.uint16

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.empty((self.length, len(starts)), np.uint32)
        for row, multiplier in zip(
            min_hashes, self._random(self.length).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(values * multiplier, starts, out=row)
        signatures = np.zeros((len(shingle_sets), self.length), self._symbol_type)
        signatures[sizes > 0] = splitmix64(min_hashes.T) >> (64 - self.bits)
        return signatures

    def unpack(self, serialized: pa.Array) -> np.ndarray:
        """Deserialize a binary column into a matrix with one signature per row."""
        return to_bytes(serialized)[0].view(self._symbol_type).reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys per signature, one for each chunk and combination of mismatch positions."""
        key_positions = np.array(
            list(
                combinations(
                    range(self.chunk_size), self.chunk_size - self.chunk_errors
                )
            )
        )
        chunks = signatures.reshape(-1, self.chunks, self.chunk_size)
        keys = self._random(self.chunks * len(key_positions)).reshape(self.chunks, -1)
        for positions in key_positions.T:
            keys = splitmix64(keys + chunks[:, :, positions])
        return keys.reshape(len(signatures), -1).astype(np.int64)

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures has a Hamming distance of at most ``max_distance``."""
        return (left != right).sum(axis=1, dtype=np.int32) <= self.max_distance

    def _random(self, count: int) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed])) + np.arange(count, dtype=np.uint64)
        )
