"""Vectorized text processing within a task, using flat NumPy arrays of bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
BATCH_BYTES = 8 << 20

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    Each task buffers several copies of a batch off-heap. The limit never truncates texts or changes results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(BATCH_BYTES))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
    size_of: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of values at a time to bound memory usage."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_shared_allocator(
            func(chunk)
            for batch in batches
            for chunk in slices(batch, slice_size, size_of)
        )

    run.__name__ = getattr(func, "__name__", "run")
    return F.arrow_udf(run, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory when each task ends."""
    return df.mapInArrow(lambda batches: _with_shared_allocator(func(batches)), schema)


def _with_shared_allocator(results: Iterator) -> Iterator:
    """Yield a task's results with Arrow using the same allocator as NumPy, then release unused memory to the OS.

    Python workers are reused across tasks, and two separate allocators would each retain their peak memory.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from results
    finally:
        pa.set_memory_pool(original_pool)
        system_pool.release_unused()


def slices(
    values: pa.Array,
    slice_size: int = SLICE_BYTES,
    size_of: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Iterator[pa.Array]:
    """Yield consecutive slices that exceed ``slice_size`` by at most their last value. Values are never split."""
    sizes = size_of(values).fill_null(0).to_numpy() + 1
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // slice_size)
    ):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the index of each flattened element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return each flattened element's position within its parent list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def chunk_texts(texts: pa.Array, chunk_size: int) -> tuple[pa.Array, np.ndarray]:
    """Split each text at whitespace into evenly sized chunks of up to roughly ``chunk_size`` bytes.

    Returns the chunks and the index of each text's first chunk.
    """
    data, offsets = to_bytes(texts)
    chunk_counts = np.diff(offsets) // chunk_size + 1
    text_idx = parent_indices(chunk_counts)
    chunk_idx = local_indices(chunk_counts)
    ideal_starts = (
        offsets[text_idx]
        + chunk_idx * np.diff(offsets)[text_idx] // chunk_counts[text_idx]
    )
    spaces = np.flatnonzero(np.append(data <= ord(" "), True))
    starts = np.where(
        chunk_idx == 0,
        ideal_starts,
        np.minimum(spaces[spaces.searchsorted(ideal_starts)], offsets[text_idx + 1]),
    )
    return (
        make_binary_array(data, np.append(starts, len(data))).cast(pa.large_string()),
        lengths_to_offsets(chunk_counts)[:-1],
    )


# Lookup tables of the byte values that count as word characters, one per tokenization mode.
NOT_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
ALPHANUMERIC = np.array(
    [value > 127 or bytes([value]).isalnum() for value in range(256)]
)


class Words(NamedTuple):
    """A batch of texts split into words, with ASCII letters lowercased.

    Word ``w`` is ``data[bounds[w]:bounds[w + 1]]``, and text ``t`` spans the word indices
    ``[firsts[t], firsts[t + 1])``.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray) -> Words:
        data, offsets = to_bytes(texts)
        in_word = word_bytes.take(data)
        prev_in_word = np.append(False, in_word)
        prev_in_word[offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        bounds = np.flatnonzero(np.append(is_word_start[in_word], True))
        return cls(
            _ASCII_LOWER.take(data[in_word]),
            bounds,
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
        )

    def running_hash(self) -> np.ndarray:
        """Return prefix sums where ``sums[end] - sums[start]`` hashes the word or word prefix at ``start``."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(
            splitmix64(local_indices(np.diff(self.bounds)) << 8 | self.data),
            out=sums[1:],
        )
        return sums
