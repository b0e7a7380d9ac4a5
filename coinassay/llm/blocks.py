"""Vectorised text processing within a task. Memory use scales with the block size or the longest single text."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Sized so that a block and its intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 2**18
BLOCK_ROWS = 4096

WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """A numeric array with variable-length rows: row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values``, which must align with ``self.values``, per row. Empty rows yield 0."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in range(len(self)):
            ordered[row].sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            ordered.values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array. Spark has no unsigned types, so those are reinterpreted as signed."""
        signed = self.values.view(self.values.dtype.str.replace("u", "i"))
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), signed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in order, in blocks bounded by byte size and row count. Nulls become empty strings."""
    for block in iter_batch_slices(
        np.maximum(byte_lengths(texts), BLOCK_BYTES // BLOCK_ROWS), BLOCK_BYTES
    ):
        yield texts[block].cast(pa.string()).fill_null("")


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and idle ones would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to blocks of the ``text`` column as an Arrow UDF. It must return one result per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(block) for block in iter_text_blocks(texts)])
        release_unused_memory()
        return results

    return arrow_udf(process_batch, return_type)(make_valid_utf8("text"))


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text in a block."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return RaggedArray(
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pad_texts(texts: pa.Array, padding: str = " ") -> pa.Array:
    """Pad both ends of each text so that its first and last words are delimited like the others."""
    return pc.binary_join_element_wise("", texts, "", padding)


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> RaggedArray:
    """Hash each ASCII-lowercased word in a block to 64 bits. ``separators`` must be ASCII and include newline."""
    encoded = encode_utf8(pad_texts(pc.ascii_lower(texts), "\n"))
    data = encoded.values.tobytes() + b"\n" * 8
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # Read each word in 8-byte chunks. Its hash is the sum of the chunk hashes, each salted with its position.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_ends = np.cumsum(chunk_counts)
    word_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    byte_offsets = (starts - 8 * (chunk_ends - chunk_counts))[
        word_indices
    ] + 8 * np.arange(len(word_indices))
    remaining = (ends[word_indices] - byte_offsets).view(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[byte_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    prefix_sums = np.cumsum(mix64(chunks + remaining * GOLDEN_GAMMA))[chunk_ends - 1]
    return RaggedArray(
        np.diff(prefix_sums, prepend=np.uint64(0)),
        np.searchsorted(starts, encoded.offsets),
    )


def hash_words_batched(texts: pa.Array, separators: bytes = WHITESPACE) -> RaggedArray:
    """Apply ``hash_words`` block by block, for inputs larger than a single block."""
    block_hashes = [hash_words(block, separators) for block in iter_text_blocks(texts)]
    values, sizes = zip(*[(hashes.values, hashes.sizes) for hashes in block_hashes])
    return RaggedArray.of_sizes(np.concatenate(values), np.concatenate(sizes))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words. A shorter, non-empty row yields a single shingle."""
    sizes = words.sizes
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset - width]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return RaggedArray.of_sizes(mix64(hashes[concat_ranges(starts, counts)]), counts)
