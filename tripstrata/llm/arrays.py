"""Ragged numpy arrays of text bytes and 64-bit word and n-gram hashes.

Texts are concatenated into one flat array, where text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array with one contiguous segment of ``values`` per text."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and segment sizes."""
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    def sizes(self) -> np.ndarray:
        """Return the length of each segment."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the segment index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def runs(self) -> list[np.ndarray]:
        """Return a view of each segment."""
        bounds = self.offsets.tolist()
        return [
            self.values[start:end]
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]

    def as_lists(self) -> pa.Array:
        """Convert the segments to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each segment."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def to_ragged_bytes(column: pa.Array) -> Ragged:
    """Convert a string or binary column to a ragged byte array. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def word_hashes(texts: Ragged, is_word_byte: np.ndarray) -> Ragged:
    """Hash each word, defined as a maximal run of bytes flagged in the ``is_word_byte`` lookup table."""
    starts, ends = find_true_runs(is_word_byte.take(texts.values), texts.offsets)
    padded = np.concatenate((texts.values, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(len(texts.values), "<u8", padded, strides=1)

    # Read each word in 8-byte blocks and hash each block together with the remaining word length.
    block_counts = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).astype(np.uint64)
    blocks = uint64_windows[block_starts] << (8 * (8 - np.minimum(remaining_bytes, 8)))
    prefix_sums = np.cumsum(mix64(blocks + remaining_bytes * GOLDEN_GAMMA))[
        np.cumsum(block_counts) - 1
    ]
    return Ragged(
        np.diff(prefix_sums, prepend=np.uint64(0)),
        np.searchsorted(starts, texts.offsets),
    )


def ngram_hashes(words: Ragged, length: int, keep_short: bool = False) -> Ragged:
    """Hash each n-gram of ``length`` words. With ``keep_short``, a shorter non-empty text yields one n-gram."""
    word_counts = words.sizes()
    ngram_counts = np.maximum(
        word_counts - length + 1, np.minimum(word_counts, int(keep_short))
    )
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    text_ends = np.repeat(words.offsets[1:], ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        indices = starts + offset
        hashes = hashes * GOLDEN_GAMMA + words.values.take(indices, mode="clip") * (
            indices < text_ends
        )
    return Ragged.of_sizes(mix64(hashes), ngram_counts)
