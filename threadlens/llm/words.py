"""Split a batch of texts into words and compute their 64-bit hashes as NumPy arrays.

Words are delimited by ASCII whitespace: the space and the bytes from tab to carriage return.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Longer words are rare and are hashed one by one.
_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    keys = keys ^ (keys >> 30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Words:
    """The words of a text batch, indexed in order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_word_byte = (byte_values != 32) & (byte_values - np.uint8(9) > 4)
        self.edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = self.edges[0::2].copy()
        self.lengths = self.edges[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return slice_bytes(self.data, np.append(self.edges, len(self.data))).take(
            2 * indices
        )

    def keys(
        self, indices: np.ndarray | slice = slice(None), prefix_len: int | None = None
    ) -> np.ndarray:
        """Return the hash of each selected word, or of its first ``prefix_len`` bytes."""
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        lengths = lengths if prefix_len is None else np.minimum(lengths, prefix_len)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk + lengths.astype(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index, start, length in zip(pending, starts[pending], lengths[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``width``-word n-gram within each text.

        With ``keep_short``, a text with at least one but fewer than ``width`` words is one n-gram.
        """
        word_hashes = np.concatenate([self.keys(), np.zeros(width, np.uint64)])
        rolling_hashes = np.zeros(len(self), np.uint64)
        short_texts = np.flatnonzero(
            (self.counts > 0) & (self.counts < width) & keep_short
        )
        short_hashes = np.zeros(len(short_texts), np.uint64)
        for step in range(width):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += word_hashes[step : step + len(self)]
            is_last_word = self.counts[short_texts] == step + 1
            short_hashes[is_last_word] = rolling_hashes[
                self.bounds[short_texts[is_last_word]]
            ]
        rolling_hashes[self.bounds[short_texts]] = short_hashes
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        ngram_counts[short_texts] = 1
        ngram_starts = concat_ranges(self.bounds[:-1], ngram_counts)
        return ngram_starts, mix64(rolling_hashes[ngram_starts])
