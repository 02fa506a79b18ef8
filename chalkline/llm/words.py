"""Vectorized word splitting and hashing for blocks of texts, with no per-word Python objects."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from chalkline.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    offsets_to_row_indices,
)

_MAX_VECTORIZED_HASH_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (U+0009 to U+000D and U+0020)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    return is_letter | ((data >= ord("0")) & (data <= ord("9"))) | (data >= 0x80)


def is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are neither whitespace nor alphanumeric."""
    return is_not_blank(data) & ~is_alphanumeric(data)


class Words:
    """The words in a block of non-null texts, defined as runs of bytes matching `is_word_byte`.

    Words are indexed across the whole block. `starts` and `ends` are their byte offsets in `data`,
    and `rows` maps each word to its text. Text `i` contains the words from `bounds[i]` (inclusive)
    to `bounds[i + 1]` (exclusive).
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_blank,
    ):
        self.data, self.text_bounds = get_bytes_and_offsets(texts)
        word_mask = is_word_byte(self.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.rows = offsets_to_row_indices(self.bounds)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.starts)) - self.bounds[self.rows]

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of words that start a full window of `width` words within their text."""
        return np.arange(width, len(self.starts) + width) <= self.bounds[1:][self.rows]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        lengths = (self.ends - self.starts).clip(0, prefix_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        first_chunk = (
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunk + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            bytes_left = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[bytes_left > 8]
        for i in pending:
            start = self.starts[i]
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[start : start + lengths[i]])
        return hashes
