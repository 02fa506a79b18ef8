"""Shard layouts that map 64-bit hashes to numbers: exact sorted arrays or a Bloom filter."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from chalkline.llm.arrays import GOLDEN_GAMMA, mix64


class ShardLayout(Protocol):
    """Storage format for a single hash table shard.

    Keys are truncated to `key_type` when sent to their shard, and lookups return `value_type`.
    """

    key_type: np.typing.DTypeLike
    value_type: np.typing.DTypeLike

    def pack(self, keys: np.ndarray, values: np.ndarray) -> bytes:
        """Serialize the key-value pairs. Keys must be distinct and sorted in ascending order."""

    def probe(self, packed: bytes, keys: np.ndarray) -> np.ndarray:
        """Return the stored value for each key, or 0 if the key is missing."""


class SortedArrays:
    """Parallel arrays of sorted keys and exact values, queried by binary search."""

    key_type = np.uint64
    value_type = np.float64
    bytes_per_key = 16

    def pack(self, keys: np.ndarray, values: np.ndarray) -> bytes:
        """Serialize all keys followed by all values."""
        return keys.tobytes() + values.astype(np.float64).tobytes()

    def probe(self, packed: bytes, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        stored_keys, values = np.frombuffer(packed, np.uint64).reshape(2, -1)
        indices = np.searchsorted(stored_keys, keys).clip(max=len(stored_keys) - 1)
        return np.where(
            stored_keys[indices] == keys, values.view(np.float64)[indices], 0.0
        )


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter of quantised counts (Talbot and Osborne, 2007).

    Level `q` starts at count `min_count * base ** (q - 1)` and is stored as the events (key, 1)
    to (key, q). A lookup tests the events in order until one is missing, so a level may be
    overestimated but never underestimated. All bits of an event are in the same 64-bit word, so
    each test is a single memory access.

    Only the low 32 bits of a key are used, since the high 32 bits select the shard. With a million
    keys this adds one false positive in 4,000, well below the filter's own false positive rate.
    """

    bits_per_event: int = 12
    bits_set: int = 5
    base: float = 2.0
    min_count: int = 1

    key_type = np.uint32

    @property
    def value_type(self) -> np.dtype:
        """The smallest integer dtype that can represent every level."""
        return np.min_scalar_type(len(self._lowest_counts()))

    def level(self, counts: np.ndarray) -> np.ndarray:
        """Quantise each count to a level. Counts below `min_count` map to 0."""
        return np.searchsorted(self._lowest_counts(), counts, side="right")

    def typical_count(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        bounds = self._lowest_counts()
        midpoints = np.concatenate(
            [[0], np.maximum(bounds[:-1], (bounds[:-1] + bounds[1:] - 1) / 2)]
        )
        return midpoints.take(levels.astype(np.int64), mode="clip")

    def pack(self, keys: np.ndarray, values: np.ndarray) -> bytes:
        """Build a filter sized for these counts, keeping the error rate constant at any scale."""
        keys = keys.astype(self.key_type)
        levels = self.level(values)
        words = np.zeros(int(levels.sum()) * self.bits_per_event // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            reaches_level = levels >= level
            keys = mix64(keys[reaches_level] + GOLDEN_GAMMA)
            levels = levels[reaches_level]
            np.bitwise_or.at(words, *self._cells(keys, len(words)))
        return words.tobytes()

    def probe(self, packed: bytes, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level for each key."""
        keys = keys.astype(self.key_type)
        words = np.frombuffer(packed, np.uint64)
        levels = np.zeros(len(keys), self.value_type)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self._lowest_counts()) + 1):
            keys = mix64(keys + GOLDEN_GAMMA)
            word_indices, masks = self._cells(keys, len(words))
            hits = np.flatnonzero(words[word_indices] & masks == masks)
            if not len(hits):
                break
            keys = keys[hits]
            active_indices = active_indices[hits]
            levels[active_indices] = level
        return levels

    def _lowest_counts(self) -> np.ndarray:
        return np.ceil(self.min_count * self.base ** np.arange(63 / np.log2(self.base)))

    def _cells(
        self, event_hashes: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Derive a word index from each hash's high 32 bits and a bitmask from its low 32 bits."""
        masks = np.zeros(len(event_hashes), np.uint64)
        for shift in range(0, 6 * self.bits_set, 6):
            masks |= np.uint64(1) << ((event_hashes >> shift) & 63)
        return (((event_hashes >> 32) * n_words) >> 32).view(np.int64), masks
