"""Bit-sliced Bloom filter signatures for a collection of documents (Goodwin et al., SIGIR 2017).

Documents are grouped into stripes of 64. A slice is one machine word holding the same bit of each signature in a
stripe, so ANDing a few slices identifies the documents that may contain a key. Each stripe's slice count is sized
for its document with the most keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

STRIPE_WIDTH = 64
# These give a false positive rate of about 1 in 700.
_BITS_PER_KEY, _PROBES = 16, 5
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_WORD_DTYPE = np.dtype("<u8")


class Signatures(NamedTuple):
    """The concatenated `slices` of all stripes, with each stripe's slice count in `heights`."""

    slices: np.ndarray
    heights: np.ndarray

    @classmethod
    def build(
        cls, doc_indices: np.ndarray, keys: np.ndarray, num_docs: int
    ) -> Signatures:
        """Insert each 64-bit hash in `keys` into its document's signature. Documents should be ordered by size."""
        key_counts = np.bincount(
            doc_indices, minlength=-(-num_docs // STRIPE_WIDTH) * STRIPE_WIDTH
        )
        heights = _BITS_PER_KEY * np.maximum(
            key_counts.reshape(-1, STRIPE_WIDTH).max(axis=1), 1
        )
        stripes, lanes = np.divmod(doc_indices, STRIPE_WIDTH)
        bits = np.zeros(heights.sum() * STRIPE_WIDTH, bool)
        bit_offsets = _stripe_offsets(heights)[stripes] * STRIPE_WIDTH + lanes
        for rows in _iter_probes(keys, heights[stripes]):
            bits[bit_offsets + rows * STRIPE_WIDTH] = True
        return cls(np.packbits(bits, bitorder="little").view(_WORD_DTYPE), heights)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a 0/1 mask of candidate documents per key, padded to whole stripes, with no false negatives."""
        offsets = _stripe_offsets(self.heights)
        matches = np.bitwise_and.reduce(
            [
                self.slices[offsets + rows]
                for rows in _iter_probes(keys[..., None], self.heights)
            ]
        )
        return np.unpackbits(
            matches.astype(_WORD_DTYPE, copy=False).view(np.uint8),
            axis=-1,
            bitorder="little",
        )


def _stripe_offsets(heights: np.ndarray) -> np.ndarray:
    return np.cumsum(heights) - heights


def _iter_probes(keys: np.ndarray, heights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each key's slice index per probe. Probes rehash because double hashing repeats indices in small stripes."""
    for _ in range(_PROBES):
        keys = (keys ^ (keys >> 29)) * _HASH_MULTIPLIER
        yield ((keys >> 32).astype(np.int64) * heights) >> 32
