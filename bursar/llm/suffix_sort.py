"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, Software: Practice and Experience 2007)."""

from __future__ import annotations

import numpy as np

from bursar.llm.batches import find_run_boundaries

# A 64-bit sort key packs seven bytes plus a count of how many of them fall within the text.
GRAM_BYTES = 7
_NUM_PASSES = 16


def suffix_array(text: bytes, depth: int, symbol_bytes: int = 1) -> np.ndarray:
    """Return the start positions of all suffixes of `text`, sorted by at least their first `depth` symbols.

    Each symbol is `symbol_bytes` wide. Suffixes are first bucketed by their leading q-gram, and each position points
    to its bucket. Each bucket is then refined iteratively by sorting on the pointers at later offsets. Pointers are
    updated in place and buckets are completed in passes, so later passes reuse the order established by earlier ones.
    """
    num_symbols = len(text) // symbol_bytes
    gram_size = GRAM_BYTES // symbol_bytes
    grams = (
        np.ndarray(num_symbols, ">u8", text + bytes(8), strides=symbol_bytes).astype(
            np.uint64
        )
        >> (64 - 8 * gram_size * symbol_bytes)
        << 8
    )
    grams |= np.minimum(np.arange(num_symbols, 0, -1), gram_size).astype(np.uint64)
    order = np.arange(num_symbols)
    pointers = np.zeros(num_symbols + 1, np.int64)
    tied_ranks = _split_buckets(order, pointers, np.arange(num_symbols), grams)
    pass_starts = np.searchsorted(
        pointers[order[tied_ranks]],
        np.arange(1, _NUM_PASSES) * num_symbols // _NUM_PASSES,
    )
    for ranks in np.split(tied_ranks, pass_starts):
        _refine_buckets(order, pointers, ranks, depth, gram_size)
    return order


def _refine_buckets(
    order: np.ndarray,
    pointers: np.ndarray,
    ranks: np.ndarray,
    depth: int,
    gram_size: int,
) -> None:
    """Repeatedly split the whole buckets at `ranks` until each is a singleton or shares a `depth`-symbol prefix."""
    pointer_bits = len(pointers).bit_length()
    offset = gram_size
    while len(ranks) and offset < depth:
        suffixes = order[ranks]
        keys = pointers[suffixes]
        # Pack several pointers into one sort key. Offsets past the text are clipped to the last pointer, which is 0.
        for _ in range(63 // pointer_bits - 1):
            keys = keys << pointer_bits | pointers.take(suffixes + offset, mode="clip")
            offset += gram_size
        ranks = _split_buckets(order, pointers, ranks, keys)


def _split_buckets(
    order: np.ndarray, pointers: np.ndarray, ranks: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at `ranks` by `keys`, point each to the end of its new bucket, and return the tied ranks."""
    key_order = np.argsort(keys)
    order[ranks] = suffixes = order[ranks[key_order]]
    boundaries = find_run_boundaries(keys[key_order])
    bucket_sizes = np.diff(boundaries)
    pointers[suffixes] = np.repeat(ranks[boundaries[1:] - 1] + 1, bucket_sizes)
    return ranks[np.repeat(bucket_sizes > 1, bucket_sizes)]
