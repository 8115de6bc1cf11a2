"""Content-defined grouping of a text's sliding windows, so that identical windows always share a group.

A window is any `length` consecutive symbols. Its anchor (minimizer) is its n-gram with the lowest hash (Schleimer et
al., SIGMOD 2003). Adjacent windows usually share an anchor, and together they cover one short segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from bursar.llm.batches import find_run_boundaries

# Small enough for a batch's hashes to fit in the CPU cache.
_WINDOWS_PER_BATCH = 15_000
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([value])) for value in range(256)], np.uint64
)


@dataclass(frozen=True)
class Windows:
    """Sliding windows over symbols of `unit` bytes each. All lengths and offsets are measured in symbols."""

    length: int
    unit: int = 1

    @property
    def gram(self) -> int:
        """The anchor length: a power of two, long enough to be rare and short enough to produce long segments."""
        return 1 << max(self.length // 3, 1).bit_length() - 1

    @property
    def places(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.length - self.gram + 1

    def cut(self, text: bytes, start: int, end: int) -> bytes:
        return text[start * self.unit : end * self.unit]

    def segments(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return one `(group, start, size, anchor)` row per segment, in text order, and the row count of each text.

        The anchor is an offset from the segment's start. Texts are concatenated for hashing, then windows that cross
        a text boundary are dropped, so a text's segments do not depend on the adjacent texts.
        """
        bounds = np.cumsum([0, *map(len, texts)]) // self.unit
        groups, starts, anchors = self._runs(b"".join(texts))
        text_indices = np.searchsorted(bounds, anchors, "right") - 1
        ends = np.minimum(
            np.append(starts + self.length - 1, bounds[-1])[1:],
            bounds[text_indices + 1],
        )
        starts = np.maximum(starts, bounds[text_indices])
        rows = np.column_stack(
            [groups, starts - bounds[text_indices], ends - starts, anchors - starts]
        )
        has_window = ends - starts >= self.length
        return rows[has_window], np.bincount(
            text_indices[has_window], minlength=len(texts)
        )

    def subdivide(
        self, segment: bytes, anchor: int, width: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Split a segment into subsegments of at most `width` windows, in the same row format as `segments`.

        Windows whose anchors fall in the same band of `width` offsets share a substring only `width - 1` symbols
        shorter than a window. That substring is the subgroup key. At a width of 1 it is the window itself.
        """
        min_offset = anchor - (len(segment) // self.unit - self.length)
        for low in range(min_offset - min_offset % width, anchor + 1, width):
            high = min(low + width, self.places) - 1
            first = anchor - min(high, anchor)
            last = anchor - max(low, min_offset)
            substring = self.cut(segment, anchor - low, anchor - high + self.length)
            yield xxhash.xxh3_64_intdigest(
                substring, low
            ) >> 1, first, last - first + self.length, anchor - first

    def _runs(self, text: bytes) -> np.ndarray:
        """Return the group hash, start position and anchor position of each run of windows that share an anchor."""
        symbols = np.frombuffer(text, np.uint8).reshape(-1, self.unit)
        batch_runs = [np.empty((3, 0), np.int64)]
        for base in range(0, len(symbols) - self.length + 1, _WINDOWS_PER_BATCH):
            hashes = self._gram_hashes(
                symbols[base : base + _WINDOWS_PER_BATCH + self.length - 1]
            )
            anchors = self._lowest(hashes)
            starts = find_run_boundaries(anchors)[:-1]
            batch_runs.append(
                [
                    hashes[anchors[starts]].view(np.int64),
                    base + starts,
                    base + anchors[starts],
                ]
            )
        runs = np.hstack(batch_runs)
        return runs[:, np.diff(runs[2], prepend=-1) != 0]

    def _gram_hashes(self, symbols: np.ndarray) -> np.ndarray:
        hashes = _BYTE_HASHES.take(symbols[:, 0])
        for byte_column in symbols.T[1:]:
            hashes = hashes * (_BYTE_HASHES[-1] | np.uint64(1)) + _BYTE_HASHES.take(
                byte_column
            )
        for step in range(self.gram.bit_length() - 1):
            half = 1 << step
            hashes = (
                hashes[:-half] * (_BYTE_HASHES[step] | np.uint64(1)) + hashes[half:]
            )
        return hashes

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of the minimum hash in each window, choosing the leftmost on ties."""
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, self.places - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & _POSITION_MASK).view(np.int64)
