"""One shard of an inverted index, searched with block-max WAND (Ding and Suel, SIGIR 2011).

The classic algorithm advances one cursor at a time, which is too slow in Python. This implementation vectorizes the
same two pruning checks, first on list maxima and then on block maxima, over arrays of queries and documents. A query
that fails the first check skips the shard without computing any per-document upper bounds.

Blocks are variable-sized and their maxima are quantized upward (Mallia et al., SIGIR 2017), so they can be summed as
bytes. Quantization only loosens a bound. Every remaining candidate is scored in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bursar.llm.batches import concat_ranges, rebatch, find_run_boundaries, split_words

SCORE_DECIMALS = 6

# Maxima accumulate over hundreds of query terms, so pruning needs blocks about as long as an average document.
_BLOCK_LENGTH = 1.1
# A posting list is long if it covers 1 in N documents. Long lists get blocks and random access, and can be skipped.
_LONG_LIST_THRESHOLD = 25
# Floor on a shard's document count. Otherwise every term in a shard of a few huge texts would get a long list.
_SMALL_DOC_COUNT = 256
# Memory budget for the documents-by-long-lists table. Lists that do not fit are scanned like short lists.
_MAX_TABLE_BYTES = 32 << 20
# Block maxima are quantized so that a uint8 can sum `_ROWS_PER_BYTE` of them and a uint16 can sum `_MOST_ROWS`.
_QUANTIZATION_LEVELS = 32
_ROWS_PER_BYTE = 0xFF // (_QUANTIZATION_LEVELS - 1)
_MOST_ROWS = 0xFFFF // (_QUANTIZATION_LEVELS - 1)
# Documents this many blocks long match enough terms to accumulate quantization error, so they get a second digit.
_TWO_DIGIT_BLOCKS = 3
_SUBLEVELS = 0x100 // _QUANTIZATION_LEVELS
_PAGE_SIZE = 8
# The maxima of skipped lists may sum to this fraction of the threshold. Results are exact for any value below 1.
_LAGGING_SHARE = 0.05
_SEEDS_PER_HIT = 2
# Above this many pivots per seed, score the best first, since they may raise the threshold for the rest.
_PIVOTS_PER_SEED = 5
_LOOKUP_BATCH_SIZE = 1 << 18
_POSTINGS_BATCH_SIZE = 1 << 16
_QUERY_BATCH_SIZE = 32
_SCORE_SCALE = 10.0**SCORE_DECIMALS
_SCORE_TOLERANCE = 2 / _SCORE_SCALE
_BATCH_BYTES = 4 << 20


class Postings(NamedTuple):
    """Posting lists and document lengths. Each of the sorted `terms` spans `sizes` entries of `docs`/`frequencies`."""

    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if the term is missing."""
        indices = np.searchsorted(self.terms, terms)
        return np.where(
            indices < np.searchsorted(self.terms, terms, "right"), indices, -1
        )


POSTINGS_TYPES = Postings(np.int64, np.int64, np.int32, np.int32, np.int64)


def build_postings(texts: pa.RecordBatch) -> Postings:
    """Build posting lists for a batch of texts, assigning document IDs from 0."""
    terms, docs, frequencies, lengths = [], [], [], []
    for batch in rebatch([texts], _BATCH_BYTES):
        words = split_words(batch["text"])
        pairs, counts = np.unique(
            words.owners() << 32 | words.codes, return_counts=True
        )
        terms.append(words.vocabulary[pairs & 0xFFFFFFFF].view(np.int64))
        docs.append(((pairs >> 32) + sum(map(len, lengths))).astype(np.int32))
        frequencies.append(counts.astype(np.int32))
        lengths.append(words.lengths)
    terms, docs, frequencies, lengths = map(
        np.concatenate, (terms, docs, frequencies, lengths)
    )
    order = np.argsort(terms, kind="stable")
    offsets = find_run_boundaries(terms[order])
    return Postings(
        terms[order[offsets[:-1]]],
        np.diff(offsets),
        docs[order],
        frequencies[order],
        lengths,
    )


class Hits(NamedTuple):
    """Shard-local document IDs and their rounded scores."""

    docs: np.ndarray
    scores: np.ndarray


_NO_HITS = Hits(np.empty(0, np.intp), np.empty(0))
# The page count per list, followed by the document IDs and impacts with one row per page.
_Pages = tuple[np.ndarray, np.ndarray, np.ndarray]


class Shard:
    """Posting lists of per-document BM25 impacts, computed from corpus-wide statistics.

    Short lists are always scanned. They are stored in small pages, so a query can gather them with plain copies.
    Long lists are never scanned: their maxima give an upper bound, and only remaining candidates are looked up. The
    few postings of a long list whose frequency overflows a byte are stored in a separate short list.

    Bounds and short-list impacts are in units of `step`, the quantization step of the block maxima.
    """

    def __init__(
        self,
        postings: Postings,
        weights: np.ndarray,
        mean_length: float,
        k1: float,
        b: float,
    ):
        """Build the shard. `weights` has one entry per term in `postings`; zero-weight terms are excluded."""
        self.width = len(postings.lengths)
        self.bounded = 0
        self.evaluated = 0
        self.damping = np.maximum(
            k1 * (1 - b + b * postings.lengths / mean_length), np.finfo(np.float64).tiny
        )
        self.block_of, self.two_digits = _assign_blocks(
            postings.lengths / (_BLOCK_LENGTH * mean_length)
        )
        self.blocks = int(self.block_of.max()) + 1

        term_bounds = weights * (k1 + 1)
        long_ids = _select_long_lists(postings.sizes * (weights > 0), self.width)
        # Row 0 is empty. The extra last entry is a sentinel for list -1, a term missing from the shard.
        self.long_rows = np.zeros(len(weights) + 1, np.uint16)
        self.long_ceilings = np.append(0, term_bounds[long_ids])
        self.long_rows[long_ids] = np.arange(1, len(long_ids) + 1)
        self.step = (self.long_ceilings.max() or 1) / (
            _QUANTIZATION_LEVELS - 1 - 1 / _SUBLEVELS
        )
        self.long_frequencies = np.zeros((self.width, len(long_ids) + 1), np.uint8)
        self.block_maxima = np.zeros(
            (len(long_ids) + 1, self.blocks + self.two_digits), np.uint8
        )
        self.maxima = np.zeros(len(weights) + 1)
        page_counts, self.docs, self.impacts = map(
            np.concatenate, zip(*self._fill(postings, term_bounds))
        )
        self.pages = np.append(page_counts, 0).astype(np.int32)
        self.first_pages = self.pages.cumsum(dtype=np.int32) - self.pages

        # The first digit is rounded up, and the second stores the rounding error.
        self.block_maxima[:, self.blocks :] = (
            -self.block_maxima[:, : self.two_digits] % _SUBLEVELS
        )
        self.block_maxima[:, : self.blocks] += _SUBLEVELS - 1
        self.block_maxima[:, : self.blocks] //= _SUBLEVELS

    def _fill(self, postings: Postings, term_bounds: np.ndarray) -> Iterator[_Pages]:
        """Populate the lookup tables in batches of lists, yielding the remaining postings as pages."""
        offsets = _prefix_sums(postings.sizes)
        splits = np.unique(
            offsets.searchsorted(
                np.arange(_POSTINGS_BATCH_SIZE, offsets[-2:][0], _POSTINGS_BATCH_SIZE)
            )
        )
        for start, end in pairwise([0, *splits, len(term_bounds)]):
            lists = slice(start, end)
            entries = slice(offsets[start], offsets[end])
            sizes = postings.sizes[lists]
            list_starts = offsets[lists] - offsets[start]
            docs = postings.docs[entries].astype(np.intp)
            frequencies = postings.frequencies[entries]
            impacts = _tf_saturation(frequencies, self.damping.take(docs))
            impacts *= np.repeat(term_bounds[lists] / self.step, sizes)
            self.maxima[lists] = np.maximum.reduceat(impacts, list_starts)

            rows = np.repeat(self.long_rows[lists], sizes)
            in_table = (rows > 0) & (frequencies <= 0xFF)
            (long,), (short,) = (
                in_table.nonzero(),
                (~in_table & (impacts > 0)).nonzero(),
            )
            rows = rows.take(long).astype(np.intp)
            long_docs = docs.take(long)
            self.long_frequencies.ravel()[
                long_docs * len(self.long_ceilings) + rows
            ] = frequencies.take(long)
            cells = rows * self.block_maxima.shape[1] + self.block_of.take(long_docs)
            np.maximum.at(
                self.block_maxima.ravel(),
                cells,
                np.ceil(impacts.take(long) * _SUBLEVELS).astype(np.uint8),
            )
            short_sizes = np.diff(short.searchsorted(list_starts), append=len(short))
            yield self._paged(short_sizes, docs.take(short), impacts.take(short))

    def _paged(
        self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> _Pages:
        pages = (sizes + _PAGE_SIZE - 1) // _PAGE_SIZE
        shape = (pages.sum(), _PAGE_SIZE)
        indices = concat_ranges((pages.cumsum() - pages) * _PAGE_SIZE, sizes)
        # Padding has zero impact. Its document IDs vary to avoid a data dependency between consecutive additions.
        paged_docs = np.full(
            shape, np.arange(_PAGE_SIZE) % self.width, np.min_scalar_type(self.width)
        )
        paged_impacts = np.zeros(shape)
        paged_docs.ravel()[indices], paged_impacts.ravel()[indices] = docs, impacts
        return pages, paged_docs, paged_impacts

    def top(
        self, queries: Iterable[np.ndarray], k: int, thresholds: np.ndarray
    ) -> Iterator[Hits]:
        """Yield the top `k` documents that meet each query's threshold, including ties.

        A query is an array of posting list indices, as returned by `Postings.lists_of`. Their order does not affect
        the hits, but putting the lowest-impact lists first allows the most lists to be skipped.
        """
        for batch in batched(zip(queries, thresholds.tolist()), _QUERY_BATCH_SIZE):
            batch_queries, batch_thresholds = zip(*batch)
            yield from self._search_all(batch_queries, np.array(batch_thresholds), k)

    def _search_all(
        self, queries: Sequence[np.ndarray], thresholds: np.ndarray, k: int
    ) -> list[Hits]:
        lists = np.concatenate(queries, dtype=np.intp)
        sizes = np.array([*map(len, queries)])
        offsets = _prefix_sums(sizes)
        maxima = self.maxima.take(lists)
        cum_maxima = _prefix_sums(maxima)[offsets]
        can_match = (
            cum_maxima[1:] - cum_maxima[:-1]
            >= (thresholds - _SCORE_TOLERANCE) / self.step
        )

        rows = self.long_rows.take(lists)
        (long,) = (rows > 0).nonzero()
        rows = rows.take(long).astype(np.intp)
        long_offsets = long.searchsorted(offsets)
        # Lists whose combined maxima are below the threshold cannot produce a pivot, so their blocks are skipped.
        cum_maxima = _prefix_sums(maxima.take(long))
        base_sums = cum_maxima[long_offsets[:-1]]
        skip_ends = (
            cum_maxima.searchsorted(
                base_sums + thresholds * (_LAGGING_SHARE / self.step), "right"
            )
            - 1
        )
        skip_ends = np.minimum(skip_ends, long_offsets[1:])
        skip_bounds = (cum_maxima[skip_ends] - base_sums).tolist()

        counts = self.pages.take(lists) * can_match.repeat(sizes)
        pages = concat_ranges(self.first_pages.take(lists), counts)
        page_offsets = _prefix_sums(counts)[offsets].tolist()

        hits = [_NO_HITS] * len(queries)
        long_offsets = long_offsets.tolist()
        skip_ends = skip_ends.tolist()
        for i in can_match.nonzero()[0].tolist():
            short = pages[page_offsets[i] : page_offsets[i + 1]]
            block_bounds = self._block_bounds(rows[skip_ends[i] : long_offsets[i + 1]])
            bounds = block_bounds.take(self.block_of, mode="wrap")
            np.add.at(
                bounds,
                self.docs.take(short, 0).ravel().astype(np.intp),
                self.impacts.take(short, 0).ravel(),
            )
            query_rows = rows[long_offsets[i] : long_offsets[i + 1]]
            hits[i] = self._search(
                query_rows, bounds, block_bounds, skip_bounds[i], thresholds[i], k
            )
            self.bounded += self.width
        return hits

    def _block_bounds(self, rows: np.ndarray) -> np.ndarray:
        """Return a per-block upper bound on the score contribution of the long lists in `rows`."""
        num_groups = len(rows) // _ROWS_PER_BYTE + 1
        padded = np.zeros(len(rows) + -len(rows) % num_groups, np.intp)
        padded[: len(rows)] = rows
        maxima = self.block_maxima.take(padded.reshape(-1, num_groups), axis=0)
        sums = np.add.reduce(
            np.add.reduce(maxima, 0, np.uint8).astype(np.uint16), 0, np.uint16
        ).astype(np.float64)
        sums[: self.two_digits] -= sums[self.blocks :] * (1 / _QUANTIZATION_LEVELS)
        return sums

    def _search(
        self,
        rows: np.ndarray,
        bounds: np.ndarray,
        block_bounds: np.ndarray,
        skip_bound: float,
        threshold: float,
        k: int,
    ) -> Hits:
        def score_docs(docs: np.ndarray) -> np.ndarray:
            return self._complete(
                docs,
                (bounds[docs] - block_bounds[self.block_of[docs]]) * self.step,
                rows,
            )

        def find_pivots(threshold: float) -> np.ndarray:
            return (
                bounds > max(threshold - _SCORE_TOLERANCE, 0) / self.step - skip_bound
            ).nonzero()[0]

        pivots = find_pivots(threshold)
        if not len(pivots):
            return _NO_HITS
        num_seeds = _SEEDS_PER_HIT * k
        while len(pivots) > _PIVOTS_PER_SEED * num_seeds:
            seed_docs = pivots[bounds[pivots].argpartition(-num_seeds)[-num_seeds:]]
            threshold = max(threshold, np.sort(score_docs(seed_docs))[-k])
            pivots = find_pivots(threshold)
            num_seeds = num_seeds * _PIVOTS_PER_SEED
        scores = score_docs(pivots)
        if len(scores) > k:
            threshold = max(threshold, np.sort(scores)[-k])
        (hit_indices,) = (scores >= threshold).nonzero()
        return Hits(pivots[hit_indices], scores[hit_indices])

    def _complete(
        self, docs: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Add the impacts of the long lists in `rows` to the short-list `scores` of `docs` and round the totals."""
        self.evaluated += len(docs)
        batch_size = _LOOKUP_BATCH_SIZE // len(self.long_ceilings) + 1
        for start in range(0, len(docs), batch_size):
            batch = slice(start, start + batch_size)
            frequencies = (
                self.long_frequencies.take(docs[batch], axis=0)
                .take(rows, axis=1)
                .astype(np.float64)
            )
            scores[batch] += (
                _tf_saturation(frequencies, self.damping[docs[batch], None])
                @ self.long_ceilings[rows]
            )
        # A non-matching document can share a block with a matching one, so score it below every threshold.
        return np.where(scores > 0, np.rint(scores * _SCORE_SCALE) / _SCORE_SCALE, -1.0)


def _assign_blocks(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each document's block, assigned longest first, and the two-digit block count. `lengths` are in blocks."""
    order = np.argsort(-lengths, kind="stable")
    blocks = np.empty(len(lengths), np.intp)
    clipped_lengths = lengths[order].clip(1 / 16, 1)
    blocks[order] = clipped_lengths.cumsum() - clipped_lengths
    return blocks, int((lengths >= _TWO_DIGIT_BLOCKS).sum())


def _select_long_lists(sizes: np.ndarray, num_docs: int) -> np.ndarray:
    (long_ids,) = (
        sizes * _LONG_LIST_THRESHOLD >= max(num_docs, _SMALL_DOC_COUNT)
    ).nonzero()
    return long_ids[
        np.argsort(-sizes[long_ids], kind="stable")[
            : min(_MAX_TABLE_BYTES // num_docs, _MOST_ROWS)
        ]
    ]


def _tf_saturation(frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Compute the BM25 term frequency saturation `tf / (tf + damping)`. `damping` must be positive."""
    saturation = frequencies + damping
    return np.divide(frequencies, saturation, out=saturation)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.concatenate([[0], values.cumsum()])
