"""Signature index blocks: tokenization, score upper bounds and exact scoring.

BM25 scores use integer arithmetic, so sums are order-independent and ties are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bursar.llm.batches import (
    EncodedWords,
    compress_ints,
    decompress_ints,
    encode_words,
    find_run_boundaries,
)
from bursar.llm.bloom_slices import Signatures

# A term is indexed once per frequency tier it reaches, so its score bound need not assume an unlimited frequency.
TIERS = np.array([1, 2, 4])

_ARRAY_DTYPES = {
    "lengths": np.int64,
    "slices": np.uint64,
    "heights": np.int64,
    "terms": np.uint64,
    "holders": np.uint32,
    "steps": np.int64,
    "counts": np.uint32,
}
BLOCKS_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "n_terms": pa.int64(),
        **dict.fromkeys(_ARRAY_DTYPES, pa.binary()),
    }
)

_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TIER_SALTS = np.cumprod(np.full(len(TIERS), 0x9E3779B97F4A7C15, np.uint64))
_TERMS_PER_BATCH = 64


def split_terms(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into runs of digits, ASCII letters and non-ASCII characters. Only A-Z are lowercased."""
    normalized = [
        text.translate(_TERM_TRANSLATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return encode_words(
        pc.ascii_split_whitespace(pa.array(normalized, pa.binary()).view(pa.utf8()))
    )


@dataclass(frozen=True)
class BM25Scoring:
    """Corpus statistics and BM25 parameters, with k1 in tenths and b in hundredths.

    `documents` is the number of documents with at least one term, and `terms` is the total number of term occurrences.
    """

    documents: int
    terms: int
    k1_tenths: int = 8
    b_percent: int = 90

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization: 1000 times the frequency at which a term scores half its weight."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.documents) // self.terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def tf_saturation(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return the BM25 term frequency factor in millionths. It is non-decreasing in the term frequency."""
    return 1_000_000_000 * term_freqs // np.maximum(1000 * term_freqs + damping, 1)


def build_block(docs: pa.RecordBatch) -> dict | None:
    """Build a `BLOCKS_SCHEMA` row from the `docs` with at least one term, or return None if there are none."""
    words = split_terms(docs["text"])
    if not len(words.codes):
        return None
    length_order = np.argsort(-words.lengths, kind="stable")
    terms, codes = np.unique(words.vocabulary, return_inverse=True)
    doc_term_keys = np.sort(
        np.repeat(np.argsort(length_order), words.lengths) * len(terms)
        + codes[words.codes]
    )
    boundaries = find_run_boundaries(doc_term_keys)
    doc_term_keys = doc_term_keys[boundaries[:-1]]
    term_freqs = np.diff(boundaries)
    doc_indices, term_indices = np.divmod(doc_term_keys, len(terms))

    nonempty_indices = length_order[: np.count_nonzero(words.lengths)]
    tiers, entries = np.nonzero(term_freqs >= TIERS[:, None])
    signatures = Signatures.build(
        doc_indices[entries],
        terms[term_indices[entries]] * _TIER_SALTS[tiers],
        len(nonempty_indices),
    )
    arrays = {
        "lengths": words.lengths[nonempty_indices],
        **signatures._asdict(),
        "terms": terms,
        "holders": np.bincount(term_indices),
        "steps": np.diff(doc_term_keys, prepend=0),
        "counts": term_freqs,
    }
    compressed = {
        name: compress_ints(values.astype(_ARRAY_DTYPES[name]))
        for name, values in arrays.items()
    }
    return {
        "doc_ids": docs["doc_id"].take(nonempty_indices).to_pylist(),
        "n_terms": len(words.codes),
        **compressed,
    }


def get_document_frequencies(row: dict, terms: np.ndarray) -> np.ndarray:
    """Return the document frequency of each of `terms` within a stored block."""
    indices, found = _search_sorted(_decode_array(row, "terms"), terms)
    return np.where(found, _decode_array(row, "holders")[indices], 0)


class Block:
    """A `BLOCKS_SCHEMA` row decoded for searching. Documents are addressed by their index in `doc_ids`."""

    def __init__(self, row: dict, scoring: BM25Scoring):
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self._signatures = Signatures(
            _decode_array(row, "slices"), _decode_array(row, "heights")
        )
        self._terms = _decode_array(row, "terms")
        self._counts = _decode_array(row, "counts").astype(np.int64)
        self._cells = np.cumsum(_decode_array(row, "steps"))
        doc_lengths = _decode_array(row, "lengths")
        self._damping = scoring.damping(doc_lengths)
        max_term_freqs = np.minimum(
            np.append(TIERS[1:] - 1, doc_lengths.max())[:, None], doc_lengths
        )
        self._tier_gains = np.diff(
            tf_saturation(max_term_freqs, self._damping), axis=0, prepend=0
        )

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score: the weighted sum of its signature matches for `terms`."""
        tier_weights = np.zeros_like(self._tier_gains)
        for batch in _batch_slices(len(terms)):
            maybe_present = self._signatures.may_hold(
                terms[batch] * _TIER_SALTS[:, None]
            )[..., : len(self.doc_ids)]
            tier_weights += np.einsum("t,ltd->ld", weights[batch], maybe_present)
        return (tier_weights * self._tier_gains).sum(axis=0)

    def scores(
        self, doc_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the documents at `doc_indices` from their term frequencies."""
        codes, in_vocab = _search_sorted(self._terms, terms)
        codes = codes[in_vocab]
        weights = weights[in_vocab]
        scores = np.zeros(len(doc_indices), np.int64)
        for batch in _batch_slices(len(codes)):
            indices, found = _search_sorted(
                self._cells, doc_indices[:, None] * len(self._terms) + codes[batch]
            )
            scores += (
                tf_saturation(
                    self._counts[indices] * found, self._damping[doc_indices, None]
                )
                @ weights[batch]
            )
        return scores


def _decode_array(row: dict, name: str) -> np.ndarray:
    return decompress_ints(row[name], _ARRAY_DTYPES[name])


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index for each target, and a mask of the targets found at their index."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _TERMS_PER_BATCH)
        for start in range(0, count, _TERMS_PER_BATCH)
    ]
