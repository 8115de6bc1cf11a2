"""Executor-side helpers for the corpus operators: size-bounded batching, word encoding and array compression."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

_ROW_OVERHEAD_BYTES = 64
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `max_bytes` of `text`, exceeding the limit by less than one row."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)


class EncodedWords(NamedTuple):
    """The concatenated, dictionary-encoded words of several texts.

    Attributes:
        vocabulary: The 64-bit hash of each distinct word.
        codes: Each word's index in the vocabulary.
        lengths: The number of words in each text.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase the texts and split them on whitespace and ASCII punctuation."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    normalized = [text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased]
    # Arrow decodes one character past a text that ends in whitespace, so append a sentinel after the last text.
    return encode_words(
        pc.utf8_split_whitespace(pa.array([*normalized, b"."], pa.utf8())[:-1])
    )


def encode_words(tokens: pa.ListArray) -> EncodedWords:
    """Dictionary-encode tokenized texts, dropping empty tokens."""
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest,
        words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return EncodedWords(
        np.fromiter(hashes, np.uint64, len(words.dictionary)),
        words.indices.to_numpy(),
        np.bincount(
            pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
            minlength=len(tokens),
        ),
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `values`, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance works well for small or sorted values."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_ints(data: bytes, dtype: type[np.integer]) -> np.ndarray:
    """Decode the output of `compress_ints` into an array of `dtype`."""
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(list(byte_planes), axis=1).ravel().view(dtype)
