"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, KDD 2017).

Texts that compress well together produce similar dictionaries. The overlap of their LZ78 phrase sets is therefore a
proxy for compression distance, and it can be estimated from the lowest hashes of each set (a bottom-k sketch).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

SIGNATURE_SIZE = 256

_HASH_DTYPE = np.dtype(">u4")


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add or replace the `fingerprint` column without a shuffle, preserving all rows and other columns."""
    return docs.withColumn("fingerprint", fingerprint(col("text"), size))


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` lowest phrase hashes of the full text, in ascending order, as eight hex digits each.

    Identical texts have identical fingerprints. Null and empty texts get an empty fingerprint. Building the phrase
    set takes task memory of about 20x the text size.
    """
    return fingerprints([text], size)[0]


def fingerprints(texts: Sequence[Column], size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with the `fingerprint` of each of `texts`. Texts repeated from the previous row hit a cache."""

    def compute_signatures(*columns: pa.Array) -> pa.Array:
        get_signature = lru_cache(2 * len(columns))(
            lambda text: _compute_signature(extract_lz78_phrases(text), size)
        )
        rows = [
            [get_signature(text.as_py() or "") for text in row] for row in zip(*columns)
        ]
        return pa.array(rows, pa.list_(pa.utf8()))

    return arrow_udf(compute_signatures, "array<string>")(*texts)


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given `size`.

    The result is exact when the union has at most `size` phrases. Null is treated as the empty fingerprint, which has
    a similarity of 1 with itself and 0 with any other.
    """

    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        similarities = [
            _signature_similarity(a.as_py() or "", b.as_py() or "", size)
            for a, b in zip(left_batch, right_batch)
        ]
        return pa.array(similarities, pa.float64())

    return arrow_udf(compute_similarities, "double")(left, right)


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary, where each phrase is the shortest unseen prefix of the remaining text."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signature(phrases: set[str], size: int) -> str:
    hashes = np.fromiter(
        set(map(xxhash.xxh32_intdigest, map(str.encode, phrases))), np.uint32
    )
    return np.sort(hashes)[:size].astype(_HASH_DTYPE).tobytes().hex()


def _signature_similarity(left: str, right: str, size: int) -> float:
    """Estimate Jaccard similarity from two signatures.

    The lowest hashes of the union are a uniform sample of it, and any shared hash in that sample is in both signatures.
    """
    if left == right:
        return 1.0
    hash_counts = np.unique(
        np.frombuffer(bytes.fromhex(left + right), _HASH_DTYPE).astype(np.uint32),
        return_counts=True,
    )[1]
    return np.count_nonzero(hash_counts[:size] == 2) / min(len(hash_counts), size)
