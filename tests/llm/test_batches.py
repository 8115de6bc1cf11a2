from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from bursar.llm.batches import compress_ints, decompress_ints, rebatch, split_words
from tests.llm.corpora import tokenize_words

text_lists = st.lists(st.text("aBé 𝄞\n ,'", max_size=300), max_size=8)


@given(st.lists(text_lists, max_size=5), st.integers(1, 600))
@settings(deadline=None)
def test_rebatch_preserves_rows_and_limits_batch_size(text_batches, byte_limit):
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.utf8())}) for texts in text_batches
    )
    rebatched = [batch["text"].to_pylist() for batch in rebatch(batches, byte_limit)]
    assert sum(rebatched, []) == sum(text_batches, [])
    assert all(
        batch and len("".join(batch[:-1]).encode()) < byte_limit for batch in rebatched
    )


@given(text_lists)
@settings(deadline=None)
def test_split_words_matches_reference_tokenizer(texts):
    words = split_words(pa.array(texts, pa.utf8()))
    assert words.lengths.tolist() == [len(tokenize_words(text)) for text in texts]
    expected_hashes = [
        xxhash.xxh3_64_intdigest(word.encode())
        for text in texts
        for word in tokenize_words(text)
    ]
    assert words.vocabulary[words.codes].tolist() == expected_hashes


def test_last_word_hash_is_unaffected_by_uninitialized_memory():
    for length in range(1, 400):
        pa.array([b"\xff" * (length + 8)])
        words = split_words(pa.array(["a" * length + "."]))
        assert words.vocabulary.tolist() == [xxhash.xxh3_64_intdigest(b"a" * length)]


@pytest.mark.parametrize("kind", [np.int32, np.int64, np.uint64])
@pytest.mark.parametrize("values", [[], [7], [0, 1, 2**31 - 1]])
def test_int_compression_round_trips(kind, values):
    assert (
        decompress_ints(compress_ints(np.array(values, kind)), kind).tolist() == values
    )
