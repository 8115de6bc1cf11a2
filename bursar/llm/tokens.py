"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bursar.llm.batches import rebatch
from bursar.llm.corpus import doc_id, text_or_empty

ID_BYTES = 4

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLICE_BYTES = 1 << 20
_SLICES_PER_BATCH = 32
_TEXTS_PER_BATCH = 64
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# Bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE = np.array(
    [value > 0x20 and value not in (0xC2, 0xE1, 0xE2, 0xE3) for value in range(256)]
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text in full, append `eos_token_id`, and split it into pieces of at most `capacity` tokens.

    The first piece holds the remainder. Returns `doc_id`, `piece`, `start`, `length` and the `ids` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only `eos_token_id`, and duplicate rows
    each get their own pieces. Special token strings are encoded as plain text, so a document cannot inject a special
    token. Other columns are ignored.

    `tokenizer_file` is a local JSON file for the `tokenizers` library, which the driver broadcasts to the executors.
    A task needs memory of roughly 20 times the longest text.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for slices in batched(rebatch(batches, _SLICE_BYTES), _SLICES_PER_BATCH):
            encoder = encoder or Encoder(tokenizer_json.value)
            for batch, encoded in zip(
                slices, encoder.encode([batch["text"] for batch in slices])
            ):
                documents = zip(batch["doc_id"].to_pylist(), encoded.to_pylist())
                rows = [
                    row
                    for document_id, ids in documents
                    for row in _iter_pieces(
                        document_id, ids + _ids_to_bytes([eos_token_id]), capacity
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, _PIECES_SCHEMA)

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


class Encoder:
    """A tokenizer that encodes each distinct input word only once, when doing so yields the same token ids."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, slices: list[pa.StringArray]) -> Iterator[pa.BinaryArray]:
        """Yield token ids for each slice of texts. Words are deduplicated across slices; other work is per slice."""
        if not self._by_word:
            yield from map(self._encode_each, slices)
            return
        words_by_slice = [_split_words(texts) for texts in slices]
        word_codes = (
            pa.chunked_array([words.values for words in words_by_slice])
            .dictionary_encode()
            .combine_chunks()
        )
        ids = self._encode_each(word_codes.dictionary)
        offset = 0
        for words in words_by_slice:
            slice_ids = ids.take(word_codes.indices.slice(offset, len(words.values)))
            yield pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, slice_ids), b""
            )
            offset += len(slice_ids)

    def _encode_each(self, texts: pa.StringArray) -> pa.BinaryArray:
        batches = (
            texts.slice(offset, _TEXTS_PER_BATCH).to_pylist()
            for offset in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [_ids_to_bytes(encoding.ids) for batch in encoded for encoding in batch],
            pa.binary(),
        )


def _split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split texts where the ByteLevel regex always does: at a space before a visible character, and after a word."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_starts = np.cumsum([0, *map(len, encoded)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = _IS_LETTER[data]
    is_boundary[text_starts] = True
    is_boundary[:-2] |= (data[:-1] == 0x20) & _IS_VISIBLE[data[1:]]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    word_starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_starts, text_starts).astype(np.int32), words
    )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _iter_pieces(document_id: int | None, ids: bytes, capacity: int) -> Iterator[dict]:
    num_tokens, start = len(ids) // ID_BYTES, 0
    for piece, end in enumerate(
        range(num_tokens % capacity or capacity, num_tokens + 1, capacity)
    ):
        piece_ids = ids[start * ID_BYTES : end * ID_BYTES]
        yield {
            "doc_id": document_id,
            "piece": piece,
            "start": start,
            "length": end - start,
            "ids": piece_ids,
        }
        start = end
