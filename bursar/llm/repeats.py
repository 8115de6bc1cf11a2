"""Exact substring deduplication of long passages, using a suffix array built in independent partitions.

A single suffix array would be eight times the size of the corpus. Instead, texts are split into segments such that
identical windows fall into the same group (see `anchors`). A segment in a singleton group cannot contain a repeat.
The rest are deduplicated, counted and partitioned by group. Each partition builds a suffix array by bucket-pointer
refinement, in which identical windows are adjacent. Hashes only route the segments; matching compares the bytes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.anchors import Windows
from bursar.llm.batches import encode_words, concat_ranges, rebatch
from bursar.llm.corpus import (
    document_key,
    settle,
    materialize_with_cleanup,
    get_shuffle_partitions,
    text_bytes,
    text_or_empty,
)
from bursar.llm.suffix_sort import suffix_array
from bursar.plans.joins import join_lookup, salted_lookup_join
from bursar.plans.small import broadcast_if_small

_BATCH_BYTES = 2 << 20
_PART_BYTES = 1 << 18
_PAIRS_PER_BATCH = 1 << 12
_SUBDIVISION_FACTOR = 8
_WORD_BYTES = 3

_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "digest": pa.int64()})
_CUT_TYPE = pa.struct(
    {"group": pa.int64(), "start": pa.int64(), "size": pa.int64(), "anchor": pa.int64()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CUTS_SCHEMA = pa.schema({"key": _KEY_TYPE, "cuts": pa.list_(_CUT_TYPE)})
_SEGMENTS_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "starts": pa.list_(pa.int64()),
        "group": pa.int64(),
        "anchor": pa.int64(),
        "segment": pa.binary(),
        "name": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)
_ENCODED_SCHEMA = pa.schema({"key": _KEY_TYPE, "text": pa.binary()})


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_group: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs at another position in any document.

    Returns, per row, `doc_id`, `n_bytes`, the maximal removed `spans` as end-exclusive byte offsets, the `kept` bytes,
    and those bytes decoded as `text`, where a partially removed character becomes U+FFFD. Other columns are ignored.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Null text is
    treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows count as repeats of each other.
    Groups with more than `max_group` distinct segments are subdivided, which does not affect the result. A task needs
    memory of about ten times the size of a text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(document_key(), text_bytes())
    repeats = _find_repeats(texts, Windows(min_bytes), max_group, within_document=True)
    cleaned = texts.join(settle(repeats), "key", "left").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )
    return cleaned.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def find_shared_passages(
    docs: DataFrame, min_words: int = 51, max_group: int = 512
) -> DataFrame:
    """Count the words in passages of at least `min_words` that also occur in another document.

    Returns `n_shared_words` for each `doc_id` with such a passage. A byte threshold can miss passages of short words,
    so this runs the same suffix array search over words, split on ASCII whitespace and encoded as 24-bit hashes. Two
    passages that differ in a single word therefore collide with a probability of about 1 in 16 million.

    Rows with the same id and text count as one document; counts for other rows with the same id are summed. Null and
    empty texts never match, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(document_key(), text_or_empty())

    def count_shared_words() -> DataFrame:
        encoded = settle(
            texts.mapInArrow(_encode_word_batches, from_arrow_schema(_ENCODED_SCHEMA))
        )
        repeats = _find_repeats(
            encoded, Windows(min_words, _WORD_BYTES), max_group, within_document=False
        )
        word_counts = repeats.select(
            "key.doc_id",
            arrow_udf(_count_covered_words, "long")("found").alias("words"),
        )
        return word_counts.groupBy("doc_id").agg(F.sum("words").alias("n_shared_words"))

    return materialize_with_cleanup(count_shared_words)


def _encode_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES):
        words = encode_words(pc.ascii_split_whitespace(batch["text"]))
        hash_bytes = (
            words.vocabulary.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_WORD_BYTES]
        )
        offsets = np.append(0, np.cumsum(words.lengths) * _WORD_BYTES).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(hash_bytes.take(words.codes, axis=0).tobytes()),
        ]
        yield pa.record_batch(
            [batch["key"], pa.Array.from_buffers(pa.binary(), len(batch), buffers)],
            _ENCODED_SCHEMA,
        )


def _count_covered_words(found: pa.Array) -> pa.Array:
    return pa.array(
        [
            sum(end - start for start, end in _merge_spans(spans))
            for spans in _unpack_int_lists(found, 2)
        ],
        pa.int64(),
    )


def _unpack_int_lists(lists: pa.ListArray, width: int) -> Iterator[list[list[int]]]:
    """Convert lists of `width`-integer arrays to Python lists, with null as empty. Arrow's conversion is far slower."""
    rows = iter(lists.flatten().flatten().to_numpy().reshape(-1, width).tolist())
    return (
        list(islice(rows, count))
        for count in lists.value_lengths().fill_null(0).to_numpy().tolist()
    )


def _to_bytes_list(binaries: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return binaries.to_numpy(zero_copy_only=False).tolist()


def _find_repeats(
    texts: DataFrame, windows: Windows, max_group: int, within_document: bool
) -> DataFrame:
    """Return the repeated spans per `key` as `found`. Repeats inside one document count only if `within_document`."""
    segments = _split_skewed_groups(
        _find_shared_segments(texts, windows), windows, max_group
    )
    spans = _find_repeated_spans(segments, windows, within_document)
    return (
        join_lookup(segments.select("name", "key", "starts"), spans, ["name"], "inner")
        .withColumn("base", explode("starts"))
        .groupBy("key")
        .agg(
            collect_set(
                array(col("base") + col("start"), col("base") + col("end"))
            ).alias("found")
        )
    )


def _find_shared_segments(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return the segments in groups with more than one member. Their bytes are extracted only after filtering."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _BATCH_BYTES):
            cut_rows, counts = windows.segments(_to_bytes_list(batch["text"]))
            cuts = pa.StructArray.from_arrays(list(cut_rows.T), type=_CUT_TYPE)
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.record_batch(
                {"key": batch["key"], "cuts": pa.ListArray.from_arrays(offsets, cuts)}
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _BATCH_BYTES):
            rows = zip(
                _to_bytes_list(batch["text"]),
                _unpack_int_lists(batch["cuts"], len(_CUT_TYPE)),
            )
            yield _build_segment_batch(
                batch["key"], (([0], text, cuts) for text, cuts in rows), windows
            )

    cuts = settle(
        texts.mapInArrow(locate_segments, from_arrow_schema(_CUTS_SCHEMA))
    ).select("key", inline("cuts"))
    shared_groups = settle(cuts.groupBy("group").count().where("count > 1"))
    candidate_cuts = salted_lookup_join(
        cuts, shared_groups, ["group"], "count", ["key", "start"], "inner"
    )
    cuts_by_key = candidate_cuts.groupBy("key").agg(
        collect_set(array(*_CUT_TYPE.names)).alias("cuts")
    )
    return settle(
        texts.join(settle(cuts_by_key), "key").mapInArrow(
            extract_segments, from_arrow_schema(_SEGMENTS_SCHEMA)
        )
    )


def _build_segment_batch(
    keys: pa.Array, chunks: Iterable[tuple], windows: Windows
) -> pa.RecordBatch:
    """Build a row per distinct segment of each key's chunk `(bases, text, cuts)`, located at offsets `bases`."""
    starts = defaultdict(list)
    for row_index, (bases, text, cuts) in enumerate(chunks):
        for group, start, size, anchor in cuts:
            starts[
                row_index, group, anchor, windows.cut(text, start, start + size)
            ] += [base + start for base in bases]
    row_indices, groups, anchors, segments = zip(*starts) if starts else [()] * 4
    digests = list(map(xxhash.xxh3_128_digest, segments))
    doc_keys = keys.take(pa.array(row_indices, pa.int64()))
    return pa.record_batch(
        [doc_keys, list(starts.values()), groups, anchors, segments, digests],
        _SEGMENTS_SCHEMA,
    )


def _split_skewed_groups(
    segments: DataFrame, windows: Windows, max_group: int
) -> DataFrame:
    """Split skewed groups, which arise when a passage occurs in many different contexts."""
    unskewed_dfs, width = [], windows.places
    while width > 1:
        variant_counts = segments.groupBy("group").agg(
            count_distinct("name").alias("variants")
        )
        skewed_groups = settle(
            variant_counts.where(col("variants") > max_group).select("group")
        )
        if skewed_groups.isEmpty():
            break
        skewed_groups = broadcast_if_small(skewed_groups)
        width = math.ceil(width / _SUBDIVISION_FACTOR)
        unskewed_dfs.append(segments.join(skewed_groups, "group", "left_anti"))
        segments = settle(
            _subdivide_segments(
                segments.join(skewed_groups, "group", "left_semi"), windows, width
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, segments)


def _subdivide_segments(segments: DataFrame, windows: Windows, width: int) -> DataFrame:
    def subdivide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["starts"].to_pylist(),
                _to_bytes_list(batch["segment"]),
                batch["anchor"].to_pylist(),
            )
            chunks = (
                (starts, segment, windows.subdivide(segment, anchor, width))
                for starts, segment, anchor in rows
            )
            yield _build_segment_batch(batch["key"], chunks, windows)

    return segments.mapInArrow(subdivide, from_arrow_schema(_SEGMENTS_SCHEMA))


def _find_repeated_spans(
    segments: DataFrame, windows: Windows, within_document: bool
) -> DataFrame:
    """Return the spans `(name, start, end)` covered by repeated windows in each distinct segment."""
    doc_hash = xxhash64("key")
    is_duplicate = (
        F.sum(F.size("starts")) > 1
        if within_document
        else F.min(doc_hash) != F.max(doc_hash)
    )
    total_bytes = segments.agg(F.sum(octet_length("segment"))).first()[0] or 0
    num_partitions = max(
        total_bytes // _PART_BYTES, 4 * get_shuffle_partitions(segments.sparkSession)
    )
    return (
        segments.groupBy("group", "name", "segment")
        .agg(is_duplicate.alias("copied"), F.min(doc_hash).alias("holder"))
        .withColumn("part", pmod(xxhash64("group"), lit(num_partitions)))
        .groupBy("part")
        .applyInArrow(
            lambda partition: _search_partition(partition, windows, within_document),
            "name binary, start long, end long",
        )
    )


def _search_partition(
    partition: pa.Table, windows: Windows, within_document: bool
) -> pa.Table:
    length, unit = windows.length, windows.unit
    text = b"".join(_to_bytes_list(partition["segment"]))
    sizes = pc.binary_length(partition["segment"]).to_numpy() // unit
    segment_starts = np.cumsum(sizes) - sizes
    window_counts = sizes - length + 1
    # Copy count of the window at each position, capped at 2, or 0 where the window would cross a segment boundary.
    copy_counts = np.zeros(len(text) // unit, np.int8)
    copy_counts[concat_ranges(segment_starts, window_counts)] = np.repeat(
        1 + partition["copied"].to_numpy(), window_counts
    )

    order = suffix_array(text, length, unit)
    order = order[copy_counts[order] > 0]
    equals_next = np.zeros(len(order) - 1, bool)
    window_bytes = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(text, np.uint8), length * unit
    )[::unit]
    for start in range(0, len(order) - 1, _PAIRS_PER_BATCH):
        window_batch = window_bytes[order[start : start + _PAIRS_PER_BATCH + 1]]
        equals_next[start : start + _PAIRS_PER_BATCH] = (
            window_batch[1:] == window_batch[:-1]
        ).all(axis=1)

    # Mark a whole run of identical windows as repeated if any adjacent pair in it counts as a repeat.
    run_ids = np.cumsum(np.append(0, ~equals_next))
    is_repeat_pair = equals_next
    is_repeated = copy_counts > 1
    if not within_document:
        doc_hashes = np.repeat(partition["holder"].to_numpy(), sizes)[order]
        is_duplicate = is_repeated[order]
        is_repeat_pair = equals_next & (
            (doc_hashes[1:] != doc_hashes[:-1]) | is_duplicate[1:] | is_duplicate[:-1]
        )
    is_repeated[
        order[
            np.bincount(run_ids[1:][is_repeat_pair], minlength=len(run_ids))[run_ids]
            > 0
        ]
    ] = True

    positions = np.flatnonzero(is_repeated)
    segment_indices = np.searchsorted(segment_starts, positions, "right") - 1
    is_span_start = (np.diff(positions, prepend=-2) > 1) | (
        np.diff(segment_indices, prepend=-1) > 0
    )
    offsets = positions - segment_starts[segment_indices]
    starts = offsets[is_span_start]
    ends = offsets[np.roll(is_span_start, -1)] + length
    return pa.table(
        {
            "name": partition["name"].take(segment_indices[is_span_start]),
            "start": starts,
            "end": ends,
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES):
        spans = [
            _merge_spans(doc_spans)
            for doc_spans in _unpack_int_lists(batch["found"], 2)
        ]
        cleaned_texts = list(map(_strip_spans, _to_bytes_list(batch["text"]), spans))
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            [batch["key"].field("doc_id"), sizes, spans, cleaned_texts], _RESULT_SCHEMA
        )


def _strip_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in batched(boundaries, 2))


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent `(start, end)` spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
