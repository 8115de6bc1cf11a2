from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bursar.llm.anchors import Windows
from bursar.llm.queries import repeated_and_shared_passages
from bursar.llm.repeats import remove_repeats, find_shared_passages
from bursar.llm.suffix_sort import suffix_array
from bursar.session import get_shared_dir
from tests.llm.corpora import (
    Document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 9, b"a" * 30]), max_size=60
).map(b"".join)


def brute_force_repeats(documents: list[Document], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, _ in documents]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _, _), text in zip(documents, texts):
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def count_shared_words(documents: list[Document], length: int) -> Counter:
    words_by_doc = {row[:2]: (row[1] or "").encode().split() for row in documents}
    docs_by_window = defaultdict(set)
    starts = (
        (doc_key, pos)
        for doc_key in words_by_doc
        for pos in range(len(words_by_doc[doc_key]) - length + 1)
    )
    windows = [
        (doc_key, pos, b" ".join(words_by_doc[doc_key][pos : pos + length]))
        for doc_key, pos in starts
    ]
    for doc_key, _, window in windows:
        docs_by_window[window].add(doc_key)
    shared_positions = {
        (doc_key, pos + offset)
        for doc_key, pos, window in windows
        if len(docs_by_window[window]) > 1
        for offset in range(length)
    }
    return Counter(doc_id for (doc_id, _), _ in shared_positions)


def assert_matches_brute_force(
    spark, documents: list[Document], length: int, **options
) -> None:
    rows = remove_repeats(
        make_documents_df(spark, documents), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert Counter(actual) == Counter(brute_force_repeats(documents, length))
    assert all(row.text == row.kept.decode(errors="replace") for row in rows)


@given(repetitive_bytes, st.sampled_from([1, 8, 70, 5000]))
@settings(deadline=None)
def test_suffix_array_is_sorted_up_to_depth(text, depth):
    order = suffix_array(text, depth).tolist()
    assert sorted(order) == list(range(len(text)))
    assert [text[pos : pos + depth] for pos in order] == sorted(
        text[pos : pos + depth] for pos in order
    )


@given(repetitive_bytes, st.sampled_from([1, 5, 24]), st.sampled_from([1, 3, 50]))
@settings(deadline=None)
def test_each_window_has_one_group_and_identical_windows_share_it(text, length, width):
    windows = Windows(length)
    coarse_segments = windows.segments([text])[0].tolist()
    fine_segments = [
        (group, start + offset, size, 0)
        for _, start, coarse_size, anchor in coarse_segments
        for group, offset, size, _ in windows.subdivide(
            text[start : start + coarse_size], anchor, width
        )
    ]
    for segments in (coarse_segments, fine_segments):
        assignments = [
            (pos, group)
            for group, start, size, _ in segments
            for pos in range(start, start + size - length + 1)
        ]
        assert sorted(pos for pos, _ in assignments) == list(
            range(len(text) - length + 1)
        )
        window_group_pairs = {
            (text[pos : pos + length], group) for pos, group in assignments
        }
        assert len(window_group_pairs) == len(dict(window_group_pairs))


@given(repetitive_bytes, st.sampled_from([1, 3, 20, 5000]), st.sampled_from([2, 3]))
@settings(deadline=None)
def test_suffix_array_of_multibyte_symbols_is_sorted_up_to_depth(
    text, depth, symbol_width
):
    n_symbols = len(text) // symbol_width
    text = text[: n_symbols * symbol_width]
    order = suffix_array(text, depth, symbol_width).tolist()
    prefixes = [
        text[pos * symbol_width : (pos + depth) * symbol_width] for pos in order
    ]
    assert sorted(order) == list(range(n_symbols)) and prefixes == sorted(prefixes)


@given(
    st.lists(repetitive_bytes, max_size=5),
    st.sampled_from([1, 2, 5, 24]),
    st.sampled_from([1, 3]),
)
@settings(deadline=None)
def test_batched_segmentation_matches_per_text_segmentation(
    texts, length, symbol_width
):
    # The first text ends just before the first hashing chunk boundary, so the other texts straddle it.
    texts = [
        random.Random(0).randbytes(14_980 * symbol_width),
        *(text[: len(text) // symbol_width * symbol_width] for text in texts),
    ]
    windows = Windows(length, symbol_width)
    per_text_segments = [windows.segments([text])[0].tolist() for text in texts]
    rows, counts = windows.segments(texts)
    assert rows.tolist() == [row for segments in per_text_segments for row in segments]
    assert counts.tolist() == [len(segments) for segments in per_text_segments]


def test_remove_repeats_handles_boundaries_overlaps_and_edge_cases(spark):
    at_threshold = generate_text(1, 200)[:400]
    below_threshold = generate_text(2, 200)[:399]
    split_passage = generate_text(3, 200)[:500]
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_passage,
        split_passage[:250],
        split_passage[250:],
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "abc" * 2000,
        f"é{'𝄞' * 99}€é",
        f"©{'𝄞' * 99}€è",
        f"{generate_text(4, 120)}|" * 2,
    ]
    texts.append(make_edge_case_documents()[4][1][262_000:262_700])
    assert_matches_brute_force(
        spark, make_documents(texts) + make_edge_case_documents(), 400
    )


@pytest.mark.parametrize(("length", "max_group"), [(40, 1000), (40, 2), (3, 2)])
def test_removes_passage_in_varied_contexts_with_or_without_subdivision(
    spark, length, max_group
):
    rng = random.Random(length)
    passage = generate_text(5, 30)

    def generate_noise() -> str:
        return "".join(
            rng.choices(
                "abcdefghijklmnop"[: 2 if length > 3 else 16], k=rng.randrange(25)
            )
        )

    texts = [
        generate_noise() + passage[: rng.choice([30, 39, 45, 90])] + generate_noise()
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, make_documents(texts), length, max_group=max_group
    )


@pytest.mark.parametrize("length", [51, 4])
def test_short_word_passages_count_as_shared_only_across_documents(spark, length):
    short_passage = generate_text(1, 51, vocabulary=90)
    single_doc_passage = generate_text(2, 80)
    texts = [
        f"a {short_passage} b",
        short_passage.replace(" ", "\n\t"),
        short_passage.rpartition(" ")[0],
        f"{single_doc_passage} x {single_doc_passage}",
        "la " * 300,
    ]
    documents = (
        make_documents(
            texts + [generate_text(seed, 60, vocabulary=12) for seed in range(40)]
        )
        + make_edge_case_documents()
    )
    expected = count_shared_words(documents, length)
    assert len(short_passage) < 400 and (
        length != 51 or expected == {0: 51, 1: 51, 9005: 150, 9006: 150}
    )
    assert (
        dict(
            find_shared_passages(make_documents_df(spark, documents), length).collect()
        )
        == expected
    )


def test_find_shared_passages_leaves_only_its_result_checkpoint(spark):
    get_shared_dir(spark)
    # Other sessions may also be writing to the shared directory, so check only this session's subdirectory.
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    shared_df = find_shared_passages(
        make_documents_df(spark, make_documents([generate_text(1, 60)] * 2))
    )
    assert len(set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints) == 1
    assert dict(shared_df.collect()) == {0: 60, 1: 60}


def test_handles_input_without_repeats(spark):
    assert find_shared_passages(make_documents_df(spark, [])).collect() == []
    assert_matches_brute_force(spark, [], 400)
    assert_matches_brute_force(spark, make_documents(["short", None]), 400)


def test_report_includes_sha256_of_retained_bytes(spark, data_dir):
    input_rows = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    documents = [(row["doc_id"], row["text"], None) for row in input_rows]
    shared_counts = count_shared_words(documents, 51)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            shared_counts[doc_id],
            doc_id in shared_counts,
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            documents, 400
        )
    ]
    assert sorted(
        map(tuple, repeated_and_shared_passages(spark, data_dir / "sf0.001").collect())
    ) == sorted(expected)
