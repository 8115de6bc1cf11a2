from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from bursar.llm.bins import best_fit_decreasing, lower_bound
from bursar.llm.corpus import settle
from bursar.llm.packing import pack
from bursar.llm.queries import TOKENIZER_FILE, training_pieces
from bursar.llm.tokens import Encoder
from tests.llm.corpora import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
)


def read_tokenizer_definition(filename: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def reference_token_ids(
    texts: list[str], filename: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + lengths[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def count_contiguous_sequences(rows: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@given(
    st.integers(1, 30).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=8)
        )
    )
)
@settings(deadline=None, max_examples=400)
def test_best_fit_matches_reference_and_lower_bound_never_exceeds_optimum(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == sorted(loads)
    assert (
        sum(lengths) / capacity
        <= lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 4 + [31] * 6), 100) == 6


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "　",
        "\x1c",
        "\x85",
        "'s",
        "a",
        "The",
        "12",
        ".",
        "é",
        "𝄞",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(14)))
        for _ in range(3000)
    ]
    encoder = Encoder(read_tokenizer_definition(name))
    for batches in ([texts[:2000], [""], texts[2000:]], [[""]], [[" "]]):
        encoded = pa.chunked_array(
            encoder.encode([pa.array(batch) for batch in batches])
        )
        assert [
            np.frombuffer(token_ids, "<u4").tolist()
            for token_ids in encoded.to_pylist()
        ] == reference_token_ids(sum(batches, []), name)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    documents = make_edge_case_documents() + make_documents(
        [" a" * 1023, " a" * 1024, " a" * 2047]
    )
    expected = Counter()
    for (doc_id, _, _), token_ids in zip(
        documents, reference_token_ids([text or "" for _, text, _ in documents])
    ):
        end_offsets = sorted(range(len(token_ids) + 1, 0, -1024))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                np.array([*token_ids, 2][start:end], "<u4").tobytes(),
            ] += 1
    packing = pack(training_pieces(make_documents_df(spark, documents)), 1024)
    rows = packing.pieces.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == expected
    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}
    assert count_contiguous_sequences(rows, 1024) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_exchanges_reduce_sequence_count_and_are_deterministic(spark):
    rng = random.Random(3)
    input_rows = [(n, 0, rng.randrange(15, 60)) for n in range(400)]
    pieces_df = spark.createDataFrame(
        input_rows, "doc_id long, piece int, length long"
    ).withColumn("part", lit("theirs"))
    baseline = pack(pieces_df, 100, 50, exchanges=0)
    with_exchanges = pack(pieces_df, 100, 50, exchanges=2)
    rows = with_exchanges.pieces.collect()
    certificates = with_exchanges.certificates.collect()
    assert sorted(row[:3] for row in rows) == input_rows and {
        row.part for row in rows
    } == {"theirs"}
    n_sequences = count_contiguous_sequences(rows, 100)
    assert (
        n_sequences
        == sum(row.sequences for row in certificates)
        < count_contiguous_sequences(baseline.pieces.collect(), 100)
    )
    assert all(row.sequences >= row.lower_bound for row in certificates)
    assert sorted(rows) == sorted(
        pack(pieces_df.repartition(5), 100, 50, exchanges=2).pieces.collect()
    )


def make_pieces_df(spark, lengths: list[int]):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_exchanges_continue_while_improving_and_partition_size_stays_bounded(spark):
    rng = random.Random(4)
    pieces_df = make_pieces_df(spark, [rng.randrange(20, 50) for _ in range(1500)])
    limited = pack(pieces_df, 100, 25, exchanges=3)
    unlimited = pack(pieces_df, 100, 25)
    assert count_contiguous_sequences(
        unlimited.pieces.collect(), 100
    ) < count_contiguous_sequences(limited.pieces.collect(), 100)
    assert (
        max(row.tokens for row in unlimited.certificates.collect()) <= (2 * 25 + 5) * 50
    )


def test_single_partition_with_optimality_gap_is_paired_with_optimal_partition(spark):
    pieces_df = make_pieces_df(spark, [21, 23, 27, 30, 32, 34, 35, 37, 41, 41, 43, 47])
    certificates_before = pack(pieces_df, 100, 6, exchanges=0).certificates.collect()
    certificates_after = pack(pieces_df, 100, 6).certificates.collect()
    assert sorted(row.sequences - row.lower_bound for row in certificates_before) == [
        0,
        1,
    ]
    assert sum(row.sequences for row in certificates_after) < sum(
        row.sequences for row in certificates_before
    )


def test_exchanges_do_not_rematerialize_optimal_partitions(spark, monkeypatch):
    materialized_dfs = []

    def settle_spy(df):
        materialized_dfs.append(settle(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("bursar.llm.packing.settle", settle_spy)
    rng = random.Random(1)
    pieces_df = make_pieces_df(spark, [rng.randrange(1, 101) for _ in range(600)])
    baseline = pack(pieces_df, 100, 30, exchanges=0)
    n_above_bound = sum(
        row.sequences > row.lower_bound for row in baseline.certificates.collect()
    )
    n_baseline_rows = sum(df.count() for df in materialized_dfs)
    materialized_dfs.clear()
    packed_rows = pack(pieces_df, 100, 30, exchanges=1).pieces.collect()
    assert 0 < n_above_bound < 15
    assert (
        sum(df.count() for df in materialized_dfs) - n_baseline_rows
        == (n_above_bound + n_above_bound % 2) * 30
    )
    assert sorted(row[:3] for row in packed_rows) == sorted(pieces_df.collect())
    assert count_contiguous_sequences(packed_rows, 100) <= count_contiguous_sequences(
        baseline.pieces.collect(), 100
    )


def test_empty_input_returns_no_sequences(spark):
    packing = pack(training_pieces(make_documents_df(spark, [])), 1024)
    assert packing.sequences().collect() == packing.certificates.collect() == []
