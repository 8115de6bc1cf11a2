from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bursar.llm.bloom_slices import Signatures
from bursar.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from bursar.llm.signature_blocks import (
    Block,
    BM25Scoring,
    build_block,
    get_document_frequencies,
    split_terms,
)
from bursar.llm.signature_search import TopKCollector, SignatureIndex
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force_search(documents, queries, top_k, k1=8, b=90):
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text, _ in documents
        if (counts := Counter(extract_terms(text)))
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id].update(extract_terms(text))

    def compute_bm25(counts, terms):
        length_norm = 100 - b + b * counts.total() * num_docs // total_terms
        idf_weights = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term, idf in idf_weights.items()
        )

    for query_id, terms in terms_by_query.items():
        ranked = sorted(
            (-compute_bm25(counts, terms & counts.keys()), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:top_k], 1)
            if neg_score
        )


def make_queries_df(spark, queries):
    return spark.createDataFrame(queries, "query_id long, text string")


@pytest.fixture(scope="module")
def stored_block():
    texts = [generate_text(seed, 5 + seed % 400, 50_000) for seed in range(3000)]
    row = build_block(pa.record_batch({"doc_id": range(len(texts)), "text": texts}))
    return row, Block(row, BM25Scoring(len(texts), row["n_terms"]))


def weighted(row, text):
    terms = split_terms(pa.array([text])).vocabulary
    return terms, np.floor(
        1000 * np.log(6002 / (2 * get_document_frequencies(row, terms) + 1))
    ).astype(np.int64)


@pytest.mark.parametrize(
    ("top", "k1", "b", "tile_bytes"), [(10, 8, 90, 1 << 25), (3, 0, 100, 20_000)]
)
def test_broadcast_and_tiled_search_match_brute_force(spark, top, k1, b, tile_bytes):
    duplicate_text = generate_text(7, 30)
    texts = [
        *(generate_text(seed, 1 + seed % 90) for seed in range(400)),
        *[duplicate_text] * 40,
        "Snake_case ÉTÉ été a b 1.5",
    ]
    documents = [
        *reversed(make_documents(texts)),
        *make_edge_case_documents(),
        (None, duplicate_text, "a"),
    ]
    queries = [
        *enumerate(texts[::25]),
        (50, duplicate_text.upper()),
        (51, None),
        (52, ""),
        (53, "unknown ?"),
    ]
    queries += [
        (54, "SNAKE été"),
        (55, generate_text(1, 30_000)),
        (56, "w2"),
        (56, "w9 w2"),
    ]
    queries += [(None, "çödé"), (57, "a b"), (58, "a b")]
    index = SignatureIndex.build(
        make_documents_df(spark, documents), k1, b, block_bytes=20_000
    )
    matches_df = index.search(make_queries_df(spark, queries), top, tile_bytes)
    assert ("CoGroups" in get_executed_plan(matches_df)) == (tile_bytes == 20_000)
    assert_rows(matches_df, brute_force_search(documents, queries, top, k1, b))


def test_term_in_every_document_has_zero_weight_in_large_corpus(spark):
    index = SignatureIndex.build(
        make_documents_df(spark, make_documents(["all"] * 600 + ["all rare"]))
    )
    assert_rows(
        index.search(make_queries_df(spark, [(1, "all"), (2, "all rare")])).select(
            "query_id", "doc_id"
        ),
        [(2, 600)],
    )


@pytest.mark.parametrize(
    ("texts", "queries"),
    [([], [(1, "a")]), ([None, "", "?!"], [(1, "a")]), (["a"], [])],
)
def test_no_matches_without_documents_terms_or_queries(spark, texts, queries):
    assert (
        SignatureIndex.build(make_documents_df(spark, make_documents(texts)))
        .search(make_queries_df(spark, queries))
        .count()
        == 0
    )


def test_signatures_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 4000, np.uint64)
    doc_indices = rng.integers(0, 150, 4000)
    hits = Signatures.build(doc_indices, keys, 150).may_hold(keys)
    assert hits[np.arange(len(keys)), doc_indices].all()
    assert (hits.sum() - len(keys)) / (150 * len(keys)) < 0.01


def test_score_upper_bounds_are_valid_and_prune_most_documents(stored_block):
    row, block = stored_block
    for seed in range(5000, 5020):
        terms, weights = weighted(row, generate_text(seed, seed % 20 * 6 + 10, 50_000))
        scores = block.scores(np.arange(3000), terms, weights)
        assert (block.bounds(terms, weights) >= scores).all()
        collector = TopKCollector(terms, weights, 10)
        collector.challenge(block)
        assert [score for score, _ in collector.matches] == sorted(
            scores, reverse=True
        )[:10]
        assert collector.rescored < 300


def test_benchmark_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_matches(spark, data_dir / "sf0.01"),
        BENCHMARK_MATCHES_SQL,
        data_dir / "sf0.01",
    )
