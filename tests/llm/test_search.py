from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bursar.llm import search
from bursar.llm.search import Index
from bursar.llm.wand import Postings, Shard, build_postings
from tests.llm.corpora import (
    Document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)

QUERIES_SCHEMA = "query_id long, text string"


def brute_force_search(documents: list[Document], queries: dict, k: int) -> list[tuple]:
    term_freqs = [Counter(tokenize_words(text)) for _, text, _ in documents]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    results = []
    for query_id, text in queries.items():
        query_terms, hits = set(tokenize_words(text)), []
        for (doc_id, _, _), tf in zip(documents, term_freqs):
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            if score := sum(
                idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                for term in query_terms & tf.keys()
            ):
                hits.append((doc_id, round(score, 6)))
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [(query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return results


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"), [(1 << 25, 1 << 20), (15_000, 900)]
)
def test_ranking_matches_brute_force_for_any_sharding(spark, shard_bytes, block_terms):
    documents = (
        make_documents(
            [generate_text(n, 5 + n % 150) for n in range(900)]
            + [generate_text(0, 5)] * 200
        )[::-1]
        + make_edge_case_documents()
    )
    queries = {n: generate_text(n, 5 + n % 150) for n in range(0, 900, 30)}
    queries |= {
        -1: None,
        -2: "absent",
        -3: "W1",
        -4: "çödé",
        None: "two one",
        9004: make_edge_case_documents()[4][1],
    }
    queries_df = spark.createDataFrame(
        [*queries.items(), (-3, "w1"), (None, "one")], QUERIES_SCHEMA
    )
    hits_df = Index.build(make_documents_df(spark, documents), shard_bytes).search(
        queries_df, 7, block_terms=block_terms
    )
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        brute_force_search(documents, queries, 7)
    )


def test_ranking_matches_brute_force_for_many_queries_with_duplicates(spark):
    documents = make_documents(
        [generate_text(n, 3 + n % 60, vocabulary=300) for n in range(701)]
    )
    queries = {
        n: generate_text(n % 300, 1 + n % 300 % 40, vocabulary=300) for n in range(400)
    }
    hits_df = Index.build(make_documents_df(spark, documents), 30_000).search(
        spark.createDataFrame(queries.items(), QUERIES_SCHEMA), 3
    )
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        brute_force_search(documents, queries, 3)
    )


@given(
    st.integers(1, 400), st.integers(1, 500), st.integers(1, 40), st.integers(0, 10**6)
)
@settings(deadline=None, max_examples=40)
def test_pruning_preserves_top_k_for_any_shard_size(n_docs, vocab_size, k, seed):
    documents = make_documents(
        [
            generate_text(seed + n, 1 + n % 30, vocabulary=vocab_size)
            for n in range(n_docs)
        ]
    )
    query = f"{generate_text(-seed, 1 + seed % 20, vocabulary=vocab_size)} absent"
    postings = build_postings(
        pa.record_batch({"text": [text for _, text, _ in documents]})
    )
    idf = np.log1p((n_docs - postings.sizes + 0.5) / (postings.sizes + 0.5))
    shard = Shard(postings, idf, postings.lengths.mean(), 1.2, 0.75)
    [hits] = shard.top(
        [postings.lists_of(build_postings(pa.record_batch({"text": [query]})).terms)],
        k,
        np.zeros(1),
    )
    actual = sorted(zip(*hits), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert actual == [hit[2:] for hit in brute_force_search(documents, {0: query}, k)]


def test_pruning_skips_full_scoring_for_most_matching_documents():
    documents = make_documents(
        [generate_text(n, 100, vocabulary=50_000) for n in range(3000)]
    )
    postings = build_postings(
        pa.record_batch({"text": [text for _, text, _ in documents]})
    )
    shard = Shard(
        postings,
        np.log1p((3000 - postings.sizes + 0.5) / (postings.sizes + 0.5)),
        100,
        1.2,
        0.75,
    )
    query = generate_text(-5000, 100, vocabulary=50_000)
    posting_list_ids = postings.lists_of(
        build_postings(pa.record_batch({"text": [query]})).terms
    )
    [(doc_ids, _)] = shard.top(
        [posting_list_ids[posting_list_ids >= 0]], 10, np.zeros(1)
    )
    assert set(doc_ids) == {
        doc_id for _, _, doc_id, _ in brute_force_search(documents, {0: query}, 10)
    }
    assert shard.evaluated < 600


def test_shard_below_threshold_skips_per_document_upper_bounds():
    texts = [generate_text(n, 50) for n in range(500)]
    query_terms = build_postings(pa.record_batch({"text": ["w1 w2 rare"]})).terms
    shards = []
    threshold = np.zeros(1)
    for extra_texts in (["w1 w2 rare"] * 3, []):
        postings = build_postings(pa.record_batch({"text": texts + extra_texts}))
        shards.append(Shard(postings, np.log1p(500 / postings.sizes), 50, 1.2, 0.75))
        [hits] = shards[-1].top([postings.lists_of(query_terms)], 3, threshold)
        assert len(hits.docs) == len(extra_texts)
        threshold = hits.scores[:1]
    assert [shard.bounded for shard in shards] == [503, 0]


def test_short_documents_share_blocks_and_long_documents_keep_exact_scores():
    texts = [
        generate_text(n, 2000 if n % 50 == 0 else 10, vocabulary=2000)
        for n in range(1000)
    ]
    documents = make_documents([*texts, "w1 w2 " * 300, "w1 " * 70_000])
    postings = build_postings(
        pa.record_batch({"text": [text for _, text, _ in documents]})
    )
    idf = np.log1p((len(documents) - postings.sizes + 0.5) / (postings.sizes + 0.5))
    shard = Shard(postings, idf, postings.lengths.mean(), 1.2, 0.75)
    queries = dict(
        enumerate(["w1", "w1 w2", *texts[:3], generate_text(-1, 200, vocabulary=2000)])
    )
    posting_list_ids = [
        postings.lists_of(build_postings(pa.record_batch({"text": [query]})).terms)
        for query in queries.values()
    ]
    rankings = (
        sorted(zip(*hits), key=lambda hit: (-hit[1], hit[0]))
        for hits in shard.top(posting_list_ids, 5, np.zeros(6))
    )
    actual = [
        (query_id, rank, *hit)
        for query_id, hits in enumerate(rankings)
        for rank, hit in enumerate(hits[:5], 1)
    ]
    assert actual == brute_force_search(documents, queries, 5)
    assert shard.block_maxima.shape[1] < len(documents) / 5


def test_shard_init_allocates_memory_only_for_queried_posting_lists():
    n_terms = 20_000
    docs_per_term = 100
    n_docs = 10_000
    doc_ids = (
        (
            np.arange(n_terms)[:, None] % docs_per_term
            + np.arange(0, n_docs, docs_per_term)
        )
        .astype(np.int32)
        .ravel()
    )
    postings = Postings(
        np.arange(n_terms),
        np.full(n_terms, docs_per_term),
        doc_ids,
        np.ones_like(doc_ids),
        np.bincount(doc_ids),
    )
    weights = (np.arange(n_terms) % 20 == 0).astype(float)
    tracemalloc.start()
    try:
        shard = Shard(postings, weights, 200, 1.2, 0.75)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    [hits] = shard.top([np.array([0, 100])], 1, np.zeros(1))
    assert hits.docs.tolist() == list(range(0, n_docs, docs_per_term)) and set(
        hits.scores
    ) == {2}
    assert peak_bytes < 4 * len(doc_ids)


def test_each_shard_is_loaded_once_for_a_million_query_terms(spark, monkeypatch):
    original_in_blocks = search._in_blocks
    block_dfs = []

    def in_blocks_spy(*args):
        block_dfs.append(original_in_blocks(*args))
        return block_dfs[-1]

    monkeypatch.setattr(search, "_in_blocks", in_blocks_spy)
    text = " ".join(f"w{n}" for n in range(1000))
    documents = make_documents([text, "w1"])
    queries = dict.fromkeys(range(1100), text)
    hits_df = Index.build(make_documents_df(spark, documents)).search(
        spark.createDataFrame(queries.items(), QUERIES_SCHEMA)
    )
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        brute_force_search(documents, queries, 10)
    )
    assert block_dfs[0].count() == 1


def test_job_count_does_not_scale_with_query_block_count(spark):
    docs_df = make_documents_df(
        spark, make_documents([generate_text(n, 30) for n in range(40)])
    )
    sc = spark.sparkContext
    index, job_counts = Index.build(docs_df), []
    for block_terms in (1 << 20, 100):
        sc.setLocalProperty("spark.jobGroup.id", f"blocks of {block_terms}")
        index.search(
            docs_df.withColumnRenamed("doc_id", "query_id"), block_terms=block_terms
        ).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"blocks of {block_terms}"))
        )
    assert job_counts[1] <= job_counts[0] + 2


def test_document_does_not_match_terms_from_other_documents_in_its_block(spark):
    documents = make_documents(["common"] * 40 + ["other"] * 40)
    hits_df = Index.build(make_documents_df(spark, documents).coalesce(1)).search(
        spark.createDataFrame([(1, "common")], QUERIES_SCHEMA), 60
    )
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        brute_force_search(documents, {1: "common"}, 60)
    )


def test_empty_index_or_queries_return_no_hits(spark):
    queries_df = spark.createDataFrame([(1, "word")], QUERIES_SCHEMA)
    assert Index.build(make_documents_df(spark, [])).search(queries_df).collect() == []
    index = Index.build(
        make_documents_df(spark, make_documents([None, "word"])), shard_bytes=1
    )
    assert index.search(queries_df.limit(0)).collect() == []
    assert [row.doc_id for row in index.search(queries_df).collect()] == [1]
