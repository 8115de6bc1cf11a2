from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from bursar.llm.backoff import PartitionConfig, score_documents
from bursar.llm.ngram_tables import NgramTables
from tests.llm.corpora import (
    Document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    tokenize_words,
)


def count_ngrams(text: str | None, order: int) -> Counter:
    words = tokenize_words(text)
    return Counter(
        tuple(words[start : start + n])
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )


def brute_force_scores(
    documents: list[Document], corpus: list[Document] | None, order: int
) -> list[tuple]:
    counts, results = Counter(), []
    for _, text, _ in documents if corpus is None else corpus:
        counts.update(count_ngrams(text, order))
    corpus_word_count = sum(count for ngram, count in counts.items() if len(ngram) == 1)
    for doc_id, text, _ in documents:
        words = tokenize_words(text)
        held_out_counts = count_ngrams(text if corpus is None else "", order)
        unigram_total = max(corpus_word_count - len(words) * (corpus is None), 1)
        score, n_unseen, n_backoffs = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while len(ngram) > 1 and counts[ngram] == held_out_counts[ngram]:
                ngram, n_backoffs, score = (
                    ngram[1:],
                    n_backoffs + 1,
                    score + math.log10(0.4),
                )
            context_count = (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
                if len(ngram) > 1
                else unigram_total
            )
            n_unseen += counts[ngram] == held_out_counts[ngram]
            score += math.log10(
                (counts[ngram] - held_out_counts[ngram] or 0.5) / context_count
            )
        results.append((doc_id, len(words), n_unseen, n_backoffs, round(score, 3)))
    return results


def collect_scores(df) -> Counter:
    return Counter((*row[:4], round(row.log10_score, 3)) for row in df.collect())


def test_sentence_score_matches_hand_calculation(spark):
    corpus = make_documents_df(
        spark, make_documents(["the cat sat", "the cat ran", "a dog sat down"])
    )
    row = score_documents(
        make_documents_df(spark, make_documents(["The cat sat down, Bob!"])), corpus
    ).first()
    expected = (2 / 10) * (2 / 2) * (1 / 2) * (0.4 * 1 / 2) * (0.4 * 0.4 * 0.5 / 10)
    assert (row.n_words, row.n_unseen, row.n_backoffs) == (5, 1, 3)
    assert (row.log10_score, row.perplexity) == pytest.approx(
        (math.log10(expected), expected ** (-1 / 5))
    )


def test_leave_one_out_scores_match_brute_force_on_edge_cases(spark):
    documents = make_edge_case_documents() + make_documents(
        [generate_text(n, n) for n in range(40)]
    )
    assert collect_scores(
        score_documents(make_documents_df(spark, documents))
    ) == Counter(brute_force_scores(documents, None, 3))


def test_scores_are_unchanged_by_small_blocks_and_multi_stage_fan_out(spark):
    documents = make_documents(
        [generate_text(n, 80, vocabulary=200) for n in range(60)] + [None] * 40
    )
    corpus = make_documents(
        [generate_text(n, 80, vocabulary=200) for n in range(50, 120)]
    )
    config = PartitionConfig(block_bytes=2000, partition_grams=200, fan_out_bits=2)
    scored = score_documents(
        make_documents_df(spark, documents),
        make_documents_df(spark, corpus),
        order=2,
        layout=config,
    )
    assert collect_scores(scored) == Counter(brute_force_scores(documents, corpus, 2))


def test_each_block_is_scored_in_a_separate_partition(spark):
    scored = score_documents(
        make_documents_df(
            spark, make_documents([generate_text(n, 80) for n in range(12)])
        ),
        order=1,
        layout=PartitionConfig(1),
    )
    assert sorted(
        row[0] for row in scored.select(spark_partition_id()).collect()
    ) == list(range(12))


def test_persisted_ngram_tables_score_another_corpus_via_join(spark, output):
    corpus = (
        make_documents([generate_text(n, 80, vocabulary=200) for n in range(50, 120)])
        + make_edge_case_documents()[:4] * 2
    )
    documents = (
        make_documents([generate_text(n, n, vocabulary=200) for n in range(60)])
        + make_edge_case_documents()
    )
    NgramTables.count(make_documents_df(spark, corpus), 4).write(output)
    tables = NgramTables.read(spark, output)
    counts = sum((count_ngrams(text, 4) for _, text, _ in corpus), Counter())
    stored_counts = (
        tables.rows.filter("order > 0 AND count > 0").select("order", "count").collect()
    )
    assert Counter(map(tuple, stored_counts)) == Counter(
        (len(ngram), count) for ngram, count in counts.items()
    )
    scored = tables.score(make_documents_df(spark, documents))
    assert "Join" in get_executed_plan(scored)
    assert collect_scores(scored) == Counter(brute_force_scores(documents, corpus, 4))


def test_empty_ngram_tables_treat_all_words_as_unseen(spark):
    tables = NgramTables.count(make_documents_df(spark, []), 2)
    documents = make_documents([None, "two words"])
    assert collect_scores(tables.score(make_documents_df(spark, documents))) == Counter(
        brute_force_scores(documents, [], 2)
    )
    assert tables.score(make_documents_df(spark, [])).collect() == []


def test_score_documents_handles_empty_inputs(spark):
    assert score_documents(make_documents_df(spark, [])).collect() == []
    rows = sorted(
        score_documents(
            make_documents_df(spark, make_documents([None, "word"])),
            make_documents_df(spark, []),
            order=1,
        ).collect()
    )
    assert [(row.n_unseen, row.perplexity) for row in rows] == [
        (0, None),
        (1, pytest.approx(2)),
    ]
