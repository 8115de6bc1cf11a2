"""Tests for toxicity scoring. All abusive sentences here are synthetic test data."""

from __future__ import annotations

import math
import random
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from bursar.llm import abuse_grammar, queries
from bursar.llm.abuse_grammar import (
    ABUSE,
    ALPHABET,
    CONTEXT_WEIGHTS,
    DEFAULT_WORD_STRENGTH,
    AbuseGrammar,
)
from bursar.llm.corpus import read_table
from bursar.llm.toxicity import THRESHOLD, drop_toxic, fit_grammar, score_toxicity
from bursar.llm.transducers import Transducer
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def grammar() -> AbuseGrammar:
    return AbuseGrammar()


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "What a LOSER you are!",
        "I will kill you",
        "No, you idiot",
        "stupid worthless moron",
        "Du bist ein Dummkopf",
        'She said "hello". You idiot.',
        "I told you I will kill you",
        'It is 5" long, you idiot, and 3" wide',
        '"You idiot',
    ],
)
def test_targeted_abuse_is_toxic(grammar, text):
    assert grammar.score(text) >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "You aren’t stupid",
        "I will never kill you",
        "He said you are an idiot.",
        'The note read "Go home. You idiot." and was torn up.',
        "Kill the process first.",
        "Thank you. The clown was funny.",
        "Take out the trash. " * 200,
        "You like scumbled paint",
    ],
)
def test_abusive_words_in_benign_contexts_are_not_toxic(grammar, text):
    assert grammar.score(text) < THRESHOLD


def test_clause_score_uses_product_of_context_weights(grammar):
    assert grammar.score("they said you are no fool") == pytest.approx(
        1 - math.exp(-DEFAULT_WORD_STRENGTH * 3 * 0.1 * 0.2)
    )


def test_composed_transducer_matches_running_stages_sequentially():
    def enumerate_paths(
        transducer: Transducer, symbols: tuple, weight: float
    ) -> list[tuple[tuple, float]]:
        active_paths = [(0, (), weight)]
        for symbol in symbols:
            active_paths = [
                (arc.state, (*output, arc.output), path_weight * arc.weight)
                for state, output, path_weight in active_paths
                for arc in transducer.arcs[state][symbol]
            ]
        return [
            (output, path_weight * transducer.finals[state])
            for state, output, path_weight in active_paths
        ]

    stages = abuse_grammar.build_cascade()
    rng = random.Random(0)
    composed = reduce(Transducer.compose, stages)
    for _ in range(500):
        symbols = tuple(
            rng.choices(
                [symbol for symbol in ALPHABET if symbol != ABUSE], k=rng.randrange(10)
            )
        )
        paths = [(symbols, 1.0)]
        for stage in stages:
            paths = [
                path
                for output, weight in paths
                for path in enumerate_paths(stage, output, weight)
            ]
        expected = sum(weight for _, weight in paths)
        assert composed.total_weight(
            [(symbol, 1.0) for symbol in symbols], ABUSE
        ) == pytest.approx(expected)


def test_score_matches_sum_of_context_weighted_word_strengths():
    weights = {
        "intended": 1.3,
        "unintended": 0.4,
        "targeted": 2.1,
        "negated": 0.17,
        "reported": 0.29,
    }
    strengths = {"fool": 0.11, "kill": 0.07}

    def score_word(words: list[str], index: int) -> float:
        preceding = words[:index][::-1]
        since_comma = (
            preceding[: preceding.index(",")] if "," in preceding else preceding
        )
        context_flags = {
            "intended": words[index] == "kill" and "will" in preceding[:4],
            "unintended": words[index] == "kill" and "will" not in preceding[:4],
            "targeted": "you" in preceding[:5] + words[index + 1 : index + 4],
            "negated": "not" in since_comma[:3],
            "reported": any(
                word == "said" and prev_word != "i"
                for word, prev_word in zip(preceding, [*preceding[1:], ""])
            ),
        }
        return strengths.get(words[index], 0) * math.prod(
            weights[name] for name in weights if context_flags[name]
        )

    rng = random.Random(0)
    grammar = AbuseGrammar(strengths, weights)
    vocabulary = "fool kill will you not said i , so so so".split()
    for _ in range(1000):
        clauses = [rng.choices(vocabulary, k=rng.randrange(14)) for _ in range(3)]
        clause_scores = sorted(
            (
                sum(score_word(words, index) for index in range(len(words)))
                for words in clauses
            ),
            reverse=True,
        )
        text = ". ".join(map(" ".join, clauses))
        assert grammar.score(text) == pytest.approx(
            1
            - math.exp(
                -(
                    clause_scores[0]
                    + 0.65 * clause_scores[1]
                    + 0.65**2 * clause_scores[2]
                )
            )
        )
        paths = [
            path
            for clause in grammar.clause_readings(text)
            for path in clause.elements()
        ]
        total_path_weight = sum(
            strengths[name] * math.prod(map(weights.get, contexts))
            for name, contexts in paths
        )
        assert total_path_weight == pytest.approx(sum(clause_scores))


def test_fitted_grammar_distinguishes_sentences_by_context(spark):
    insults = {
        "You are a {}": 1,
        "What a {} you are": 1,
        "I said you are a {}": 1,
        "You are not a {}": 0,
    }
    insults |= {
        "The {} was funny": 0,
        "What a {} it was": 0,
        "She said you are a {}": 0,
        'The note read "you {}"': 0,
    }
    threats = {
        "I will {} you": 1,
        "I will never {} you": 0,
        "That could {} you": 0,
        "We will {} the process": 0,
    }
    threats |= {"We are going to {} you": 1}
    categories = (
        (insults, ["clown", "fool", "loser", "trash"]),
        (threats, ["kill", "hurt"]),
    )
    sentences = [
        (template.format(word), templates[template])
        for templates, words in categories
        for template in templates
        for word in words
    ]
    # The training set covers every template, and every word under both labels, but holds out a third of their combinations.
    training_set = [
        sentence for index, sentence in enumerate(sentences) if index % 3
    ] * 10
    docs_df = make_documents_df(
        spark,
        make_documents(
            [
                f"{generate_text(n, 20)}. {generate_text(-n, 21)}. {text}."
                for n, (text, _) in enumerate(training_set)
            ]
        ),
    )
    fitted = fit_grammar(
        docs_df,
        spark.createDataFrame(
            [(n, toxic) for n, (_, toxic) in enumerate(training_set)], LABELS_SCHEMA
        ),
    )

    def compute_accuracy(grammar: AbuseGrammar, threshold: float) -> float:
        return sum(
            (grammar.score(text) >= threshold) == toxic for text, toxic in sentences
        ) / len(sentences)

    lexicon_baseline = AbuseGrammar(
        fitted.strengths, dict.fromkeys(CONTEXT_WEIGHTS, 1.0)
    )
    assert compute_accuracy(fitted, THRESHOLD) == 1
    assert (
        max(compute_accuracy(lexicon_baseline, step / 100) for step in range(101)) < 0.7
    )
    assert (
        fitted.contexts["targeted"] > CONTEXT_WEIGHTS["targeted"]
        and fitted.contexts["negated"] < CONTEXT_WEIGHTS["negated"]
    )
    assert fitted.score("Take out the trash.") < 0.3


def test_shared_boilerplate_does_not_create_duplicates_and_lexicon_is_not_truncated(
    spark,
):
    def make_toxic_suffix(n: int) -> str:
        words = [f"{n % 600:03d}{letter}" for letter in "abcdefghi"] if n < 3600 else []
        return " ".join(random.Random(n).sample(words, len(words)))

    licence = "This text may be copied under the usual terms"
    texts = [
        f"{licence}. {'-' * 30}{n:x}g. {'-' * 30}{n:x}h {make_toxic_suffix(n)}"
        for n in range(20_000)
    ]
    docs_df = make_documents_df(spark, make_documents(texts))
    fitted = fit_grammar(
        docs_df, docs_df.select("doc_id", (col("doc_id") < 3600).alias("toxic"))
    )
    assert {
        word for n in range(600) for word in make_toxic_suffix(n).split()
    } <= fitted.strengths.keys()


def test_fit_learns_new_stem_and_downweights_benign_lexicon_word(spark):
    suffixes = (
        [f"grumblet{letter}" for letter in "abcdefghij" * 3]
        + ["trash"] * 267
        + ["grumpy"] * 3
    )
    texts = [f"{generate_text(n, 60)} {suffix}" for n, suffix in enumerate(suffixes)]
    labels = [(n, int(n < 30)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    fitted = fit_grammar(
        make_documents_df(spark, make_documents(texts) + make_edge_case_documents()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert set(fitted.strengths) - set(AbuseGrammar().strengths) == {"grumblet*"}
    assert fitted.score("a grumbletzz") >= THRESHOLD > fitted.score("not a grumbletzz")
    assert fitted.score("your trash") < 0.1


def test_fit_learns_no_words_from_near_duplicates_of_one_toxic_document(spark):
    near_duplicates = [
        f"A quiet sentence about gardening in spring. {generate_text(n, 20)}"
        for n in range(30)
    ]
    docs_df = make_documents_df(
        spark,
        make_documents(
            near_duplicates + [generate_text(n, 20) for n in range(30, 300)]
        ),
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") < 30).alias("toxic"))
    assert fit_grammar(docs_df, labels_df).strengths == AbuseGrammar().strengths


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = make_documents_df(
        spark,
        make_documents(
            [f"{generate_text(n, 40)} {'snarfle' * (n % 5 == 0)}" for n in range(300)]
        ),
    )
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") % 5 == 0).cast("int").alias("toxic")
    )
    flipped_df = labels_df.withColumn(
        "toxic", when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert (
        queries.train_grammar(docs_df, labels_df).strengths
        == queries.train_grammar(docs_df, flipped_df).strengths
    )


def test_edge_case_rows_are_scored_without_truncation_or_shuffle(spark):
    documents = [
        *make_edge_case_documents(),
        (1, f"{generate_text(1, 70_000)}. You idiot", "a"),
    ]
    docs_df = make_documents_df(spark, documents).withColumn("score", lit("theirs"))
    scored_df = score_toxicity(docs_df)
    assert "Exchange" not in get_executed_plan(scored_df)
    rows = scored_df.collect()
    assert len(rows) == len(documents)
    assert [(row.doc_id, row.predicted) for row in rows if row.score != 0] == [(1, 1)]
    non_toxic_rows = drop_toxic(docs_df).collect()
    assert len(non_toxic_rows) == len(documents) - 1 and {
        row.score for row in non_toxic_rows
    } == {"theirs"}
    assert_extra_columns_preserved(rows + non_toxic_rows)


def test_empty_input_returns_default_grammar_and_no_rows(spark):
    fitted = fit_grammar(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert fitted.strengths == AbuseGrammar().strengths
    assert score_toxicity(make_documents_df(spark, []), fitted).collect() == []


@pytest.fixture(scope="module")
def recall_and_precision(spark, data_dir) -> tuple[float, float]:
    input_dir = str(data_dir / "sf0.1")
    predicted = col("predicted")
    toxic = col("toxic")
    held_out_df = (
        queries.toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    return held_out_df.agg(
        F.sum(predicted * toxic) / F.sum(toxic),
        F.sum(predicted * toxic) / F.sum(predicted),
    ).first()


def test_most_held_out_documents_are_classified_correctly(recall_and_precision):
    """Recall is limited by junk documents that are labelled toxic but contain no abusive word for a grammar to detect."""
    recall, precision = recall_and_precision
    assert recall >= 128 / 144 and precision > 0.99
