from __future__ import annotations

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from bursar.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    extract_lz78_phrases,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard(fingerprint(col("a")), fingerprint(col("b")))
        ).collect()
    ]


def reference_phrases(text: str) -> set[str]:
    """Return the LZ78 phrases of the text, using the textbook trie-based algorithm."""
    trie, phrases, node = {}, [""], 0
    for character in text:
        if (node, character) in trie:
            node = trie[node, character]
        else:
            trie[node, character] = len(phrases)
            phrases.append(phrases[node] + character)
            node = 0
    return set(phrases[1:])


def jaccard(a: str, b: str) -> float:
    phrases_a = reference_phrases(a)
    phrases_b = reference_phrases(b)
    return len(phrases_a & phrases_b) / len(phrases_a | phrases_b)


def test_fingerprint_matches_smallest_hashes_of_reference_phrases(spark):
    for row in fingerprint_documents(
        make_documents_df(spark, make_edge_case_documents())
    ).collect():
        hashes = sorted(
            {
                xxhash.xxh32_hexdigest(phrase.encode())
                for phrase in reference_phrases(row.text or "")
            }
        )
        assert row.fingerprint == "".join(hashes[:SIGNATURE_SIZE])


def test_each_lz78_phrase_extends_an_earlier_phrase():
    assert extract_lz78_phrases("abaababaab") == {"a", "b", "aa", "ba", "baa"}
    assert extract_lz78_phrases("") == set()


def test_jaccard_estimate_is_exact_for_short_texts(spark):
    pairs = [("abaababaab", "abba"), ("abc", "xyz"), ("𝄞é𝄞é", "𝄞é")]
    assert compute_similarities(spark, pairs) == [jaccard(a, b) for a, b in pairs]
    assert compute_similarities(spark, [(None, ""), (None, "a")]) == [1.0, 0.0]


def test_jaccard_estimate_is_accurate_for_long_texts_without_truncation(spark):
    text = generate_text(1, 20_000)
    other_text = generate_text(2, 20_000).replace("w", "v")
    pairs = [
        (
            text,
            text[: len(text) * quarters // 4]
            + other_text[len(text) * quarters // 4 : len(text)],
        )
        for quarters in range(5)
    ]
    similarities = compute_similarities(spark, pairs)
    assert similarities == pytest.approx([jaccard(a, b) for a, b in pairs], abs=0.09)
    assert similarities == sorted(set(similarities)) and similarities[-1] == 1


def test_identical_edge_case_texts_have_identical_fingerprints(spark):
    fingerprinted_df = fingerprint_documents(
        make_documents_df(spark, make_edge_case_documents()).withColumn(
            "fingerprint", lit(1)
        )
    )
    assert "Exchange" not in get_executed_plan(fingerprinted_df)
    rows = fingerprinted_df.collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == len(make_edge_case_documents())
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})
    assert max(len(row.fingerprint) for row in rows) == 8 * SIGNATURE_SIZE
    assert_extra_columns_preserved(rows)
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
