from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from bursar.llm.lines import drop_common_lines
from bursar.llm.queries import COMMON_LINES_SQL, common_lines
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)

BOILERPLATE_LINE = "All rights reserved, here and everywhere else."


def brute_force_line_dedup(documents, min_chars, min_documents):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, _ in documents:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text, _ in documents:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


def run_line_dedup(spark, documents, *thresholds):
    rows = drop_common_lines(make_documents_df(spark, documents), *thresholds).collect()
    assert_extra_columns_preserved(rows)
    return Counter((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)


@pytest.mark.parametrize(("min_chars", "min_documents"), [(40, 5), (0, 2), (12, 9)])
def test_line_dedup_matches_brute_force(spark, min_chars, min_documents):
    rng = random.Random(min_chars)
    line_pool = [
        "",
        BOILERPLATE_LINE,
        "É" * 40,
        "é" * 40,
        "𝄞" * 39,
        f" {BOILERPLATE_LINE}",
        *(generate_text(n, n % 14) for n in range(60)),
    ]
    formatters = (str, str, str.upper, " \t{}\x0b\x0c\r".format)
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n % 12))
        for n in range(70)
    ]
    documents = [
        *make_documents(texts),
        *make_edge_case_documents(),
        (None, texts[11], "a"),
        *[(5, texts[23], "a")] * 6,
    ]
    expected = Counter(brute_force_line_dedup(documents, min_chars, min_documents))
    assert any(n_dropped for *_, n_dropped in expected)
    assert run_line_dedup(spark, documents, min_chars, min_documents) == expected


def test_line_in_five_documents_is_dropped_from_all_but_the_last(spark):
    texts = [
        f"own\n{BOILERPLATE_LINE}\n",
        BOILERPLATE_LINE.upper(),
        f" {BOILERPLATE_LINE}\r\nown",
        BOILERPLATE_LINE,
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    ]
    assert not any(
        n_dropped
        for *_, n_dropped in run_line_dedup(spark, make_documents(texts[1:]) * 2)
    )
    expected = [
        (0, "own\n", 3, 1),
        (1, "", 1, 1),
        (2, "own", 2, 1),
        (3, "", 1, 1),
        (4, texts[4], 2, 0),
    ]
    assert run_line_dedup(spark, make_documents(texts)) == Counter(expected)


def test_drops_many_lines_from_a_single_document(spark):
    long_text = "\n".join(f"{BOILERPLATE_LINE}\n{number}" for number in range(150_000))
    result = run_line_dedup(spark, make_documents([long_text, *[BOILERPLATE_LINE] * 4]))
    assert (0, "\n".join(map(str, range(150_000))), 300_000, 150_000) in result


def test_handles_empty_input_and_overwrites_existing_count_columns(spark):
    first_pass_df = drop_common_lines(make_documents_df(spark, []))
    second_pass_df = drop_common_lines(first_pass_df)
    assert (
        second_pass_df.columns == first_pass_df.columns and second_pass_df.count() == 0
    )


def test_report_matches_sql_and_uses_no_python_worker(spark, data_dir):
    report_df = common_lines(spark, data_dir / "sf0.01")
    assert not re.search("Python|InArrow|InPandas", get_executed_plan(report_df))
    assert report_df.where("n_dropped > 0").count() > 0
    assert_matches_sql(report_df, COMMON_LINES_SQL, data_dir / "sf0.01")
