from __future__ import annotations

from collections import Counter

import pytest

from bursar.llm.neighbours import with_next_text
from tests.llm.corpora import make_documents_df, make_edge_case_documents


@pytest.mark.parametrize("max_page", [256, 2])
@pytest.mark.parametrize("direction", [1, -1])
def test_next_text_is_unaffected_by_row_order_or_oversized_pages(
    spark, max_page, direction
):
    documents = make_edge_case_documents() + [
        (doc_id, f"text {n % 7}", "a")
        for n in range(30)
        for doc_id in (None, 5, 50 * n)
    ]
    sorted_docs = sorted(
        (doc_id is None, doc_id, text or "") for doc_id, text, _ in documents
    )
    expected = Counter(
        (doc_id, text, next_doc[2])
        for (_, doc_id, text), next_doc in zip(
            sorted_docs, sorted_docs[1:] + sorted_docs[:1]
        )
    )
    assert (
        Counter(
            map(
                tuple,
                with_next_text(
                    make_documents_df(spark, documents[::direction]), max_page
                ).collect(),
            )
        )
        == expected
    )


def test_single_document_wraps_around_and_empty_input_returns_no_rows(spark):
    assert with_next_text(make_documents_df(spark, [(1, "only", "a")])).collect() == [
        (1, "only", "only")
    ]
    assert with_next_text(make_documents_df(spark, [])).collect() == []
