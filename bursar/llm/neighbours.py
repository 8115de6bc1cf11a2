"""Pair each document with the next one for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, shiftright, struct

from bursar.llm.corpus import doc_id, settle, text_or_empty
from bursar.plans.ordered import Ordering

# A page is a bucket of 2**_PAGE_BITS consecutive ids.
_PAGE_BITS = 6
_PAGE_SORT_COLUMNS = ("doc_id", "text")


def with_next_text(docs: DataFrame, max_page: int = 256) -> DataFrame:
    """Return each row's `doc_id` and `text`, with the following row's text as `next`, wrapping around at the end.

    Rows are ordered by id (nulls last), then by text. Null texts are treated as empty, duplicate rows are adjacent,
    and other columns are ignored. Texts are shuffled only once, into pages of ids. If duplicate or null ids put more
    than `max_page` rows in one page, the texts are sorted into evenly sized blocks instead, with the same result.
    """
    page = coalesce(shiftright("doc_id", _PAGE_BITS), lit(2**63 - 1))
    paged = docs.select(doc_id(), text_or_empty()).withColumn("page", page)
    pages = settle(paged.groupBy("page").count())
    last_page, max_count = pages.agg(F.max("page"), F.max("count")).first()
    paired = (
        _next_text_by_pages(paged, pages, last_page)
        if (max_count or 0) <= max_page
        else _next_text_by_sorting(paged)
    )
    return paired.select(
        *_PAGE_SORT_COLUMNS, coalesce("next", "following").alias("next")
    )


def _next_text_by_pages(
    paged: DataFrame, pages: DataFrame, last_page: int | None
) -> DataFrame:
    """Compute `next` within each page. Only a page's first text is reshuffled, as the previous page's `following`."""
    ordering = Ordering([], ["page"])
    previous_pages = ordering.previous(ordering.split(pages), {"earlier": col("page")})
    links = settle(
        previous_pages.select(
            "page", coalesce("earlier", lit(last_page).cast("long")).alias("earlier")
        )
    )

    by_page = paged.repartition("page")
    first_texts = by_page.groupBy("page").agg(
        F.min(struct(*_PAGE_SORT_COLUMNS))["text"].alias("following")
    )
    boundary_texts = first_texts.join(links, "page").select(
        col("earlier").alias("page"), "following"
    )
    with_next = by_page.withColumn(
        "next",
        lead("text").over(Window.partitionBy("page").orderBy(*_PAGE_SORT_COLUMNS)),
    )
    return with_next.join(boundary_texts, "page", "left")


def _next_text_by_sorting(paged: DataFrame) -> DataFrame:
    ordering = Ordering([], ["page", *_PAGE_SORT_COLUMNS])
    blocks = ordering.split(paged)
    first_text = blocks.orderBy(*ordering.order).limit(1).select("text")
    return (
        ordering.reversed()
        .previous(blocks, {"next": col("text")})
        .withColumn("following", first_text.scalar())
    )
