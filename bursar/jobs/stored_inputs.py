"""Expose tables maintained by upstream jobs as inputs to downstream jobs."""

from __future__ import annotations

from pyspark.sql.functions import col

from bursar.books import Books
from bursar.jobs.feeds import positions_table, quotes_table
from bursar.operators.feeds import drop_deleted_quotes
from bursar.sources.schemas import SCHEMAS
from bursar.streaming.prices import PriceStore


def with_stored_inputs(books: Books, folder: str) -> Books:
    """Return a new `Books` using the merged positions, merged quotes and price store under `folder`, if present."""
    updated_books = Books(books.tables, books.desk, books.index)
    positions = positions_table(books.spark, folder)
    quotes = quotes_table(books.spark, folder)
    prices = PriceStore(books, folder).table
    if positions.exists():
        updated_books.positions = positions.read().select(*SCHEMAS["positions"])
    if quotes.exists():
        updated_books.quotes = drop_deleted_quotes(quotes.read())
    if prices.exists():
        updated_books.prices = (
            prices.read()
            .filter(col("origin") != "unreadable")
            .select(*SCHEMAS["prices"])
        )
    return updated_books
