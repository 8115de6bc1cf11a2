"""Jobs that merge the position feed and the quote change feed into their stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books
from bursar.jobs.output import write_report
from bursar.operators import feeds
from bursar.plans.small import filter_by_values
from bursar.session import run_concurrently
from bursar.sources.stored import EpochTable, UpsertTable


def positions_table(spark: SparkSession, output: str) -> EpochTable:
    """Return the positions table under `output`."""
    return EpochTable(spark, f"{output}/positions")


def quotes_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the quotes table under `output`, which includes tombstones for deleted quotes."""
    return UpsertTable(
        spark,
        f"{output}/quotes",
        feeds.VERSIONED_QUOTE_SCHEMA,
        feeds.newest_versions,
        ["rfq_id"],
    )


def normalize_feed(books: Books, output: str) -> DataFrame:
    """Write and return the position feed as `typed_positions`. Unparseable rows go to `positions_for_review`."""
    feed = books.tables.read("position_feed")
    typed_positions, _ = run_concurrently(
        books.spark,
        lambda: write_report(
            feeds.normalize_positions(feed), output, "typed_positions"
        ),
        lambda: write_report(
            feeds.get_unparseable_rows(feed), output, "positions_for_review"
        ),
    )
    return typed_positions


def merge_positions(books: Books, output: str) -> DataFrame:
    """Merge the position feed into `<output>/positions`, initialized from `books.positions`, and return the table.

    Only epochs present in the feed are rewritten. Invalid rows go to `quarantined_feed`.
    """
    feed = books.tables.read("position_feed")
    table = positions_table(books.spark, output)
    if table.exists():
        stored_positions = filter_by_values(
            table.read(), "epoch", feed.select("epoch").distinct()
        )
    else:
        stored_positions = feeds.to_stored_positions(books.positions)
    run_concurrently(
        books.spark,
        lambda: table.replace_epochs(feeds.merge_position_feed(stored_positions, feed)),
        lambda: write_report(
            feeds.get_invalid_feed_rows(feed), output, "quarantined_feed"
        ),
    )
    return table.read()


def merge_quotes(books: Books, output: str) -> DataFrame:
    """Upsert the change feed into `<output>/quotes`, initialized from `books.quotes`, and return the quotes.

    Only changed quotes are written. The result is the same however the feed is batched or ordered across calls.
    """
    table = quotes_table(books.spark, output)
    changes = feeds.changes_to_versions(books.tables.read("rfq_changes"))
    if not table.exists():
        table.upsert(feeds.to_quote_versions(books.quotes))
    table.upsert(feeds.newest_versions(changes))
    return feeds.drop_deleted_quotes(table.read())
