"""Streaming inventory monitor driven by the quote change feed and the tick feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from bursar.books import Books
from bursar.functions.nulls import all_not_null
from bursar.functions.quotes import DELETE, is_open, is_valid_tick
from bursar.jobs.monitor import Mirrors, MonitorLogs
from bursar.plans.latest import latest_per_key
from bursar.session import run_concurrently
from bursar.sources.files import HadoopDirectory
from bursar.sources.schemas import SCHEMAS, create_empty_df
from bursar.sources.stored import SnapshotTable
from bursar.streaming.base import StreamJob

_KEY_COLUMNS = ("rfq_id", "pair")
_ORDER_COLUMNS = ("tick_at", "version")
_QUOTE_COLUMNS = (
    "base_asset",
    "side",
    "quantity",
    "quote_quantity",
    "accepted_at",
    "executed_at",
)


class InventoryMonitor(StreamJob):
    """Log open inventory risk and check it against the limits in every batch.

    Both feeds share one aggregation that keeps the latest change per quote and the latest tick per pair, so a
    price update alone triggers a batch, and late or duplicate rows have no effect. For closed quotes, state retains
    only the change id. `book` holds just the open quotes and prices, and is fully re-aggregated in each batch.
    """

    name = "inventory_monitor"

    def __init__(self, books: Books, output: str, mirrors: Mirrors = None):
        super().__init__(books, output)
        self.book = SnapshotTable(books.spark, f"{self.location}/book")
        self.risk = SnapshotTable(books.spark, f"{self.location}/risk")
        self.logs = MonitorLogs(books.spark, output, mirrors)

    def updates(self) -> DataFrame:
        open_quote = when((col("op") != DELETE) & is_open(), struct(*_QUOTE_COLUMNS))
        changes = self._follow("rfq_changes").select(
            "rfq_id", col("change_id").alias("version"), open_quote.alias("quote")
        )
        ticks = self._follow("price_ticks").filter(is_valid_tick())
        prices = ticks.select(
            "pair", "tick_at", col("tick_id").alias("version"), "price"
        )
        return latest_per_key(
            changes.unionByName(prices, allowMissingColumns=True),
            _KEY_COLUMNS,
            _ORDER_COLUMNS,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_time = self._pass_time(batch_id)
        entries = self._book_before(batch_id).unionByName(
            batch, allowMissingColumns=True
        )
        book = self.book.replace(
            latest_per_key(entries, _KEY_COLUMNS, _ORDER_COLUMNS), batch_id
        )
        open_quotes = book.filter(all_not_null("quote")).select("rfq_id", "quote.*")
        risk = self.risk.replace(
            self._measure(open_quotes, book.filter(all_not_null("pair"))), batch_id
        )
        run_concurrently(
            self.books.spark,
            lambda: self.logs.log_risk(risk, batch_time),
            lambda: self.logs.log_alerts(risk, batch_time),
        )

    def current(self) -> DataFrame:
        if self.risk.exists():
            return self.risk.read()
        return self._measure(
            self.books.quotes, create_empty_df(self.books.spark, SCHEMAS["prices"])
        )

    def _pass_time(self, batch_id: int) -> datetime:
        """Return the time of the batch's first attempt, persisted so that a replay logs the same timestamp."""
        passes_dir = HadoopDirectory(self.books.spark, f"{self.location}/passes")
        filename = str(batch_id)
        if not passes_dir.exists(filename):
            passes_dir.publish_text(
                filename,
                self.books.spark.sql("SELECT string(localtimestamp())").first()[0],
            )
        return datetime.fromisoformat(passes_dir.read_text(filename))

    def _book_before(self, batch_id: int) -> DataFrame:
        """Return the open quotes and prices before this batch. The first batch starts from stored quotes only."""
        if self.book.exists(before=batch_id):
            return self.book.read(before=batch_id).filter(
                all_not_null("quote") | all_not_null("pair")
            )
        return self.books.quotes.filter(is_open()).select(
            "rfq_id", struct(*_QUOTE_COLUMNS).alias("quote")
        )

    def _measure(self, quotes: DataFrame, prices: DataFrame) -> DataFrame:
        """Compute risk as the batch monitor does, using a new `Books` to pick up limit overrides changed mid-stream."""
        current_books = Books(self.books.tables, self.books.desk)
        current_books.quotes, current_books.prices = quotes, prices
        return current_books.risk
