"""Streaming job that detects overdue quotes from the quote change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from bursar.books import Books
from bursar.functions.nulls import all_not_null
from bursar.functions.quotes import DELETE
from bursar.functions.times import seconds_between
from bursar.sources.stored import SnapshotTable
from bursar.streaming.base import StreamJob

OVERDUE_AFTER_SECONDS = 300

_TIMESTAMP_COLUMNS = ("accepted_at", "executed_at", "removed_at", "changed_at")


class OverdueQuotes(StreamJob):
    """Track quotes that were not executed or removed within five minutes of acceptance.

    State holds the earliest timestamp of each lifecycle event per quote. The current event time is the feed's
    latest `changed_at`, stored under a null id. Each batch evaluates updated quotes and open quotes not yet overdue,
    so a quote can become overdue without an update of its own, and a late change can withdraw that status. `waits`
    stores only overdue quotes and their withdrawals. Wait times for open quotes are computed on read.
    """

    name = "overdue_quotes"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        key_schema = {"rfq_id": "bigint"}
        time_schema = dict.fromkeys(_TIMESTAMP_COLUMNS, "timestamp_ntz")
        self.watched = SnapshotTable(
            books.spark, f"{self.location}/watched", {**key_schema, **time_schema}
        )
        self.waits = self._latest_table(
            "waits", key_schema, {**time_schema, "batch_id": "bigint"}, ["batch_id"]
        )

    def updates(self) -> DataFrame:
        is_delete = col("op") == DELETE
        return (
            self._follow("rfq_changes")
            .withColumn("rfq_id", explode(array("rfq_id", lit(None))))
            .groupBy("rfq_id")
            .agg(
                F.min(when(~is_delete, col("accepted_at"))).alias("accepted_at"),
                F.min(when(~is_delete, col("executed_at"))).alias("executed_at"),
                F.min(when(is_delete, col("changed_at"))).alias("removed_at"),
                F.max("changed_at").alias("changed_at"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_event_time_row = col("rfq_id").isNull()
        previous = self.watched.read(before=batch_id)
        pending = _with_wait_times(previous, previous).filter(
            is_event_time_row | (col("closed_at").isNull() & ~col("overdue"))
        )
        state = (
            pending.select(*previous.columns)
            .unionByName(batch.filter(is_event_time_row | all_not_null("accepted_at")))
            .groupBy("rfq_id")
            .agg(
                *(F.min(name).alias(name) for name in _TIMESTAMP_COLUMNS[:-1]),
                F.max("changed_at").alias("changed_at"),
            )
        )
        state = self.watched.replace(state, batch_id)
        quotes = _with_wait_times(state.filter(~is_event_time_row), state).withColumn(
            "batch_id", lit(batch_id)
        )
        withdrawn = quotes.filter("NOT overdue").join(
            self.waits.read(before=batch_id), "rfq_id", "left_semi"
        )
        self.waits.upsert(quotes.filter("overdue").unionByName(withdrawn), batch_id)

    def current(self) -> DataFrame:
        overdue = _with_wait_times(self.waits.read(), self.watched.read()).filter(
            "overdue"
        )
        return overdue.select(
            "rfq_id", "accepted_at", "closed_at", "waited_seconds", "outcome"
        )


def _with_wait_times(quotes: DataFrame, state: DataFrame) -> DataFrame:
    """Add close time, wait time, outcome and overdue flag. Open quotes are measured to the event time in `state`."""
    closed_at = least("executed_at", "removed_at")
    max_event_time = state.filter("rfq_id IS NULL").agg(F.max("changed_at")).scalar()
    outcome = when(closed_at.isNull(), "open").when(
        closed_at == col("executed_at"), "executed"
    )
    waited_seconds = seconds_between(
        col("accepted_at"), coalesce(closed_at, max_event_time)
    )
    wait_columns = {
        "closed_at": closed_at,
        "waited_seconds": waited_seconds,
        "outcome": outcome.otherwise("removed"),
    }
    return quotes.withColumns(wait_columns).withColumn(
        "overdue", col("waited_seconds") > OVERDUE_AFTER_SECONDS
    )
