"""Streaming jobs that derive each pair's latest price and five-minute OHLC marks from the tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from bursar.books import Books
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import null_to_zero
from bursar.functions.quotes import is_valid_tick
from bursar.functions.times import day_of, time_slot
from bursar.operators.ticks import (
    MARK_SCHEMA,
    combine_marks,
    price_marks,
    tick_reject_reason,
)
from bursar.plans.latest import latest_per_key
from bursar.plans.small import pin, filter_by_values
from bursar.session import run_concurrently
from bursar.sources.schemas import SCHEMAS
from bursar.streaming.base import StreamJob

TICK_ORDER_COLUMNS = ("tick_at", "tick_id")


class PriceStore(StreamJob):
    """Maintain the latest valid tick per pair, using the fallback price until one arrives.

    A late tick never overwrites a newer one.
    """

    name = "price_store"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        value_schema = {
            "price": "double",
            "tick_at": "timestamp_ntz",
            "tick_id": "bigint",
            "origin": "string",
        }
        self.table = self._latest_table(
            "prices", {"pair": "string"}, value_schema, TICK_ORDER_COLUMNS
        )

    def prepare(self) -> None:
        if not self.table.exists():
            origin = when(col("price").isNull(), "unreadable").otherwise("fallback")
            fallback = {
                "price": null_to_zero("price"),
                "origin": origin,
                **dict.fromkeys(TICK_ORDER_COLUMNS, lit(None)),
            }
            self.table.upsert(self.books.prices.withColumns(fallback))

    def updates(self) -> DataFrame:
        valid_ticks = self._follow("price_ticks").filter(is_valid_tick())
        return latest_per_key(
            valid_ticks.select("pair", "price", *TICK_ORDER_COLUMNS),
            ["pair"],
            TICK_ORDER_COLUMNS,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch.withColumn("origin", lit("tick")), batch_id)

    def current(self) -> DataFrame:
        return self.table.read().drop("tick_id")


class PriceMarks(StreamJob):
    """Maintain OHLC prices per pair and five-minute window. Invalid ticks are quarantined in `set_aside`.

    A tick can be redelivered at any time, but always carries its original `received_at`. Each batch is therefore
    deduplicated against stored ticks from the same hours, which avoids holding every tick id in state. `received`
    is partitioned by day, so a batch reads only the partitions for its own days.
    """

    name = "price_marks"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        received_schema = {**SCHEMAS["price_ticks"], "hour": "bigint", "day": "date"}
        self.received = self._table("received", received_schema, partition_by=["day"])
        self.set_aside = self._table(
            "set_aside", {**SCHEMAS["price_ticks"], "reason": "string"}
        )
        self.marks = self._table(
            "marks", MARK_SCHEMA, combine_marks, keys=["pair", "window_start"]
        )

    def updates(self) -> DataFrame:
        time_buckets = {
            "hour": time_slot(col("received_at"), 3600),
            "day": day_of("received_at"),
        }
        return self._follow("price_ticks").withColumns(time_buckets)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_ticks = batch.dropDuplicates(["tick_id"])
        if self.received.exists(before=batch_id):
            hours = pin(batch.select("day", "hour").distinct())
            stored_ticks = filter_by_values(
                self.received.read(before=batch_id),
                "day",
                hours.select("day").distinct(),
            )
            new_ticks = new_ticks.join(
                filter_by_values(stored_ticks, "hour", hours.select("hour")),
                "tick_id",
                "left_anti",
            )
        new_ticks = self.received.upsert(new_ticks, batch_id)
        run_concurrently(
            self.books.spark,
            lambda: self.marks.upsert(price_marks(new_ticks), batch_id),
            lambda: self.set_aside.upsert(
                new_ticks.withColumn("reason", tick_reject_reason()).filter(
                    all_not_null("reason")
                ),
                batch_id,
            ),
        )

    def current(self) -> DataFrame:
        return self.marks.read().select(
            "pair",
            "window_start",
            "ticks",
            col("first_tick.price").alias("first_price"),
            "high_price",
            "low_price",
            col("last_tick.price").alias("last_price"),
        )
