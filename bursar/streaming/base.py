"""Base class for streaming jobs: startup, checkpoint recovery, and running-total and latest-value tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bursar.books import Books
from bursar.plans.latest import latest_per_key
from bursar.session import STREAM_SETTINGS, set_defaults
from bursar.sources.schemas import Schema
from bursar.sources.stored import CombineFn, UpsertTable
from bursar.streaming.arrivals import get_batch_files

DEFAULT_TRIGGER_INTERVAL = "5 minutes"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `<output>/<name>`.

    Spark replays the last batch after an interruption. Every table commit is labelled with its batch ID, which makes
    replays idempotent. A file with a missing column fails the query before its batch writes anything. Once the file
    is replaced, the query can resume from that batch.
    """

    name: str

    def __init__(self, books: Books, output: str):
        self.books = books
        self.location = f"{output}/{self.name}"
        self._checkpoint = f"{self.location}/checkpoint"
        self._followed: list[str] = []

    def start(self, every: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._writer().trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process the input that has arrived since the last run, stop, and return the `current` result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.current()

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def prepare(self) -> None:
        """Load the job's initial state. Called on every start."""

    def _follow(self, name: str) -> DataFrame:
        """Register an input and return it as a stream. `updates` must request inputs in the order it unions them."""
        if name not in self._followed:
            self._followed.append(name)
        return self.books.tables.stream(name)

    def _check_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        for name, files in zip(
            self._followed,
            get_batch_files(self.books.spark, self._checkpoint, batch_id),
            strict=True,
        ):
            self.books.tables.require_columns(name, files)
        self.apply(batch_df, batch_id)

    def _writer(self) -> DataStreamWriter:
        set_defaults(self.books.spark, STREAM_SETTINGS)
        writer = (
            self.updates()
            .writeStream.outputMode("update")
            .foreachBatch(self._check_and_apply)
        )
        self.prepare()
        return writer.option("checkpointLocation", self._checkpoint)

    def _table(
        self,
        table_name: str,
        schema: Schema,
        combine: CombineFn = lambda df: df,
        **layout,
    ) -> UpsertTable:
        """Return a table under the job's location. By default it is append-only."""
        return UpsertTable(
            self.books.spark, f"{self.location}/{table_name}", schema, combine, **layout
        )

    def _summed_table(
        self, table_name: str, keys: Schema, amounts: Schema
    ) -> UpsertTable:
        """Return a table that sums `amounts` per key across batches."""
        sum_exprs = [F.sum(name).alias(name) for name in amounts]
        return self._table(
            table_name,
            {**keys, **amounts},
            lambda df: df.groupBy(*keys).agg(*sum_exprs),
            keys=list(keys),
        )

    def _latest_table(
        self,
        table_name: str,
        keys: Schema,
        values: Schema,
        order: Sequence[str],
        **layout,
    ) -> UpsertTable:
        """Return a table that keeps the latest row per key, ordered by `order`."""
        deduplicate = partial(latest_per_key, keys=list(keys), order=order)
        return self._table(
            table_name, {**keys, **values}, deduplicate, keys=list(keys), **layout
        )
