"""A partitioned archive of snapshots, movements and quotes, supporting selective reads by epoch, close or period."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from bursar.books import Books
from bursar.functions.digests import rows_digest
from bursar.functions.numbers import null_to_zero
from bursar.functions.quotes import is_executed
from bursar.functions.times import day_of, timestamp_literal
from bursar.operators.income import filter_funding_fees
from bursar.plans.small import collect_calendar_rows
from bursar.session import run_concurrently
from bursar.sources.file_index import (
    FILE_METADATA_COLUMNS,
    FileIndex,
    with_file_metadata,
)
from bursar.sources.schemas import DATE_COLUMNS, Schema
from bursar.sources.stored import PartitionedTable
from bursar.sources.tables import Source, Tables

UNDATED = "undated"


class _TableLayout(NamedTuple):
    """A table's partition column, its timestamp column, and the amount column used as a fetch's control total."""

    sliced_by: str
    time: str
    amount: str

    def slice_value(self) -> Column:
        return col("epoch") if self.sliced_by == "epoch" else day_of(self.time)

    def slice_name(self) -> Column:
        return coalesce(self.slice_value().cast("string"), lit(UNDATED)).alias(
            "slice_name"
        )


_TABLE_LAYOUTS = {
    "positions": _TableLayout("epoch", "snapshot_ts", "nominal_difference"),
    "ledger_mutations": _TableLayout(
        DATE_COLUMNS["ledger_mutations"], "booked_at", "quantity"
    ),
    "rfqs": _TableLayout(DATE_COLUMNS["rfqs"], "executed_at", "quote_quantity"),
}


class _PartitionedTable(PartitionedTable):
    def as_source(self, extra_schema: Schema) -> Source:
        return Source(
            self._folder / "data",
            extra=extra_schema,
            parts=[self._folder / name for name in self._state().folders],
        )


class Archive:
    """An archive that partitions positions by epoch, movements by booking date and quotes by execution date.

    Raw rows are stored at `location`, including duplicates and NaNs. Undated rows go into a separate partition.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._tables = {
            name: _PartitionedTable(spark, f"{self._location}/{name}")
            for name in _TABLE_LAYOUTS
        }

    def load(self, inputs: Tables, keep_purged: bool = False) -> None:
        """Incrementally sync the archive with `inputs` by overwriting changed partitions.

        Change detection scans only new and replaced files, so the cost of a reload scales with the new data. Reloads
        are idempotent, and newly executed quotes move to their execution date partition. With `keep_purged`,
        partitions older than an input's earliest partition are retained. Each table is updated atomically, and the
        next load completes an interrupted one.
        """
        run_concurrently(
            self._spark,
            *(
                partial(self._load_table, inputs, name, keep_purged)
                for name in _TABLE_LAYOUTS
            ),
        )
        self.books(Books(inputs)).snapshot_times()

    def books(self, base_books: Books) -> Books:
        """Return new `Books` using the archived tables and snapshot index, with other tables from `base_books`."""
        if missing_tables := [
            name for name, table in self._tables.items() if not table.exists()
        ]:
            raise FileNotFoundError(
                f"{self._location} has no archive of {', '.join(missing_tables)}"
            )
        tables = base_books.tables
        index_path = f"{self._location}/snapshot_index"
        sources = {
            name: table.as_source(tables.source(name).extra)
            for name, table in self._tables.items()
        }
        return Books(
            replace(tables, sources={**tables.sources, **sources}),
            base_books.desk,
            index_path,
        )

    def _load_table(self, tables: Tables, name: str, keep_purged: bool) -> None:
        layout = _TABLE_LAYOUTS[name]
        table = self._tables[name]
        source = tables.source(name)

        def compute_file_digests(source_subset: Source) -> DataFrame:
            raw_df = tables.read(name, source_subset, as_delivered=True)
            digest = rows_digest(*raw_df.columns).alias("digest")
            return (
                with_file_metadata(raw_df)
                .groupBy(*FILE_METADATA_COLUMNS, layout.slice_name())
                .agg(digest)
            )

        file_digests_df = FileIndex(
            self._spark, f"{self._location}/{name}_files", compute_file_digests
        ).refresh(source)
        digests = dict(
            collect_calendar_rows(
                file_digests_df.groupBy("slice_name").agg(
                    F.sum("digest").cast("string")
                )
            )
        )
        stored_digests = table.notes().get("digests", {})
        if keep_purged:
            digests = {
                key: digest
                for key, digest in stored_digests.items()
                if _is_older_than_all(key, digests)
            } | digests
        changed_partitions = [
            key
            for key in digests.keys() | stored_digests.keys()
            if digests.get(key) != stored_digests.get(key)
        ]
        if table.exists() and not changed_partitions:
            return
        if source.has_files and stored_digests:
            files_df = (
                file_digests_df.filter(col("slice_name").isin(changed_partitions))
                .select("file")
                .distinct()
            )
            source = source.only_files(
                self._spark, files_df.toArrow()["file"].to_pylist()
            )
        changed_df = tables.read(name, source, as_delivered=True).filter(
            layout.slice_name().isin(changed_partitions)
        )
        partitions_to_replace = [
            None if key == UNDATED else key for key in changed_partitions
        ]
        output_df = changed_df.withColumn(layout.sliced_by, layout.slice_value())
        table.replace_partitions(
            output_df, layout.sliced_by, partitions_to_replace, digests=digests
        )


def fetch_day(books: Books, day: date) -> dict[str, DataFrame]:
    """Return a day's close, the previous close, and the funding fees and trades between them, keyed by table name."""
    current_close, previous_close = (
        books.closes.of(day - timedelta(offset)) for offset in (0, 1)
    )
    start = timestamp_literal(previous_close.time)
    end = timestamp_literal(current_close.time)
    booked_at = col("booked_at")
    period_df = books.spark.range(1).select(
        start.alias("time_t_1"), end.alias("time_t")
    )
    fees_df = filter_funding_fees(books.ledger_during(period_df), books.desk)
    quotes_df = books.quotes_during(period_df)
    return {
        "positions": books.positions_at_closes(current_close, previous_close),
        "ledger_mutations": fees_df.filter((booked_at > start) & (booked_at < end)),
        "rfqs": quotes_df.filter(
            is_executed() & col("executed_at").between(start, end)
        ),
    }


def build_partition_report(books: Books, fetched: dict[str, DataFrame]) -> DataFrame:
    """Report the row count, timestamp range, and count and total of `fetched` rows for each table partition."""

    def summarize_table(name: str) -> DataFrame:
        layout = _TABLE_LAYOUTS[name]
        partition_stats_df = (
            books.tables.read(name)
            .groupBy(layout.slice_name())
            .agg(
                count("*").alias("row_count"),
                F.min(layout.time).alias("first_at"),
                F.max(layout.time).alias("last_at"),
            )
        )
        aggregates = count("*").alias("n"), F.sum(layout.amount).alias("sum")
        fetched_stats_df = fetched[name].groupBy(layout.slice_name()).agg(*aggregates)
        return partition_stats_df.join(fetched_stats_df, "slice_name", "left").select(
            lit(name).alias("source"),
            *partition_stats_df.columns,
            coalesce("n", lit(0)).alias("fetched_rows"),
            null_to_zero(col("sum").cast("double")).alias("fetched_total"),
        )

    return reduce(DataFrame.union, map(summarize_table, _TABLE_LAYOUTS))


def _is_older_than_all(partition: str, digests: dict[str, str]) -> bool:
    """Return whether `partition` is older than every dated partition in `digests`.

    Comparing names by length and then lexicographically orders both epochs and ISO dates correctly.
    """
    dated_partitions = (other for other in digests if other != UNDATED)
    return partition != UNDATED and all(
        (len(partition), partition) < (len(other), other) for other in dated_partitions
    )
