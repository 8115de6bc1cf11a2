"""Automatic change detection for the history's snapshots, without scanning unchanged ones.

File metadata identifies snapshots that may have changed. Only those are read, and a row digest confirms whether they
did. Compacting or copying the inputs therefore costs one scan and triggers no reconciliation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, every, isnull, when

from bursar.books import Books
from bursar.functions.digests import rows_digest
from bursar.functions.nulls import all_not_null
from bursar.functions.times import day_of
from bursar.jobs.history_state import SnapshotVersion, parse_close_date
from bursar.operators.holdings import HOLDING_KEY, build_corrected_holdings
from bursar.operators.snapshots import DailyClose, DailyCloseIndex
from bursar.plans.small import (
    broadcast_if_small,
    collect_calendar_rows,
    is_in_ids,
    create_local_table,
)
from bursar.session import run_concurrently

_RECONCILED_COLUMNS = (*HOLDING_KEY, "current_quantity", "global_desired_quantity")


class RequestedSnapshots:
    """The named snapshots in the current inputs. Each covers a set of epochs, optionally at a single timestamp.

    Attributes:
        versions: The current version of each snapshot. Rows are read only if the files differ from `known_versions`.
            A snapshot with no remaining rows is treated as purged rather than retracted, and keeps its known version.
    """

    def __init__(
        self,
        books: Books,
        names: Collection[str],
        known_versions: Mapping[str, SnapshotVersion],
    ):
        self._desk = books.desk
        # List files before reading rows, so a file that arrives in between is detected as new by the next update.
        snapshot_times = self._locate(books, names)
        self._corrections = books.corrections_at(self._epochs(names)).filter(
            all_not_null("difference_native")
        )
        epoch_file_digests, epoch_correction_digests = run_concurrently(
            books.spark,
            lambda: _collect_epoch_digests(
                snapshot_times,
                when(
                    every(all_not_null("stamp")),
                    rows_digest("stamp", "rows", "last_at"),
                ),
            ),
            lambda: _collect_epoch_digests(
                self._corrections,
                rows_digest("correction_id", "asset", "difference_native"),
            ),
        )
        file_digests = {
            name: self._digest(name, epoch_file_digests)
            for name in names
            if self._is_there(name, epoch_file_digests, known_versions.get(name))
        }
        correction_digests = {
            name: self._digest(name, epoch_correction_digests) for name in file_digests
        }
        files_unchanged = {
            name
            for name, version in known_versions.items()
            if version.files and version.files == file_digests.get(name)
        }
        up_to_date = {
            name
            for name in files_unchanged
            if known_versions[name].corrections == correction_digests[name]
        }

        self._positions = books.positions_at(
            self._epochs(file_digests.keys() - up_to_date)
        )
        summaries = {
            name: (known_versions[name].rows, known_versions[name].day)
            for name in files_unchanged
        } | self._read(file_digests.keys() - files_unchanged)
        self.versions = {
            name: known_versions.get(name, SnapshotVersion(None, None, "", None))
            for name in names
        }
        for name, (content_digest, day) in summaries.items():
            self.versions[name] = SnapshotVersion(
                file_digests[name], content_digest, correction_digests[name], day
            )

    def gaps(self, names: Collection[str]) -> DataFrame:
        """Reconcile the named changed snapshots into each asset's max corrected gap `(snapshot, asset, diff_native)`."""
        epoch_filter = is_in_ids("epoch", self._epochs(names))
        holdings = build_corrected_holdings(
            self._positions.filter(epoch_filter),
            self._corrections.filter(epoch_filter),
            self._desk,
        )
        return (
            self._named(holdings, names)
            .groupBy("snapshot", "asset")
            .agg(F.max("diff_native").alias("diff_native"))
        )

    def _locate(self, books: Books, names: Collection[str]) -> DataFrame:
        """Resolve each snapshot's epochs and timestamp, and return the `snapshot_times` that cover them."""
        close_dates = {name: day for name in names if (day := parse_close_date(name))}
        self._spans = {
            name: DailyClose(None, [int(name)])
            for name in names
            if name not in close_dates
        }
        if not close_dates:
            return books.snapshot_times(self._epochs(names))
        # Epochs cannot be pruned here, because any of them may contain the latest row before a close.
        snapshot_times = books.snapshot_times()
        close_index = DailyCloseIndex(snapshot_times, books.desk)
        self._spans |= {name: close_index.of(day) for name, day in close_dates.items()}
        return snapshot_times

    def _is_there(
        self,
        name: str,
        available_epochs: Collection[int],
        known_version: SnapshotVersion | None,
    ) -> bool:
        """Return whether a snapshot has rows. A purged day's close falls back to an earlier day and does not count."""
        close_time, snapshot_epochs = self._spans[name]
        is_fallback = (
            close_time
            and known_version
            and known_version.day
            and str(close_time.date()) < known_version.day
        )
        return (
            any(epoch in available_epochs for epoch in snapshot_epochs)
            and not is_fallback
        )

    def _read(self, names: Collection[str]) -> dict[str, tuple[str, str | None]]:
        """Return each snapshot's row digest and date. The date is None if it has no holdings."""
        if not names:
            return {}
        date_col = when(
            bool_or(all_not_null(*HOLDING_KEY)), day_of(F.min("snapshot_ts"))
        )
        positions = self._named(
            self._positions.filter(is_in_ids("epoch", self._epochs(names))), names
        )
        summary = positions.groupBy("snapshot").agg(
            rows_digest(*_RECONCILED_COLUMNS).cast("string"), date_col.cast("string")
        )
        return {
            name: (digest, day) for name, digest, day in collect_calendar_rows(summary)
        }

    def _named(self, df: DataFrame, names: Collection[str]) -> DataFrame:
        """Join rows to the named snapshots by epoch and timestamp, returning one row per matching `snapshot`."""
        spans = ((name, self._spans[name]) for name in names)
        lookup_rows = [
            (name, epoch, span.time and span.time.isoformat())
            for name, span in spans
            for epoch in span.epochs
        ]
        lookup_df = create_local_table(
            df.sparkSession, lookup_rows, "snapshot string, epoch long, only_at string"
        )
        matches_timestamp = col("snapshot_ts") == col("only_at").cast("timestamp_ntz")
        return df.join(broadcast_if_small(lookup_df), "epoch").filter(
            isnull("only_at") | matches_timestamp
        )

    def _epochs(self, names: Collection[str]) -> list[int]:
        return sorted({epoch for name in names for epoch in self._spans[name].epochs})

    def _digest(
        self, name: str, digests_by_epoch: Mapping[int, str | None]
    ) -> str | None:
        """Combine a snapshot's epoch digests into one short digest. Return None if any of them is None."""
        span = self._spans[name]
        parts = [digests_by_epoch.get(epoch, "") for epoch in span.epochs]
        return (
            None
            if None in parts
            else hashlib.sha256(f"{span.time} {parts}".encode()).hexdigest()[:20]
        )


def _collect_epoch_digests(df: DataFrame, digest: Column) -> dict[int, str | None]:
    return dict(collect_calendar_rows(df.groupBy("epoch").agg(digest.cast("string"))))
