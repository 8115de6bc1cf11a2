"""Jobs that update, export and rebuild the daily gap history."""

from __future__ import annotations

import calendar
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit

from bursar.books import Books
from bursar.functions.nulls import all_not_null
from bursar.jobs.history_state import (
    SnapshotRequest,
    HistoryState,
    UpdatePlan,
    format_close_name,
)
from bursar.jobs.output import write_report
from bursar.jobs.snapshot_changes import RequestedSnapshots
from bursar.operators.history import (
    build_closing_history,
    get_cells_with_asset_markers,
    find_restated_cells,
    resolve_current_entries,
    normalize_history,
    to_long,
    to_wide,
)
from bursar.operators.runs import build_snapshot_calendar
from bursar.plans.small import (
    broadcast_if_small,
    collect_calendar_rows,
    create_local_table,
)
from bursar.session import materialize
from bursar.sources.csv_files import read_csv, write_csv
from bursar.sources.files import HadoopDirectory
from bursar.sources.schemas import HISTORY_TABLE, conform_to_schema, parse_history_dates
from bursar.sources.stored import Label, PartitionedTable

_CELL_COLUMNS = ("asset", "history_date", "diff_native")


class StoredHistory:
    """The desk's history table at `location`, partitioned by date. Falls back to `books.history` until first written.

    Each update gives the same result as a full recompute of every requested run and close on the current inputs.
    Only snapshots whose rows or corrections changed are reconciled again, and only dates whose cells changed are
    rewritten. A snapshot purged from the inputs keeps its cells. An interrupted update leaves the history
    unchanged, and the next update redoes the work.
    """

    def __init__(self, books: Books, location: str):
        self.books = Books.at(books.spark, books)
        self.table = PartitionedTable(books.spark, location)
        self.books.index = books.index or f"{location}/snapshot_index"

    def dates(self) -> list[date]:
        """Return the known dates in ascending order, including those with no values."""
        return self._state().dates()

    def cells(self) -> DataFrame:
        """Return all cells with a non-null gap."""
        return self.traced_cells().select(*_CELL_COLUMNS)

    def traced_cells(self) -> DataFrame:
        """Return `cells` with their source `snapshot` and `run_id`. Closes have no run, and imports have neither."""
        return _filter_current_cells(self._read(self.dates()))

    def wide(self, length: int | None = None) -> DataFrame:
        """Return the history in wide format, with every known asset, for all dates or the last `length` dates."""
        dates = self.dates()[-length:] if length else self.dates()
        # Cells are already unique, so the pivot does not need an initial shuffle by asset and date.
        return to_wide(
            self._read(dates)
            .filter("current")
            .select(*_CELL_COLUMNS)
            .repartition("asset"),
            dates,
        )

    def recent(self, watched_assets: DataFrame, length: int) -> DataFrame:
        """Return each watched asset's cells for the last `length` dates, including empty cells."""
        dates = self.dates()[-length:]
        date_col = explode(lit(dates).cast("array<date>"))
        cell_keys = (
            watched_assets.select("asset")
            .distinct()
            .withColumn("history_date", date_col)
        )
        return cell_keys.join(
            _filter_current_cells(self._read(dates)).select(*_CELL_COLUMNS),
            cell_keys.columns,
            "left",
        )

    def restated(self) -> DataFrame:
        """Return the cells changed by the last committed update, with their `old_gap`, `new_gap` and new `run_id`."""
        state = self._state()
        old_cells, new_cells = (
            _filter_current_cells(self._read(state.rewritten, before))
            for before in (state.commits, None)
        )
        return find_restated_cells(
            old_cells.filter(_history_date_in(state.rewritten)),
            new_cells.filter(_history_date_in(state.rewritten)),
        )

    def update(self, again: bool = False) -> None:
        """Apply each of `books.requests` once, in ascending `run_id` order, and process all late-arriving data.

        With `again`, the requests are treated as the latest regardless of id, and their rows are compared even if their
        files are unchanged. Use this for manually specified pairs, or after changing how positions are derived.
        """
        requested_runs = sorted(
            collect_calendar_rows(self.books.requests.select("run_id", "epoch_t"))
        )
        requests = [
            SnapshotRequest(str(epoch), run_id, ranked=not again)
            for run_id, epoch in requested_runs
        ]
        self._update(requests, doubted=requests if again else ())

    def close(self, day: date) -> None:
        """Apply the close of `day` as the latest request, and process all late-arriving data."""
        self._update([SnapshotRequest(format_close_name(day))])

    def export(self, output: str) -> None:
        """Write the wide form to `<output>/history_csv`, unless that already holds this revision."""
        self._write_once(
            f"{output}/history_csv",
            lambda: write_csv(self.wide(), output, "history_csv"),
        )

    def list_restated(self, output: str) -> str | None:
        """Write the latest revision's `restated` cells and return the path, or None if no write was needed."""
        state = self._state()
        if not state.rewritten:
            return None
        name = f"restated_cells/revision={state.revision}"
        was_written = self._write_once(
            f"{output}/{name}", lambda: write_report(self.restated(), output, name)
        )
        return f"{output}/{name}" if was_written else None

    def _write_once(self, location: str, write: Callable[[], object]) -> bool:
        """Call `write` unless `location` has a completion marker for this revision. Return whether it was called."""
        folder = HadoopDirectory(self.books.spark, location)
        marker_file = f"_history_{self._state().mark}"
        if needs_write := not folder.exists(marker_file):
            write()
            folder.publish_text(marker_file, "")
        return needs_write

    def _update(
        self,
        incoming_requests: Iterable[SnapshotRequest],
        doubted: Iterable[SnapshotRequest] = (),
    ) -> None:
        old_state = self._state()
        requests = old_state.with_requests(incoming_requests)
        invalidated = {
            name: old_state.versions[name]._replace(files=None)
            for name, *_ in doubted
            if name in old_state.versions
        }
        snapshots = RequestedSnapshots(
            self.books,
            {name for name, *_ in requests},
            {**old_state.versions, **invalidated},
        )
        versions = snapshots.versions
        new_state = replace(
            old_state,
            requests=requests,
            versions=versions,
            admit_new_assets=self.books.desk.admit_new_assets,
        )
        if old_state.commits and new_state == old_state:
            return

        plan = new_state.work_since(old_state)
        entries = self._settled(old_state, new_state, plan, snapshots)
        rewritten_dates = plan.touched
        if old_state.commits and plan.revisited != plan.touched:
            entries = materialize(entries)
            changed_entries = entries.filter(
                all_not_null("history_date") & (col("current") != col("was_current"))
            )
            rewritten_dates |= {
                str(day)
                for (day,) in collect_calendar_rows(
                    changed_entries.select("history_date").distinct()
                )
            }
            entries = entries.filter(
                isnull("history_date") | _history_date_in(rewritten_dates)
            )
        new_state = new_state.after_rewriting(rewritten_dates)
        partitions = [None, *rewritten_dates]
        self.table.replace_partitions(
            entries.drop("was_current"),
            "history_date",
            partitions,
            new_state.commits,
            **new_state.notes(),
        )

    def _settled(
        self,
        old_state: HistoryState,
        new_state: HistoryState,
        plan: UpdatePlan,
        snapshots: RequestedSnapshots,
    ) -> DataFrame:
        """Return the revisited dates' entries and the asset markers, with stale snapshots reconciled again."""
        spark = self.books.spark
        precedences = new_state.offers()
        precedence_df = create_local_table(
            spark,
            [
                (name, date.fromisoformat(precedence.day), *precedence[1:])
                for name, precedence in precedences.items()
            ],
            "snapshot string, history_date date, turn long, run_id long, admitting_turn long",
        )
        snapshot_dates = broadcast_if_small(precedence_df).select(
            "snapshot", "history_date"
        )
        recomputed_gaps = snapshots.gaps(plan.stale & precedences.keys()).join(
            snapshot_dates, "snapshot"
        )

        revisited = [
            (name, name in plan.stale)
            for name, precedence in old_state.offers().items()
            if precedence.day in plan.revisited
        ]
        revisited_df = broadcast_if_small(
            create_local_table(spark, revisited, "revisited string, stale boolean")
        )
        is_superseded = (col("snapshot") == col("revisited")) & (
            col("stale") | isnull("history_date")
        )
        retained_entries = self._read(plan.revisited).join(
            revisited_df, is_superseded, "left_anti"
        )
        entries = retained_entries.selectExpr(
            *_CELL_COLUMNS, "snapshot", "current AS was_current"
        )
        return resolve_current_entries(
            entries.unionByName(recomputed_gaps, allowMissingColumns=True),
            precedence_df.drop("history_date"),
        )

    def _state(self) -> HistoryState:
        if metadata := self.table.notes():
            return HistoryState.from_notes(metadata)
        return HistoryState(
            [str(day) for day in parse_history_dates(self.books.history.columns)]
        )

    def _read(self, dates: Iterable[date | str], before: Label = None) -> DataFrame:
        """Read the entries for `dates` and the asset markers. The result may include other dates."""
        if self.table.exists(before):
            return self.table.read_partitions("history_date", [None, *dates], before)
        imported = get_cells_with_asset_markers(normalize_history(self.books.history))
        return imported.selectExpr(
            "*", "string(null) AS snapshot", "bigint(null) AS run_id", "true AS current"
        )


def _history_date_in(dates: Iterable[str]) -> Column:
    return col("history_date").cast("string").isin(list(dates))


def _filter_current_cells(entries: DataFrame) -> DataFrame:
    return entries.filter(col("current") & all_not_null(*_CELL_COLUMNS)).drop("current")


def load_current_history(books: Books, location: str) -> DataFrame:
    """Return the wide history stored at `location`, or `books.history` if none is stored yet."""
    return StoredHistory(books, location).wide()


def update_history(books: Books, location: str, again: bool = False) -> DataFrame:
    """Apply the requested runs to the history stored at `location`, and return it in wide format."""
    history = StoredHistory(books, location)
    history.update(again)
    return history.wide()


def restate_history(books: Books, output: str, history: str | None = None) -> DataFrame:
    """Update the stored history with newly arrived data, and return the restated cells.

    Each revision's report is written to `<output>/restated_cells/revision=N`. If nothing is new, nothing is written
    and the result is empty. The history is stored at `history`, by default `<output>/history`.
    """
    stored_history = StoredHistory(books, history or f"{output}/history")
    # A previous run may have been interrupted after committing its cells but before writing the report.
    recovered_path = stored_history.list_restated(output)
    stored_history.update()
    report_path = stored_history.list_restated(output) or recovered_path
    return (
        books.spark.read.parquet(report_path)
        if report_path
        else stored_history.restated().limit(0)
    )


def import_history(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Unpivot an exported wide history into `<output>/history_long`, parsing dates from the header."""
    return write_report(
        to_long(conform_to_schema(read_csv(spark, csv_folder), HISTORY_TABLE)),
        output,
        "history_long",
    )


def export_history(wide_df: DataFrame, output: str) -> DataFrame:
    """Write a wide history to `<output>/history_csv`, and return the long table made from that export."""
    write_csv(wide_df, output, "history_csv")
    return import_history(wide_df.sparkSession, f"{output}/history_csv", output)


def rebuild_month(books: Books, output: str, year: int, month: int) -> DataFrame:
    """Rebuild a month of the wide history from the snapshots into `<output>/history_YYYYMM_csv`."""
    dates = [
        date(year, month, day + 1) for day in range(calendar.monthrange(year, month)[1])
    ]
    wide_df = build_closing_history(
        books.holdings, build_snapshot_calendar(books.positions, books.desk), dates
    )
    return write_csv(wide_df, output, f"history_{year:04d}{month:02d}_csv")
