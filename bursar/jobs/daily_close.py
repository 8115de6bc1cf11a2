"""Daily close job: reconcile a day's close against the previous day's and write the reports and wide history CSV."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bursar.books import Books
from bursar.jobs.history import StoredHistory
from bursar.jobs.output import write_report
from bursar.jobs.reconciliation import open_sources, write_comparison
from bursar.operators.corrections import corrections_audit
from bursar.operators.history import normalize_history
from bursar.operators.holdings import build_corrected_holdings
from bursar.operators.runs import build_pair_requests
from bursar.session import materialize, run_concurrently
from bursar.sources.stored import CsvTable


def close_day(
    books: Books, output: str, day: date, history_path: str | None = None
) -> dict[str, DataFrame]:
    """Write the `reconcile` reports for the close of `day` to `<output>/<name>`, and return them keyed by name.

    A close is selected by timestamp, so it may cover part of an epoch or span several. The reports therefore use a
    date key, such as 20250331, in place of the epoch. Both closes are looked up in the snapshot time index, and only
    their epochs and the days between them are read.

    The close is written to the same `StoredHistory` as `reconcile` runs, at `history_path` (default:
    `<output>/history`). The wide-format history is written as CSV to `<output>/closing_history`, then read back and
    returned under the `history` key. If no stored history exists yet, it is seeded from that CSV, which is created
    from `books.history` if missing.
    """
    spark, desk = books.spark, books.desk
    stored_history = StoredHistory(books, history_path or f"{output}/history")
    books = Books.at(spark, stored_history.books)
    open_sources(books, "rewards", "history", "closes")
    closes = {
        int(f"{close_date:%Y%m%d}"): books.closes.of(close_date)
        for close_date in (day, day - timedelta(1))
    }
    epochs = sorted({epoch for close in closes.values() for epoch in close.epochs})
    position_dfs = [books.positions_at_closes(close) for close in closes.values()]
    corrections_df = books.corrections_at(epochs)

    def union_with_date_keys(
        current_df: DataFrame, previous_df: DataFrame
    ) -> DataFrame:
        keyed_dfs = (
            df.withColumn("epoch", lit(date_key).cast("long"))
            for df, date_key in zip((current_df, previous_df), closes)
        )
        return DataFrame.union(*keyed_dfs)

    books.holdings = materialize(
        union_with_date_keys(
            *(build_corrected_holdings(df, corrections_df, desk) for df in position_dfs)
        )
    )
    books.positions, books.requests = union_with_date_keys(
        *position_dfs
    ), build_pair_requests(spark, [tuple(closes)])
    books.calendar = books.account_totals
    open_sources(books, "runs")
    open_sources(books, "run_ledger", "run_quotes")

    def write_history() -> DataFrame:
        csv_table = CsvTable(spark, f"{output}/closing_history")
        if not stored_history.table.exists():
            stored_history.books.history = (
                csv_table.read()
                if csv_table.exists()
                else csv_table.replace(normalize_history(books.history))
            )
        stored_history.close(day)
        return csv_table.replace(stored_history.wide())

    audit_requests_df = build_pair_requests(
        spark, [(epoch, epoch) for epoch in epochs]
    ).withColumn("run_id", lit(1).cast("long"))
    audit_df = corrections_audit(corrections_df, audit_requests_df)
    wide_history_df, reports = run_concurrently(
        spark, write_history, lambda: write_comparison(books, output, audit_df)
    )
    watched_df = stored_history.recent(reports["watch_list"], desk.history_length)
    return reports | {
        "watched_history": write_report(watched_df, output, "watched_history"),
        "history": wide_history_df,
    }
