"""Reconciliation job that turns raw snapshots into reports, an updated history and the watch list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from bursar.books import Books
from bursar.jobs.history import StoredHistory
from bursar.jobs.output import write_report
from bursar.operators import attribution, breaks, flows, income
from bursar.operators.corrections import corrections_audit
from bursar.session import materialize, run_concurrently


def reconcile(
    books: Books,
    output: str,
    history: str | None = None,
    again: bool = False,
    export_history: bool = True,
) -> dict[str, DataFrame]:
    """Reconcile the requested snapshot pairs and write each report to `<output>/<name>`.

    The pairs come from `books.requests`, and the threshold and history length from `books.desk`. Returns the
    written reports by name. Only the epochs and days of those pairs are read. The reports scan them twice,
    regardless of the number of runs: once at asset level and once at account level.

    The `StoredHistory` is at `history`, by default `<output>/history`, and `again` is passed to its `update`. With
    `export_history` it is also written as wide CSV to `<output>/history_csv`, if it has changed since the last export.
    """
    books = Books.at(books.spark, books)
    spark = books.spark
    open_sources(books, "compared_epochs", "rewards", "history")
    open_sources(books, "compared_positions", "compared_corrections")
    stored_history = StoredHistory(books, history or f"{output}/history")

    def resolve_runs() -> None:
        books.calendar = books.account_totals
        open_sources(books, "runs")
        open_sources(books, "run_ledger", "run_quotes")

    def write_history() -> None:
        stored_history.update(again)
        if export_history:
            stored_history.export(output)

    def write_reports() -> dict[str, DataFrame]:
        books.flows = materialize(books.flows)
        return write_comparison(
            books, output, corrections_audit(books.compared_corrections, books.requests)
        )

    holdings = books.compared_holdings.drop("comments")
    _, books.compared_holdings = run_concurrently(
        spark, resolve_runs, lambda: materialize(holdings)
    )
    _, reports = run_concurrently(spark, write_history, write_reports)
    watched_history = stored_history.recent(
        reports["watch_list"], books.desk.history_length
    )
    return reports | {
        "watched_history": write_report(watched_history, output, "watched_history")
    }


def open_sources(books: Books, *names: str) -> None:
    """Initialize the named attributes concurrently, so a missing column fails the job before any report is written."""
    run_concurrently(books.spark, *(partial(getattr, books, name) for name in names))


def write_comparison(
    books: Books, output: str, audit: DataFrame
) -> dict[str, DataFrame]:
    """Write `audit` and every report comparing the start and end snapshots of `books.runs`. Return them by name."""
    desk = books.desk
    runs = books.runs
    totals = books.account_totals
    expected_flows = books.flows

    def write(**reports: DataFrame) -> dict[str, DataFrame]:
        return {name: write_report(df, output, name) for name, df in reports.items()}

    def write_breaks() -> dict[str, DataFrame]:
        written_reports = write(
            breaks=breaks.build_break_report(books.break_candidates)
        )
        return written_reports | write(
            watch_list=breaks.watch_list(written_reports["breaks"], desk)
        )

    def write_overviews() -> dict[str, DataFrame]:
        overview, overview_report = attribution.build_overview_and_report(
            books.pair_totals, runs, desk
        )
        return write(overview=overview, overview_report=overview_report)

    report_groups = run_concurrently(
        books.spark,
        write_breaks,
        write_overviews,
        lambda: write(
            income=income.income_summary(
                totals, books.run_quotes, books.run_ledger, runs, desk
            )
        ),
        lambda: write(stable_balances=income.convert_balances(totals)),
        lambda: write(
            reward_income=flows.compute_net_reward_income(expected_flows, runs)
        ),
        lambda: write(corrections_audit=audit),
    )
    return {name: df for group in report_groups for name, df in group.items()}
