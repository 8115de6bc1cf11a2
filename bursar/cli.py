"""Run the treasury jobs, streams and queries."""

from __future__ import annotations

import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from bursar.books import Books
from bursar.config import Desk
from bursar.jobs import (
    daily_close,
    feeds,
    history,
    monitor,
    reconciled,
    reconciliation,
    slow_quotes,
    statement,
)
from bursar.jobs.archive import Archive, fetch_day
from bursar.jobs.output import write_report
from bursar.jobs.stored_inputs import with_stored_inputs
from bursar.models.review import Habits
from bursar.operators.runs import build_consecutive_requests, build_pair_requests
from bursar.queries.catalog import QUERIES
from bursar.session import build_session
from bursar.sources.statement_files import read_statement_lines
from bursar.sources.tables import Source, Tables
from bursar.streaming.base import DEFAULT_TRIGGER_INTERVAL
from bursar.streaming.catalog import STREAMS
from bursar.streaming.monitor import InventoryMonitor

Action = Callable[[SparkSession, Namespace], object]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one with the recommended settings."""
    args = _build_parser().parse_args(arguments)
    if args.action is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
    else:
        args.action(SparkSession.getActiveSession() or build_session(), args)


def _load_books(spark: SparkSession, args: Namespace) -> Books:
    """The books at `--input`. Flags override the `--config` file, which overrides the defaults."""
    flags = {
        field.name: value
        for field in fields(Desk)
        if (value := getattr(args, field.name, None)) is not None
    }
    tables = Tables(spark, args.input, _parse_sources(args, "sources"))
    desk = Desk(**args.config.get("desk", {}) | flags)
    books = (
        Archive(spark, args.archive).books(Books(tables, desk))
        if args.archive
        else Books(tables, desk, args.index)
    )
    return with_stored_inputs(books, args.stored) if args.stored else books


def _config(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _parse_sources(args: Namespace, section: str) -> dict[str, Source]:
    return {
        name: _build_source(**entry)
        for name, entry in args.config.get(section, {}).items()
    }


def _build_source(options: dict[str, str] | None = None, **rest: object) -> Source:
    """A configured source. `${NAME}` in an option is read from the environment, which keeps passwords off disk."""
    filled = {
        key: Template(str(value)).safe_substitute(os.environ)
        for key, value in (options or {}).items()
    }
    return Source(options=filled, **rest)


def _load_requested_books(spark: SparkSession, args: Namespace) -> Books:
    books = _load_books(spark, args)
    if args.pair:
        books.requests = build_pair_requests(spark, args.pair)
    elif args.consecutive:
        books.requests = build_consecutive_requests(books.positions)
    return books


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile pairs of snapshots into reports, an updated history and a watch list."""
    # Pairs named by hand are numbered from 1 each time, so their ids cannot say whether they were applied before.
    reconciliation.reconcile(
        _load_requested_books(spark, args),
        args.output,
        args.history,
        bool(args.pair),
        args.export,
    )


def _close_day(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a day's close against the day before's, and keep the wide history as CSV."""
    daily_close.close_day(_load_books(spark, args), args.output, args.day, args.history)


def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored history up to date with late corrections and snapshots, and list the restated cells."""
    history.restate_history(_load_books(spark, args), args.output, args.history)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Load the snapshots, the ledger and the quotes into the archive at --output."""
    Archive(spark, args.output).load(_load_books(spark, args).tables, args.keep_purged)


def _fetch_day(spark: SparkSession, args: Namespace) -> None:
    """Write a day's two closes, and the funding fees and trades between them."""
    for name, rows in fetch_day(_load_books(spark, args), args.day).items():
        write_report(rows, args.output, f"fetched_{name}")


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Check the open inventory against its limits once."""
    run_time = args.run_time or datetime.now(UTC)
    monitor.run_monitor(
        _load_books(spark, args), args.output, run_time, _parse_sources(args, "mirrors")
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the five-minute inventory log for the past."""
    monitor.backfill_log(_load_books(spark, args), args.output, args.period)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from its feeds."""
    extras = (
        {"mirrors": _parse_sources(args, "mirrors")}
        if STREAMS[args.name] is InventoryMonitor
        else {}
    )
    job = STREAMS[args.name](_load_books(spark, args), args.output, **extras)
    if args.once:
        job.catch_up()
    else:
        job.start(args.every).awaitTermination()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy a stream's current result to plain Parquet, for readers outside this library."""
    job = STREAMS[args.name](_load_books(spark, args), args.output)
    write_report(job.current(), job.location, "published")


def _statement(spark: SparkSession, args: Namespace) -> None:
    """Write the running balance of the statement's CSV files."""
    statement.write_running_balance(spark, args.input, args.output, args.multiline)


def _check_statement(spark: SparkSession, args: Namespace) -> None:
    """List the faulty lines of the statement's CSV files, with the balance carried past each."""
    statement.write_faulty_lines(spark, args.input, args.output, args.multiline)


def _daily_statement(spark: SparkSession, args: Namespace) -> None:
    """Validate the statement's CSV files and sum them by day."""
    statement.write_daily_statement(
        read_statement_lines(spark, args.input, args.multiline), args.output
    )


def _store_reconciled(spark: SparkSession, args: Namespace) -> None:
    """Reconcile snapshots into the stored table of holdings."""
    reconciled.store_reconciled(_load_books(spark, args), args.output, args.epoch)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Apply the corrections to the stored holdings and write their trail."""
    reconciled.restate(_load_books(spark, args), args.output)


def _normalize_feed(spark: SparkSession, args: Namespace) -> None:
    """Turn the position feed's text into typed rows."""
    feeds.normalize_feed(_load_books(spark, args), args.output)


def _merge_positions(spark: SparkSession, args: Namespace) -> None:
    """Merge the position feed into the stored positions."""
    feeds.merge_positions(_load_books(spark, args), args.output)


def _merge_quotes(spark: SparkSession, args: Namespace) -> None:
    """Apply the change feed to the stored quotes."""
    feeds.merge_quotes(_load_books(spark, args), args.output)


def _export_history(spark: SparkSession, args: Namespace) -> None:
    """Export the history of gaps as wide CSV and as a long table."""
    books = _load_books(spark, args)
    history.export_history(
        history.load_current_history(books, args.history or f"{args.output}/history"),
        args.output,
    )


def _rebuild_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a month of the wide history from the snapshots."""
    history.rebuild_month(_load_books(spark, args), args.output, args.year, args.month)


def _train_slow_quotes(spark: SparkSession, args: Namespace) -> None:
    """Train and save the model of slow executions."""
    slow_quotes.train_model(_load_books(spark, args).quotes, args.output, args.before)


def _score_slow_quotes(spark: SparkSession, args: Namespace) -> None:
    """Score recent quotes with the saved model of slow executions."""
    scores = slow_quotes.score_quotes(
        _load_books(spark, args).quotes, args.output, args.since
    )
    write_report(scores, args.output, "slow_execution_scores")


def _review_movements(spark: SparkSession, args: Namespace) -> None:
    """Rank the movements that wait for review, and name the habits that each one breaks."""
    books = _load_books(spark, args)
    waiting = books.tables.read("incoming_movements")
    write_report(
        Habits.learn(books.ledger, books.positions).review(waiting),
        args.output,
        "reviewed_movements",
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and write its result or show its first rows."""
    rows = QUERIES[args.name](
        spark,
        _load_requested_books(spark, args),
        **({"day": args.day} if args.day else {}),
    )
    if args.output:
        write_report(rows, args.output, args.name)
    else:
        rows.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bursar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    moment = {"type": datetime.fromisoformat, "metavar": "TIME"}
    stored_history = {"help": "where the history is stored (default: <output>/history)"}

    def command(action: Action, reads: str) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        added.add_argument("--input", required=True, help=reads)
        added.add_argument(
            "--output", required=action is not _query, help="the folder to write under"
        )
        return added

    def job(action: Action) -> ArgumentParser:
        added = command(action, "the folder of input tables")
        added.add_argument(
            "--config",
            type=_config,
            default={},
            help="a JSON file of `desk`, `sources`, `mirrors`",
        )
        added.add_argument(
            "--stored",
            help="prefer the positions, quotes and prices kept under this output folder",
        )
        kept = added.add_mutually_exclusive_group()
        kept.add_argument(
            "--archive",
            help="take the positions, the ledger and the quotes from this archive",
        )
        kept.add_argument(
            "--index",
            help="where to keep the index of snapshot times (default: beside the history)",
        )
        return added

    def with_limits(added: ArgumentParser) -> ArgumentParser:
        added.add_argument(
            "--pnl-limit", type=float, help="alert below this PnL, in percent"
        )
        added.add_argument(
            "--delta-limit", type=float, help="alert above this exposure"
        )
        return added

    def with_runs(added: ArgumentParser) -> ArgumentParser:
        runs = added.add_mutually_exclusive_group()
        runs.add_argument(
            "--pair",
            nargs=2,
            type=int,
            action="append",
            metavar=("T", "T_1"),
            help="epochs to compare",
        )
        runs.add_argument(
            "--consecutive",
            action="store_true",
            help="compare every snapshot with the one before",
        )
        added.add_argument(
            "--threshold",
            dest="break_threshold",
            type=float,
            help="the value that makes a break",
        )
        added.add_argument(
            "--history-length", type=int, help="the dates shown per watched asset"
        )
        return added

    reconcile = with_runs(job(_reconcile))
    reconcile.add_argument("--history", **stored_history)
    reconcile.add_argument(
        "--no-export",
        dest="export",
        action="store_false",
        help="do not write the history as CSV",
    )
    close = job(_close_day)
    close.add_argument("--day", type=date.fromisoformat, required=True)
    close.add_argument("--history", **stored_history)
    job(_update_history).add_argument("--history", **stored_history)
    job(_archive).add_argument(
        "--keep-purged",
        action="store_true",
        help="keep slices older than an input's first",
    )
    job(_fetch_day).add_argument("--day", type=date.fromisoformat, required=True)

    with_limits(job(_monitor)).add_argument(
        "--run-time", **moment, help="repeat it to retry (default: now, UTC)"
    )
    with_limits(job(_backfill)).add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    stream = with_limits(job(_stream))
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="the cadence (default: %(default)s)",
    )
    stream.add_argument(
        "--once", action="store_true", help="catch up with the input at hand and stop"
    )
    job(_publish).add_argument("name", choices=STREAMS)

    for action in (_statement, _check_statement, _daily_statement):
        command(action, "the CSV file or folder").add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted cells",
        )

    job(_store_reconciled).add_argument(
        "--epoch", type=int, action="append", help="default: all"
    )
    for action in (
        _restate,
        _normalize_feed,
        _merge_positions,
        _merge_quotes,
        _review_movements,
    ):
        job(action)

    job(_export_history).add_argument("--history", **stored_history)
    rebuild = job(_rebuild_history)
    rebuild.add_argument("--year", type=int, required=True)
    rebuild.add_argument("--month", type=int, required=True)

    job(_train_slow_quotes).add_argument("--before", **moment, required=True)
    job(_score_slow_quotes).add_argument("--since", **moment, required=True)

    query = with_limits(with_runs(job(_query)))
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day, for the queries that concern one",
    )
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        action=None
    )
    return parser
