"""Test streaming jobs with late, out-of-order and duplicate input, including restarts after failures."""

from __future__ import annotations

import random
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bursar import Books, Source, Tables
from bursar.queries import streams
from bursar.sources.stored import UpsertTable
from bursar.streaming import breaks
from bursar.streaming.breaks import BreakAlerts
from bursar.streaming.catalog import STREAMS
from bursar.streaming.monitor import InventoryMonitor
from bursar.streaming.overdue import OverdueQuotes
from bursar.streaming.prices import PriceMarks
from bursar.streaming.totals import FundingIncome, LedgerBalances
from tests import messy
from tests.builders import (
    make_arrow_table,
    at,
    make_books,
    append_input_file,
    make_records,
)
from tests.compare import assert_matches_sql, assert_rows, connect

FEEDS_AND_RESULTS = {
    "inventory_monitor": (
        ["rfq_changes", "price_ticks"],
        streams.INVENTORY_MONITOR_STREAM_SQL,
    ),
    "reconciled_assets": (["positions"], streams.STREAM_RECONCILE_ASSETS_SQL),
    "break_alerts": (["positions", "corrections"], streams.STREAM_BREAK_ALERTS_SQL),
    "funding_income": (["ledger_mutations"], streams.STREAM_FUNDING_INCOME_SQL),
    "ledger_balances": (["ledger_mutations"], streams.STREAM_LEDGER_BALANCES_SQL),
    "traded_volume": (["rfqs"], streams.STREAM_TRADED_VOLUME_SQL),
    "price_store": (["price_ticks"], streams.STREAM_PRICE_STORE_SQL),
    "price_marks": (["price_ticks"], streams.STREAM_PRICE_MARKS_SQL),
    "overdue_quotes": (["rfq_changes"], streams.STREAM_OVERDUE_QUOTES_SQL),
}


def fail_before_batch_commit(job):
    """Fail the job after it writes a batch, so the batch is replayed on restart."""
    original_apply = job.apply

    def write_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.apply = write_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()


@pytest.fixture(scope="module", autouse=True)
def tables_combine_early():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(UpsertTable, "FAN_IN", 2)
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_arrival_order_batching_and_replays_do_not_change_the_result(
    spark, side_by_side, tmp_path, name
):
    def check(name):
        folder = tmp_path / name
        output = str(tmp_path / "output")
        tables, (feeds, sql) = messy.tables(seed=2), FEEDS_AND_RESULTS[name]
        rows_by_feed = {feed: tables.pop(feed) for feed in feeds}
        books = make_books(spark, folder, **tables)
        for batch_index in range(3):
            for feed, rows in rows_by_feed.items():
                append_input_file(
                    folder,
                    feed,
                    random.Random(0).sample(rows, len(rows))[batch_index::3],
                )
            if batch_index == 1:
                fail_before_batch_commit(STREAMS[name](books, output))
            result_df = STREAMS[name](books, output).catch_up()
        with connect(folder) as connection:
            assert_matches_sql(
                result_df.select(*connection.sql(sql).columns), sql, folder
            )

    side_by_side(check)


def test_monitor_handles_price_only_update_drops_closed_assets_and_logs_each_pass_once(
    spark, tmp_path, output
):
    quote = {
        "rfq_id": 1,
        "base_asset": "A",
        "side": "BUY",
        "quantity": 5,
        "quote_quantity": 50,
        "accepted_at": at(1),
    }
    tick = {
        "tick_id": 1,
        "pair": "A/EUR",
        "price": 10,
        "tick_at": at(1),
        "received_at": at(1),
    }
    books = make_books(spark, tmp_path, rfqs=[quote], price_ticks=[tick])
    job = InventoryMonitor(books, output)
    assert_rows(job.catch_up().select("current_pnl", "kind"), [(0, None)])

    append_input_file(
        tmp_path, "price_ticks", [tick | {"tick_id": 2, "price": 9, "tick_at": at(2)}]
    )
    fail_before_batch_commit(InventoryMonitor(books, output))
    assert_rows(job.catch_up().select("current_pnl", "kind"), [(-10, "PNL")])

    append_input_file(
        tmp_path,
        "rfq_changes",
        [
            quote
            | {"change_id": 7, "op": "U", "changed_at": at(3), "executed_at": at(3)}
        ],
    )
    assert_rows(job.catch_up(), [])
    assert_rows(job.logs.inventory.read().select("price"), [(10,), (9,)])
    assert_rows(job.logs.alerts.read().select("title"), [("SIM Alert - A - PNL",)])


def test_batch_without_valid_rows_logs_and_alerts_once(spark, tmp_path, output):
    quote = {
        "rfq_id": 1,
        "base_asset": "A",
        "side": "BUY",
        "quantity": 5,
        "quote_quantity": 500,
        "accepted_at": at(1),
    }
    invalid_tick = {
        "tick_id": 1,
        "pair": "A/EUR",
        "price": 0,
        "tick_at": at(1),
        "received_at": at(1),
    }
    books = make_books(spark, tmp_path, rfqs=[quote], price_ticks=[invalid_tick])
    fail_before_batch_commit(InventoryMonitor(books, output))
    job = InventoryMonitor(books, output)
    job.catch_up()
    assert job.logs.inventory.read().count() == 1
    assert_rows(
        job.logs.alerts.read().select("title"), [("SIM Alert - A - PNL AND DELTA",)]
    )


def test_overdue_quotes_uses_rocksdb_in_default_session_and_skips_on_time_quotes(
    spark, tmp_path, output
):
    default_session = spark.newSession()
    assert "RocksDB" not in default_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    changes = make_records(
        "change_id op rfq_id changed_at accepted_at executed_at",
        (1, "I", 1, at(1, 1), at(1), at(1, 0, 1)),
        (2, "I", 2, at(1, 1), at(1), None),
    )
    job = OverdueQuotes(
        make_books(default_session, tmp_path, rfq_changes=changes), output
    )
    job.catch_up()
    assert_rows(job.waits.read().select("rfq_id"), [(2,)])
    assert list(Path(job.location).glob("checkpoint/state/*/*/*.changelog"))


def test_break_alert_is_raised_updated_and_retracted(spark, tmp_path, output):
    def make_snapshots(*rows):
        return [
            row | {"asset": "A", "price": 1}
            for row in make_records("epoch current_quantity", *rows)
        ]

    job = BreakAlerts(
        make_books(spark, tmp_path, positions=make_snapshots((1, 0), (3, 5000))), output
    )
    assert_rows(job.catch_up(), [("A", 3, 1, 5000, 5000)])
    append_input_file(tmp_path, "positions", make_snapshots((2, 1000)))
    assert_rows(job.catch_up(), [("A", 3, 2, 4000, 4000)])
    append_input_file(
        tmp_path,
        "corrections",
        [{"correction_id": 1, "epoch": 3, "asset": "A", "difference_native": 1500}],
    )
    assert_rows(job.catch_up(), [])


@pytest.mark.parametrize("remembered", [2, breaks.REMEMBERED_EPOCHS])
def test_break_alerts_with_ordered_snapshots_and_late_corrections(
    spark, tmp_path, output, monkeypatch, remembered
):
    monkeypatch.setattr(breaks, "REMEMBERED_EPOCHS", remembered)
    tables = messy.tables(seed=3)
    rows = sorted(tables["positions"], key=lambda row: row["epoch"])
    job = BreakAlerts(make_books(spark, tmp_path), output)
    for name, batch in (
        *(("positions", batch) for batch in batched(rows, 400)),
        ("corrections", tables["corrections"]),
    ):
        append_input_file(tmp_path, name, batch)
        assert_matches_sql(job.catch_up(), streams.STREAM_BREAK_ALERTS_SQL, tmp_path)


def test_unexecuted_quote_becomes_overdue_and_late_arriving_execution_clears_it(
    spark, tmp_path, output
):
    accepted = {
        "change_id": 1,
        "op": "I",
        "rfq_id": 1,
        "changed_at": at(1),
        "accepted_at": at(1),
    }
    job = OverdueQuotes(make_books(spark, tmp_path, rfq_changes=[accepted]), output)
    assert_rows(job.catch_up(), [])
    append_input_file(
        tmp_path,
        "rfq_changes",
        [{"change_id": 3, "op": "I", "rfq_id": 2, "changed_at": at(1, 1)}],
    )
    assert_rows(job.catch_up(), [(1, at(1), None, 3600, "open")])
    append_input_file(
        tmp_path,
        "rfq_changes",
        [accepted | {"change_id": 2, "op": "U", "executed_at": at(1, 0, 5)}],
    )
    assert_rows(job.catch_up(), [])


def test_late_and_invalid_ticks_are_quarantined_once(spark, tmp_path, output):
    ticks = make_records(
        "tick_id pair price tick_at received_at",
        (1, "A/EUR", 2, at(1), at(1, 0, 5)),
        (2, "A/EUR", 3, at(1), at(1, 0, 5, 0.001)),
        (3, "A/EUR", 0, at(1), at(1)),
    )
    job = PriceMarks(make_books(spark, tmp_path), output)
    for _ in range(2):
        append_input_file(tmp_path, "price_ticks", ticks)
        assert_rows(job.catch_up(), [("A/EUR", at(1), 1, 2, 2, 2, 2)])
    assert_rows(
        job.set_aside.read().select("tick_id", "reason"), [(2, "late"), (3, "unusable")]
    )


def test_stream_can_start_on_empty_source_directory(spark, tmp_path, output):
    (tmp_path / "ledger_mutations.parquet").mkdir()
    job = LedgerBalances(Books.at(spark, str(tmp_path)), output)
    query = job.start(every="1 second")
    try:
        assert_rows(job.current(), [])
        append_input_file(
            tmp_path,
            "ledger_mutations",
            make_records("mutation_id account asset quantity", (1, "SI", "A", 2)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.current().select("account", "balance"), [("SI", 2)])


@pytest.mark.parametrize(
    ("name", "feed", "column"),
    [
        ("inventory_monitor", "rfq_changes", "executed_at"),
        ("inventory_monitor", "price_ticks", "tick_at"),
        ("break_alerts", "corrections", "difference_native"),
    ],
)
def test_missing_column_in_later_file_fails_stream_until_fixed(
    spark, side_by_side, tmp_path, name, feed, column
):
    def check(name, feed, column):
        folder = tmp_path / feed
        tables = messy.tables(seed=2)
        sql = FEEDS_AND_RESULTS[name][1]
        books = make_books(spark, folder, **{**tables, feed: tables[feed][::2]})
        output = folder / "output"

        def list_output_paths():
            return {
                path for path in output.rglob("*") if "checkpoint" not in path.parts
            }

        STREAMS[name](books, str(output)).catch_up()
        paths_before = list_output_paths()
        next_batch = make_arrow_table(feed, tables[feed][1::2])
        file = folder / f"{feed}.parquet" / "z 1.parquet"
        pq.write_table(next_batch.drop_columns(column), file)
        with pytest.raises(
            StreamingQueryException,
            match=f"{feed} lacks the columns {column} in .*z%201",
        ):
            STREAMS[name](books, str(output)).catch_up()
        assert list_output_paths() == paths_before

        pq.write_table(next_batch, file)
        with connect(folder) as connection:
            result_df = (
                STREAMS[name](books, str(output))
                .catch_up()
                .select(*connection.sql(sql).columns)
            )
        assert_matches_sql(result_df, sql, folder)

    side_by_side(check)


def test_each_batch_validates_only_its_own_files(spark, tmp_path, output, monkeypatch):
    validated_files = []
    monkeypatch.setattr(
        Tables,
        "require_columns",
        lambda self, name, files: validated_files.append(files),
    )
    monkeypatch.setattr(FundingIncome, "apply", lambda *args: None)
    for mutation_id in range(11):
        append_input_file(tmp_path, "ledger_mutations", [{"mutation_id": mutation_id}])
    folder = tmp_path / "ledger_mutations.parquet"
    sources = {
        "ledger_mutations": Source(str(folder), options={"maxFilesPerTrigger": "1"})
    }
    FundingIncome(Books(Tables(spark, "unused", sources)), output).catch_up()
    assert sorted(validated_files) == [
        [file.as_uri()] for file in sorted(folder.iterdir())
    ]
