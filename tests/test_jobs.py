"""Tests for batch job outputs and rerun behaviour."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, expr, lit, raise_error, when

from bursar import Desk, Source, Tables
from bursar.books import Books
from bursar.jobs import feeds, history, monitor, reconciled
from bursar.jobs.daily_close import close_day
from bursar.jobs.reconciliation import reconcile
from bursar.operators.history import get_non_null_cells
from bursar.queries.feeds import POSITION_FEED_MERGE_SQL, RFQ_CHANGE_MERGE_SQL
from bursar.queries.history import HISTORY_UPSERT_SQL
from bursar.queries.inventory import INVENTORY_LOG_BACKFILL_SQL
from bursar.sources.schemas import MissingColumnsError
from tests import messy
from tests.builders import make_arrow_table, at, make_books, make_records
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.examples import INVENTORY_TABLES, RECONCILIATION_TABLES


def read_output(spark, output, name):
    return spark.read.parquet(f"{output}/{name}")


def test_reconcile_writes_all_reports(spark, tmp_path, output):
    reports = reconcile(make_books(spark, tmp_path, **RECONCILIATION_TABLES), output)
    expected_counts = {
        "corrections_audit": 4,
        "income": 1,
        "reward_income": 1,
        "stable_balances": 2,
        "overview": 4,
        "overview_report": 40,
        "breaks": 3,
        "watch_list": 2,
        "watched_history": 4,
    }
    assert {
        name: read_output(spark, output, name).count() for name in reports
    } == expected_counts
    march_1 = date(2025, 3, 1)
    march_2 = date(2025, 3, 2)
    expected = [
        ("BTC", march_1, 0.5),
        ("BTC", march_2, 0.75),
        ("NEW", march_1, None),
        ("NEW", march_2, 600),
    ]
    assert_rows(reports["watched_history"], expected)
    assert_rows(
        spark.read.csv(f"{output}/history_csv", header=True).filter("asset = 'BTC'"),
        [("BTC", "0.5", "0.75")],
    )


def test_close_day_rerun_matches_reconciliation_by_epoch(spark, tmp_path, output):
    books = make_books(spark, tmp_path, **RECONCILIATION_TABLES)
    epoch_reports = reconcile(books, str(tmp_path / "by_epoch"))
    close_day(books, output, date(2025, 3, 2))
    daily_reports = close_day(books, output, date(2025, 3, 2))
    for name, report_df in epoch_reports.items():
        assert_rows(
            daily_reports[name].drop("epoch"), collect_rows(report_df.drop("epoch"))
        )
    assert_rows(
        daily_reports["history"],
        collect_rows(
            history.load_current_history(books, f"{tmp_path}/by_epoch/history")
        ),
    )
    assert all(file.endswith(".csv") for file in daily_reports["history"].inputFiles())


def test_reconcile_restart_after_failure_matches_clean_run(
    spark, messy_dir, tmp_path, output
):
    failing_books = Books.at(spark, str(messy_dir))
    failing_books.quotes = failing_books.quotes.filter(
        assert_true(col("rfq_id") < 0, "stopped").isNull()
    )
    with pytest.raises(PySparkException, match="stopped"):
        reconcile(failing_books, output)

    books = Books.at(spark, str(messy_dir))
    restarted_reports = reconcile(books, output)
    clean_reports = reconcile(books, str(tmp_path / "clean"))
    for name, report_df in clean_reports.items():
        assert_rows(restarted_reports[name], collect_rows(report_df))
    assert_matches_sql(
        get_non_null_cells(history.load_current_history(books, f"{output}/history")),
        HISTORY_UPSERT_SQL,
        messy_dir,
    )


def test_reconcile_fails_before_writing_when_column_is_missing(spark, tmp_path, output):
    root = make_books(spark, tmp_path, **RECONCILIATION_TABLES).tables.root
    with pytest.raises(MissingColumnsError, match="ledger_mutations"):
        reconcile(
            Books(
                Tables(
                    spark, root, {"ledger_mutations": Source(f"{root}/rfqs.parquet")}
                )
            ),
            output,
        )
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (reconcile, "positions"),
        (reconciled.store_reconciled, "positions"),
        (feeds.normalize_feed, "position_feed"),
    ],
)
def test_job_fails_before_writing_when_later_file_is_missing_column(
    spark, tmp_path, output, job, table
):
    books = make_books(spark, tmp_path, **RECONCILIATION_TABLES)
    incomplete_table = make_arrow_table(
        table, [{"epoch": 244, "asset": "BTC"}]
    ).drop_columns("global_desired_quantity")
    pq.write_table(
        incomplete_table, tmp_path / f"{table}.parquet" / "part-999 late.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="global_desired_quantity in .*part-999"
    ):
        job(books, output)
    assert not Path(output).exists()


def test_incremental_history_updates_match_full_build(spark, tmp_path, output):
    positions = make_records(
        "epoch snapshot_ts asset price current_quantity",
        (1, at(1, 22), "NEW", 1, 1),
        (2, at(2, 22), "NEW", 1, 2),
        (3, at(3, 22), "NEW", 1, 3),
    )
    requests = make_records("run_id epoch_t epoch_t_1", (1, 1, 1), (2, 2, 1), (3, 3, 2))
    initial_history = make_records("asset diff_native_20250301", ("EMPTY", None))
    root = make_books(
        spark,
        tmp_path,
        positions=positions,
        recon_runs=requests,
        diff_history=initial_history,
    ).tables.root
    file_sets = []
    for max_run_id, read_predicate in (
        (2, "epoch <= 2"),
        (3, "epoch = 3"),
        (3, "false"),
    ):
        books = Books.at(spark, root)
        books.requests = books.requests.filter(col("run_id") <= max_run_id)
        guarded_quantity = when(
            expr(read_predicate), col("current_quantity")
        ).otherwise(raise_error(lit("read again")))
        books.positions = books.positions.withColumn(
            "current_quantity", guarded_quantity
        )
        wide_df = history.update_history(books, output)
        file_sets.append(set(wide_df.inputFiles()))
    assert_rows(wide_df, [("EMPTY", None, None, None), ("NEW", None, 2, 3)])
    assert re.findall(
        r"history_date=2025[^/]*", " ".join(file_sets[1] - file_sets[0])
    ) == ["history_date=2025-03-03"]
    assert file_sets[2] == file_sets[1]


def test_history_reflects_withdrawn_correction_with_or_without_forced_rerun(
    spark, tmp_path, output
):
    books = make_books(spark, tmp_path, **RECONCILIATION_TABLES)
    assert_rows(
        history.update_history(books, output).filter("asset = 'NEW'"),
        [("NEW", None, 600)],
    )
    books.corrections = books.corrections.limit(0)
    for force, gap in ((False, 1000), (True, 1000), (True, 1000)):
        assert_rows(
            history.update_history(books, output, force).filter("asset = 'NEW'"),
            [("NEW", None, gap)],
        )


def test_history_matches_sql_when_runs_are_applied_in_batches(spark, messy_dir, output):
    for run_filter in ("run_id <= 3", "run_id <= 3", "run_id > 3"):
        books = Books.at(spark, str(messy_dir))
        books.requests = books.requests.filter(run_filter)
        history_df = history.update_history(books, output)
    assert_matches_sql(get_non_null_cells(history_df), HISTORY_UPSERT_SQL, messy_dir)


def test_missing_history_is_treated_as_empty(spark, tmp_path, output):
    root = make_books(spark, tmp_path, **RECONCILIATION_TABLES).tables.root
    history_df = history.update_history(
        Books(Tables(spark, root, {"diff_history": Source(f"{root}/absent")})), output
    )
    assert history_df.columns == ["asset", "diff_native_20250302"]
    assert history_df.count() == 6


def test_history_can_be_seeded_from_wide_csv_and_exported(spark, tmp_path, output):
    root = make_books(spark, tmp_path, **RECONCILIATION_TABLES).tables.root
    (tmp_path / "history.csv").write_text(
        "asset,diff_native_20250302,diff_native_20250301\nBTC,9.0,1e-05\nGONE,,2\n"
    )
    books = Books(
        Tables(spark, root, {"diff_history": Source(f"{root}/history.csv", "csv")})
    )
    cells_df = history.export_history(
        history.update_history(books, f"{output}/history"), output
    )
    march_1 = date(2025, 3, 1)
    march_2 = date(2025, 3, 2)
    assert_rows(
        cells_df,
        [
            ("BTC", march_1, 0.00001),
            ("BTC", march_2, 0.75),
            ("GONE", march_1, 2),
            ("GONE", march_2, None),
        ],
    )


def test_store_reconciled_overwrites_only_requested_epoch(spark, tmp_path, output):
    books = make_books(spark, tmp_path, **RECONCILIATION_TABLES)
    reconciled.store_reconciled(books, output)
    books.positions = books.positions.filter("asset = 'BTC'")
    assert_rows(
        reconciled.store_reconciled(books, output, epochs=[244])
        .groupBy("epoch")
        .count(),
        [(100, 6), (244, 1)],
    )
    books.positions = books.positions.limit(0)
    assert_rows(
        reconciled.store_reconciled(books, output, epochs=[100])
        .groupBy("epoch")
        .count(),
        [(244, 1)],
    )


def test_store_reconciled_clears_epoch_when_all_prices_become_null(
    spark, tmp_path, output
):
    books = make_books(spark, tmp_path, **RECONCILIATION_TABLES)
    reconciled.store_reconciled(books, output)
    books.positions = books.positions.filter("epoch = 244").withColumn(
        "price", lit(None).cast("double")
    )
    assert_rows(
        reconciled.store_reconciled(books, output).groupBy("epoch").count(), [(100, 6)]
    )


def test_restate_is_idempotent(spark, tmp_path, output):
    reconciled.store_reconciled(
        make_books(
            spark, tmp_path / "before", positions=RECONCILIATION_TABLES["positions"]
        ),
        output,
    )
    books = make_books(
        spark, tmp_path / "after", corrections=RECONCILIATION_TABLES["corrections"]
    )
    for _ in range(2):
        assert_rows(
            reconciled.restate(books, output).select("old_gap", "new_gap"),
            [(1000, 800), (800, 600)],
        )
        reconciled_df = reconciled.reconciled_table(spark, output).read()
        assert reconciled_df.count() == 12
        corrected_df = reconciled_df.filter("asset = 'NEW'").select(
            "computed_gap", "diff_native", "comments"
        )
        assert_rows(corrected_df, [(1000, 600, "checked")])
        assert_rows(
            read_output(spark, output, "unmatched_corrections").select("asset"),
            [("GHOST",)],
        )


def test_malformed_and_invalid_feed_rows_are_reported_without_duplicates(
    spark, tmp_path, output
):
    # The malformed numbers are synthetic test data.
    rows = make_records(
        "feed_id epoch snapshot_ts account asset current_quantity price",
        (1, 5, at(1), "SI", "BTC", "1", "12,5"),
        (2, 5, at(1), None, "BTC", "n/a", "1"),
        (3, 5, at(1), "SI", "ETH", "2", None),
    )
    books = make_books(spark, tmp_path, position_feed=rows * 2)
    assert_rows(
        feeds.normalize_feed(books, output).select("feed_id", "unreadable"),
        [(1, 1), (2, 1), (3, 0)],
    )
    review_df = read_output(spark, output, "positions_for_review").select(
        "feed_id", "price", "unreadable_measures"
    )
    assert_rows(review_df, [(1, "12,5", ["price"]), (2, "1", ["current_quantity"])])

    merged_df = feeds.merge_positions(books, output)
    assert_rows(
        merged_df.select("asset", "origin"), [("BTC", "inserted"), ("ETH", "inserted")]
    )
    quarantined_df = read_output(spark, output, "quarantined_feed").select(
        "feed_id", "reason"
    )
    assert_rows(quarantined_df, [(2, "no account, no readable current_quantity")])


def test_merge_positions_handles_out_of_order_and_replayed_batches(
    spark, messy_dir, tmp_path, output
):
    tables = messy.tables(seed=1)
    feed = sorted(tables["position_feed"], key=lambda row: row["feed_id"])
    for batch_id, batch in enumerate((feed[80:], feed[:80], feed)):
        books = make_books(
            spark,
            tmp_path / str(batch_id),
            positions=tables["positions"],
            position_feed=batch,
        )
        merged_df = feeds.merge_positions(books, output)
    assert_matches_sql(merged_df.drop("feed_id"), POSITION_FEED_MERGE_SQL, messy_dir)


def test_late_quote_changes_do_not_overwrite_newer_updates_or_deletes(
    spark, messy_dir, tmp_path, output
):
    tables = messy.tables(seed=1)
    changes = sorted(tables["rfq_changes"], key=lambda row: row["change_id"])
    for batch_id, batch in enumerate(
        (changes[200:], changes[:100], changes[:100], changes[100:200])
    ):
        books = make_books(
            spark, tmp_path / str(batch_id), rfqs=tables["rfqs"], rfq_changes=batch
        )
        merged_df = feeds.merge_quotes(books, output)
    assert_matches_sql(merged_df, RFQ_CHANGE_MERGE_SQL, messy_dir)


def test_monitor_retry_does_not_duplicate_logs_or_alerts(spark, tmp_path, output):
    books = make_books(spark, tmp_path, **INVENTORY_TABLES)
    logs = monitor.MonitorLogs(spark, output)
    for run_time in (at(2, 9), at(2, 9), at(2, 9, 5)):
        monitor.run_monitor(books, output, run_time)
    assert_rows(
        logs.inventory.read().groupBy("logged_at").count(),
        [(at(2, 9), 6), (at(2, 9, 5), 6)],
    )
    assert_rows(
        logs.alerts.read().groupBy("logged_at").count(),
        [(at(2, 9), 4), (at(2, 9, 5), 4)],
    )
    assert read_output(spark, output, "rejected_baskets").count() == 2
    assert spark.read.csv(f"{output}/open_quotes_csv", header=True).count() == 11
    assert not Path(output, "basket_csv").exists()


def test_monitor_retry_completes_partial_mirror_write_without_duplicates(
    spark, tmp_path, output
):
    # Use an embedded in-memory database in the Spark session's process, so no server or open port is needed.
    jdbc_options = {
        "url": "jdbc:derby:memory:mirror;create=true",
        "dbtable": "inventory",
    }
    partial_df = spark.createDataFrame(
        [("AAA", at(2), 100.0)], "ticker string, stamp timestamp_ntz, vwap double"
    )
    partial_df.write.format("jdbc").options(
        **jdbc_options, createTableColumnTypes="ticker VARCHAR(80)"
    ).save()
    mirror = Source(format="jdbc", options=jdbc_options, renames={"stamp": "logged_at"})
    books = make_books(spark, tmp_path, **INVENTORY_TABLES)
    for run_time in (at(2), at(2), at(3)):
        monitor.run_monitor(books, output, run_time, mirrors={"inventory_log": mirror})
    assert_rows(mirror.load(spark).groupBy("stamp").count(), [(at(2), 6), (at(3), 6)])


def test_monitor_exports_settlement_asset_basket(spark, tmp_path, output):
    monitor.run_monitor(
        make_books(spark, tmp_path, Desk(settlement_asset="AAA"), **INVENTORY_TABLES),
        output,
        at(2),
    )
    assert_rows(
        spark.read.csv(f"{output}/basket_csv", header=True).select("side"),
        [("BUY",), ("SELL",)],
    )


def test_overlapping_backfills_match_single_backfill(spark, messy_dir, output):
    books = Books.at(spark, str(messy_dir))
    for start_day, end_day in ((1, 9), (8, 11), (12, 31)):
        monitor.backfill_log(
            books, output, (date(2025, 3, start_day), date(2025, 3, end_day))
        )
    log_df = (
        monitor.MonitorLogs(spark, output)
        .inventory.read()
        .drop("threshold_pnl", "threshold_delta")
    )
    assert_matches_sql(log_df, INVENTORY_LOG_BACKFILL_SQL, messy_dir)


def test_backfill_clears_newly_empty_days_and_preserves_live_rows(
    spark, tmp_path, output
):
    books = make_books(spark, tmp_path, **INVENTORY_TABLES)
    logs = monitor.MonitorLogs(spark, output)
    logs.log_risk(books.risk, at(1, 13))
    assert monitor.backfill_log(books, output).count() == 8
    books.quotes = books.quotes.limit(0)
    assert monitor.backfill_log(books, output).count() == 0
    assert logs.inventory.read().count() == 6
