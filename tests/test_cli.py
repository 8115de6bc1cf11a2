from __future__ import annotations

import json

import pytest

from bursar.cli import main
from tests.builders import at, write_tables
from tests.compare import assert_rows
from tests.examples import INVENTORY_TABLES, RECONCILIATION_TABLES


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return str(
        write_tables(
            tmp_path_factory.mktemp("desk"), **RECONCILIATION_TABLES, **INVENTORY_TABLES
        )
    )


@pytest.mark.parametrize("pairs", ["--pair 244 100", "--consecutive"])
def test_reconcile_accepts_pairs_threshold_and_history_length(
    spark, inputs, output, pairs
):
    main(
        f"reconcile --input {inputs} --output {output} {pairs} --threshold 5000 --history-length 1".split()
    )
    assert_rows(
        spark.read.parquet(f"{output}/watched_history").select("asset", "diff_native"),
        [("BTC", 0.75)],
    )


def test_merges_cli_flags_config_file_and_env_vars(
    spark, inputs, tmp_path, output, monkeypatch
):
    monkeypatch.setenv("PRICE_SEPARATOR", ";")
    (tmp_path / "prices.csv").write_text("pair;price\nAAA/EUR;90\n")
    price_source = {
        "path": f"{tmp_path}/prices.csv",
        "format": "csv",
        "options": {"sep": "${PRICE_SEPARATOR}"},
    }
    config_path = tmp_path / "desk.json"
    config_path.write_text(
        json.dumps(
            {
                "desk": {"pnl_limit": -5, "delta_limit": 1},
                "sources": {"prices": price_source},
            }
        )
    )
    flags = f"--config {config_path} --delta-limit 250 --run-time 2025-03-02"
    main(f"monitor --input {inputs} --output {output} {flags}".split())
    log_df = spark.read.parquet(f"{output}/inventory_log").filter("ticker = 'AAA'")
    assert_rows(
        log_df.select("price", "threshold_pnl", "threshold_delta"), [(90, -5, 250)]
    )


@pytest.mark.parametrize(
    ("command", "result"),
    [
        (
            "backfill --period 2025-03-01 2025-03-02",
            "inventory_log/log_date=2025-03-01",
        ),
        ("stream price_store --once", "price_store/prices/commits"),
        ("publish inventory_monitor", "inventory_monitor/published"),
        ("store-reconciled --epoch 244", "reconciled/commits"),
        ("restate", "correction_trail"),
        ("normalize-feed", "typed_positions"),
        ("merge-positions", "positions/commits"),
        ("merge-quotes", "quotes/commits"),
        ("export-history", "history_csv"),
        ("rebuild-history --year 2025 --month 2", "history_202502_csv"),
        ("close-day --day 2025-03-02", "overview_report"),
        ("update-history", "restated_cells/revision=1"),
        ("review-movements", "reviewed_movements"),
        ("query epoch_fx_rates", "epoch_fx_rates"),
    ],
)
def test_command_writes_output(spark, side_by_side, inputs, tmp_path, command, result):
    def check(command, result):
        output = tmp_path / command.split()[0]
        main(f"{command} --input {inputs} --output {output}".split())
        assert any((output / result).iterdir())

    side_by_side(check)


def test_monitor_reads_quotes_and_prices_stored_by_other_commands(
    spark, tmp_path, output
):
    delete_event = {"change_id": 1, "op": "D", "changed_at": at(2), "rfq_id": 2}
    tick = {
        "tick_id": 1,
        "pair": "AAA/EUR",
        "price": 99,
        "tick_at": at(2),
        "received_at": at(2),
    }
    write_tables(
        tmp_path, **INVENTORY_TABLES, rfq_changes=[delete_event], price_ticks=[tick]
    )
    for command in (
        "merge-quotes",
        "merge-positions",
        "stream price_store --once",
        f"monitor --stored {output}",
    ):
        main(f"{command} --input {tmp_path} --output {output}".split())
    log_df = spark.read.parquet(f"{output}/inventory_log").filter("ticker <= 'BBB'")
    assert_rows(
        log_df.select("ticker", "current_delta", "price"),
        [("AAA", 330, 99), ("BBB", 50, 9)],
    )


def test_fetch_day_reads_archive_without_input_tables(spark, inputs, tmp_path, output):
    main(f"archive --input {inputs} --output {tmp_path}/archive".split())
    main(
        f"fetch-day --input {tmp_path}/absent --archive {tmp_path}/archive --output {output} --day 2025-03-02".split()
    )
    assert_rows(
        spark.read.parquet(f"{output}/fetched_positions").groupBy("epoch").count(),
        [(100, 8), (244, 9)],
    )


def test_score_command_uses_saved_model(spark, inputs, output):
    main(
        f"train-slow-quotes --input {inputs} --output {output} --before 2025-03-02".split()
    )
    main(
        f"score-slow-quotes --input {inputs} --output {output} --since 2025-03-01".split()
    )
    assert (
        spark.read.parquet(f"{output}/slow_execution_scores")
        .filter("probability > 0.5")
        .count()
        == 11
    )


def test_statement_commands_read_csv(spark, tmp_path, output):
    (tmp_path / "usdt.csv").write_text("Date,USDT\n2025-03-01,2\n2025-03-01,3\n")
    for command in ("statement", "check-statement", "daily-statement"):
        main(f"{command} --input {tmp_path}/usdt.csv --output {output}".split())
    assert_rows(
        spark.read.parquet(f"{output}/running_balance").select("balance"), [(2,), (5,)]
    )
    assert_rows(
        spark.read.parquet(f"{output}/daily_statement").select("closing_balance"),
        [(5,)],
    )


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert "segment_overview: Each run's equity change" in capsys.readouterr().out
