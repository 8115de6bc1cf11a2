"""Test reconciliation against hand-calculated results for each desk convention."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from bursar import Desk
from bursar.books import Books
from bursar.operators import attribution, breaks, income, snapshots
from bursar.operators.corrections import apply_corrections, correction_trail
from bursar.operators.holdings import reconcile_assets
from tests.builders import at, make_df, with_sequential_ids, make_records, write_tables
from tests.compare import assert_rows
from tests.examples import RECONCILIATION_TABLES


@pytest.fixture(scope="module")
def under(spark, tmp_path_factory):
    input_dir = str(
        write_tables(tmp_path_factory.mktemp("desk"), **RECONCILIATION_TABLES)
    )
    return lambda **desk_settings: Books.at(spark, input_dir, Desk(**desk_settings))


@pytest.fixture(scope="module")
def books(under):
    return under()


def watched(books):
    return breaks.watch_list(books.break_candidates, books.desk).select(
        "asset", "break_size"
    )


def test_corrections_override_per_column_without_adding_rows(books):
    holdings_df = books.holdings.filter(col("asset").isin("NEW", "OLD", "BAD", "GHOST"))
    expected = [("NEW", 600, 5000, "checked"), ("OLD", 500, 5000, None)]
    assert_rows(
        holdings_df.select("asset", "diff_native", "diff_nominal", "comments"), expected
    )


def test_recompute_nominal_revalues_corrected_gap(under):
    assert_rows(
        under(recompute_nominal=True)
        .holdings.filter("asset = 'NEW'")
        .select("diff_nominal"),
        [(3000,)],
    )


def test_extra_correction_column_overrides_matching_column(books):
    corrections_df = books.corrections.withColumn(
        "price", when(col("correction_id") == 1, 6.0)
    )
    corrected_df = apply_corrections(reconcile_assets(books.positions), corrections_df)
    assert_rows(
        corrected_df.filter("asset IN ('NEW', 'OLD')").select("asset", "price"),
        [("NEW", 6), ("OLD", 10)],
    )


def test_audit_trail_links_consecutive_corrections(books):
    trail_df = correction_trail(reconcile_assets(books.positions), books.corrections)
    expected = [(1, 1000, 800, -1000, 2), (2, 800, 600, -1000, None)]
    assert_rows(
        trail_df.select(
            "correction_id", "old_gap", "new_gap", "restated_nominal", "superseded_by"
        ),
        expected,
    )


def test_segment_overview_aggregates_all_four_segments(books):
    expected = [
        (
            1,
            "crypto",
            27680,
            21000,
            29280,
            -1600,
            13440,
            6680,
            -3360,
            14240,
            -4200,
            -7560,
        ),
        (1, "stable", 1436, 1300, 1436, 0, 1240, 136, 200, 196, -260, -60),
        (1, "usd_stable", 336, 300, 336, 0, 240, 36, 0, 96, -60, -60),
        (1, "eur_stable", 1100, 1000, 1100, 0, 1000, 100, 200, 100, -200, 0),
    ]
    assert_rows(attribution.segment_overview(books.pair_totals, books.runs), expected)


def test_report_lines_show_thousands_separators(books):
    report_df = attribution.overview_report(books.pair_totals, books.runs)
    line_df = report_df.filter("segment = 'crypto' AND metric = 'delta_market_diff'")
    assert_rows(line_df.select("amount", "shown"), [(-7560, "-7,560")])


def test_assets_under_management(books):
    crypto_df = attribution.compute_aum_change(books.pair_totals, books.runs).filter(
        "segment = 'crypto'"
    )
    assert_rows(crypto_df, [(1, "crypto", 103840, 110000, -6160)])


def test_breaks_are_strictly_above_threshold_and_net_of_flows(books):
    report_df = breaks.build_break_report(books.break_candidates)
    expected = [
        ("BTC", 10500, 0, 10500, 1),
        ("NEW", 3000, 0, 3000, 2),
        ("ETH", 6300, 2.5, 1050, 3),
    ]
    assert_rows(
        report_df.select(
            "asset", "delta_nominal", "in_out_flow", "breaks_nominal", "break_rank"
        ),
        expected,
    )
    assert_rows(watched(books), [("BTC", 10500), ("NEW", 3000)])


def test_carry_price_reports_missing_asset_as_break_and_position_effect(under):
    books = under(carry_price=True)
    assert_rows(watched(books), [("BTC", 10500), ("NEW", 3000), ("OLD", 5000)])
    assert_rows(
        books.pair_totals.filter("asset = 'OLD'").select(
            "price_effect", "position_effect"
        ),
        [(0, -5000)],
    )
    break_assets_df = breaks.find_assets_with_breaks(
        books.holdings, books.runs, books.desk
    )
    assert_rows(break_assets_df, [(1, "BTC"), (1, "ETH"), (1, "NEW"), (1, "OLD")])


def test_missing_flow_is_a_break_when_prefilter_is_disabled(under, books):
    assert_rows(
        watched(under(prefilter_breaks=False)),
        [("BTC", 10500), ("NEW", 3000), ("SOL", 2500)],
    )
    assert_rows(
        breaks.unflagged_flow_breaks(books.moves), [(1, "SOL", -2000, 5, -2500)]
    )


def test_blank_reward_as_zero_preserves_non_null_reward(under):
    assert_rows(watched(under(blank_reward_as_zero=True)), [("NEW", 3000)])


def test_account_moves_include_pending_only_at_period_end_unless_symmetric(books):
    assert_rows(
        income.compute_account_moves(books.account_totals, books.runs),
        [(1, 17700, 150, -1980)],
    )
    symmetric_df = income.compute_account_moves(
        books.account_totals, books.runs, Desk(symmetric_pending=True)
    )
    assert_rows(symmetric_df, [(1, 17700, 120, -1980)])


def test_stable_balances_fall_back_to_custody_and_use_per_epoch_fx_rate(books):
    expected = [
        (100, 1, 1000, 200, 100, 1000, 200, 100),
        (244, 1.25, 1100, 300, 120, 880, 240, 96),
    ]
    assert_rows(income.convert_balances(books.account_totals), expected)


def test_null_client_balance_does_not_fall_back_to_custody(spark):
    rows = make_records(
        "epoch asset account current_quantity desired_quantity",
        (1, "EUR", "BANK", 9, 0),
        (1, "EUR", "CLIENT", 0, None),
        (1, "EUR", "CLIENT_CUSTODY", 0, 4),
    )
    assert_rows(
        income.account_totals(make_df(spark, "positions", rows)).select(
            *income.BALANCE_COLUMNS
        ),
        [(None, None, None)],
    )


def test_run_bounds_are_exclusive_for_fees_and_inclusive_for_quotes(spark, books):
    times = [at(1, 21), at(1, 22), at(2, 3), at(2, 22), at(2, 23)]
    fees = [
        {"booked_at": time, "asset": "USDT", "sub_type": "FUNDING_FEE", "quantity": 1}
        for time in times
    ]
    quotes = [
        {"accepted_at": at(1), "executed_at": time, "quote_quantity": 1}
        for time in times
    ]
    assert_rows(
        income.funding_income(make_df(spark, "ledger_mutations", fees), books.runs),
        [(1, 1)],
    )
    assert_rows(
        income.traded_volume(make_df(spark, "rfqs", quotes), books.runs), [(1, 3)]
    )


def test_snapshot_as_of_returns_latest_snapshot_up_to_close(spark):
    times = [at(5, 21, 50), at(5, 22), at(5, 22, 10)]
    positions_df = make_df(
        spark,
        "positions",
        with_sequential_ids("epoch", [{"snapshot_ts": time} for time in times]),
    )
    for days_back, expected in ((0, [(3,)]), (1, [(2,)]), (2, [])):
        assert_rows(
            snapshots.snapshot_as_of(positions_df, date(2025, 3, 6), days_back).select(
                "epoch"
            ),
            expected,
        )


@pytest.mark.parametrize(
    "setting", [{"break_threshold": -1}, {"history_length": 0}, {"close_hour": 24}]
)
def test_desk_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Desk(**setting)
