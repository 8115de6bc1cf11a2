from __future__ import annotations

import pytest

from bursar import Desk
from bursar.operators import exposure, inventory
from tests.builders import at, make_books, make_df, with_sequential_ids, make_records
from tests.compare import assert_rows, collect_rows
from tests.examples import INVENTORY_TABLES


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    return make_books(spark, tmp_path_factory.mktemp("desk"), **INVENTORY_TABLES)


def make_buy_quotes_df(spark, *rows):
    quotes = make_records("quote_quantity accepted_at executed_at", *rows)
    common_fields = {"base_asset": "A", "side": "BUY", "quantity": 0.1}
    return make_df(
        spark,
        "rfqs",
        with_sequential_ids("rfq_id", [quote | common_fields for quote in quotes]),
    )


def test_computes_risk_and_does_not_alert_exactly_at_limit(books):
    expected = [
        ("AAA", 200, 100, 5, False, "DELTA"),
        ("BBB", 50, 10, -10, False, "PNL"),
        ("CCC", -400, 200, -10, False, "PNL AND DELTA"),
        ("DDD", 100, 10, -50, False, None),
        ("EEE", 20, 20, -100, True, "PNL"),
        ("HHH", 200, 100, -1, False, None),
    ]
    assert_rows(
        books.risk.select(
            "ticker", "current_delta", "vwap", "current_pnl", "price_missing", "kind"
        ),
        expected,
    )


def test_baskets_with_undefined_pnl_are_rejected_with_reason(books):
    expected = [("FFF", "zero_delta", 2, 0, -1), ("GGG", "zero_quantity", 2, 10, 0)]
    assert_rows(inventory.rejected_baskets(books.baskets), expected)


def test_zero_delta_basket_is_rejected_regardless_of_quote_order(spark):
    values_by_side = {"BUY": (0.1, 0.2, 0.3), "SELL": (0.3, 0.2, 0.1)}
    quotes = [
        ("A", side, value, value)
        for side, values in values_by_side.items()
        for value in values
    ]
    open_quotes_df = make_df(
        spark, "rfqs", make_records("base_asset side quantity quote_quantity", *quotes)
    )
    assert_rows(
        inventory.rejected_baskets(
            inventory.build_asset_baskets(open_quotes_df)
        ).select("reject_reason"),
        [("zero_delta",)],
    )


def test_alert_message_format(books):
    alert_df = (
        inventory.build_alert_messages(books.risk)
        .filter("ticker = 'CCC'")
        .select("title", "message", "priority")
    )
    message = "Asset CCC: PnL Position -10.00. Value Position -400.00."
    assert_rows(alert_df, [("SIM Alert - CCC - PNL AND DELTA", message, 1)])


def test_strictest_ticker_override_replaces_desk_limit(spark, tmp_path):
    overrides = make_records(
        "ticker threshold_pnl threshold_delta",
        ("AAA", None, 500),
        ("AAA", None, 300),
        ("BBB", -20, None),
    )
    books = make_books(
        spark, tmp_path, Desk(pnl_limit=-2), risk_limits=overrides, **INVENTORY_TABLES
    )
    limits_df = books.risk.filter("ticker < 'D'").select(
        "ticker", "threshold_pnl", "threshold_delta", "kind"
    )
    assert_rows(
        limits_df,
        [
            ("AAA", -2, 300, None),
            ("BBB", -20, 100, None),
            ("CCC", -2, 100, "PNL AND DELTA"),
        ],
    )


def test_one_quote_per_asset_keeps_first_quote(books):
    first_quotes_df = inventory.open_quotes(
        books.quotes, Desk(one_quote_per_asset=True)
    )
    assert_rows(
        first_quotes_df.select("rfq_id"),
        [(1,), (3,), (4,), (5,), (6,), (7,), (9,), (11,)],
    )


def test_quote_at_age_boundary_falls_in_older_bucket(books):
    ageing_df = inventory.compute_quote_ageing(
        books.open_quotes.filter("base_asset = 'AAA'"), report_time=at(1, 13)
    )
    assert_rows(ageing_df, [("AAA", "under_1d", 2, at(1, 12), 200, 460)])


def test_closed_quotes_leave_no_rounding_error_in_rebuilt_log(spark):
    quotes_df = make_buy_quotes_df(
        spark,
        (0.1, at(1, 1), at(1, 4)),
        (1e7 + 0.2, at(1, 2), at(1, 3)),
        (0.7, at(1, 2), at(1, 4)),
    )
    log_df = exposure.compute_inventory_at_marks(
        quotes_df, make_df(spark, "price_ticks", [])
    )
    assert max(
        collect_rows(log_df.select("logged_at", "open_quotes", "current_delta", "vwap"))
    ) == (at(1, 4), 0, 0.0, None)


def test_breach_ends_when_exposure_returns_exactly_to_limit(spark):
    quotes_df = make_buy_quotes_df(
        spark,
        (100, at(1, 1), None),
        (1e7 + 0.1, at(1, 2), at(1, 3)),
        (0.3, at(1, 2), at(1, 3, 0, 0.001)),
    )
    assert_rows(
        exposure.find_delta_limit_breaches(quotes_df),
        [("A", at(1, 2), at(1, 3, 0, 0.001), 1e7 + 100.4)],
    )
