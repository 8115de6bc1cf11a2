"""Validate the distributed cost basis methods against sequential reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict, deque
from datetime import timedelta

import pytest

from bursar.books import Books
from bursar.operators import trading
from tests.builders import at, make_df, with_sequential_ids
from tests.compare import assert_rows, collect_rows


@pytest.fixture(scope="module", params=["ordinary", "messy", "decimal amounts"])
def trades(request, spark, data_dir, messy_dir):
    if request.param != "decimal amounts":
        return Books.at(
            spark, str(messy_dir if request.param == "messy" else data_dir / "sf0.01")
        ).trades
    rng = random.Random(4)
    quotes = [
        {
            "base_asset": "ONLY",
            "side": rng.choice(["BUY", "SELL"]),
            "quantity": round(rng.uniform(0.01, 9), 6),
            "quote_quantity": round(rng.uniform(1, 900), 2),
            "accepted_at": at(1),
            "executed_at": at(1) + timedelta(hours=rng.randint(0, 300)),
        }
        for _ in range(3000)
    ]
    return trading.filter_valid_trades(
        make_df(spark, "rfqs", with_sequential_ids("rfq_id", quotes))
    )


def sort_trades_by_asset(trades):
    """Return each asset's trades as `(date, signed quantity, unit price)` tuples in execution order."""
    trades_by_asset = defaultdict(list)
    df = trades.select(
        "executed_at", "rfq_id", "base_asset", "side", "quantity", "quote_quantity"
    )
    for executed_at, _, asset, side, qty, notional in sorted(collect_rows(df)):
        trades_by_asset[asset].append(
            (executed_at.date(), qty if side == "BUY" else -qty, notional / qty)
        )
    return trades_by_asset.items()


def zero_if_negligible(amount):
    return 0 if abs(amount) < 0.0001 else amount


def test_average_cost_pnl(trades):
    expected = []
    for asset, asset_trades in sort_trades_by_asset(trades):
        position = avg_cost = realized = 0.0
        for _, qty, price in asset_trades:
            if position * qty >= 0:
                avg_cost = (abs(position) * avg_cost + abs(qty) * price) / abs(
                    position + qty
                )
            else:
                realized += math.copysign(min(abs(qty), abs(position)), position) * (
                    price - avg_cost
                )
                avg_cost = price if abs(qty) > abs(position) else avg_cost
            position += qty
        expected.append(
            (
                asset,
                len(asset_trades),
                position,
                avg_cost if position else None,
                zero_if_negligible(realized),
            )
        )
    assert_rows(trading.compute_average_cost_pnl(trades), expected)


def test_fifo_realized_pnl(trades):
    expected = []
    for asset, asset_trades in sort_trades_by_asset(trades):
        lots, daily_totals, position = (
            deque(),
            defaultdict(lambda: [0.0, 0.0, 0.0]),
            0.0,
        )
        for day, qty, price in asset_trades:
            position += qty
            daily_totals[day][2] = position
            while qty and lots and lots[0][0] * qty < 0:
                lot_qty, lot_price = lots.popleft()
                closed_qty = math.copysign(min(abs(lot_qty), abs(qty)), lot_qty)
                daily_totals[day][0] += abs(closed_qty)
                daily_totals[day][1] += closed_qty * (price - lot_price)
                qty += closed_qty
                if lot_qty != closed_qty:
                    lots.appendleft((lot_qty - closed_qty, lot_price))
            if qty:
                lots.append((qty, price))
        expected += [
            (asset, day, matched, zero_if_negligible(pnl), open_qty)
            for day, (matched, pnl, open_qty) in daily_totals.items()
        ]
    assert_rows(trading.compute_fifo_realized_pnl(trades), expected)
