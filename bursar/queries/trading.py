"""Queries for margin and PnL on executed quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.operators import trading
from bursar.queries.definitions import DIRECTION, QUOTES, TICKS, zero_if_negligible

_TRADES = f"""{QUOTES},
trades AS (
    SELECT * FROM quotes
    WHERE base_asset IS NOT NULL AND accepted_at IS NOT NULL AND executed_at IS NOT NULL AND side IN ('BUY', 'SELL')
      AND quantity > 0 AND quote_quantity > 0)"""


def quote_spread_to_market(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each trade's margin against the market price as of its acceptance time."""
    books = Books.at(spark, inputs)
    return trading.compute_spread_to_market(books.trades, books.ticks, books.desk)


QUOTE_SPREAD_TO_MARKET_SQL = f"""WITH {_TRADES}, {TICKS}
SELECT rfq_id, base_asset, tick_at, price AS market_price, {DIRECTION} * (quantity * price - quote_quantity) AS margin,
       100 * margin / quote_quantity AS margin_pct
FROM trades ASOF LEFT JOIN instants ON pair = base_asset || '/EUR' AND accepted_at >= tick_at"""


def fifo_realized_pnl(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily realized PnL per asset using FIFO lot matching."""
    return trading.compute_fifo_realized_pnl(Books.at(spark, inputs).trades)


FIFO_REALIZED_PNL_SQL = f"""WITH {_TRADES},
lots AS (
    SELECT *, quote_quantity / quantity AS unit_price,
           sum(quantity) OVER (PARTITION BY base_asset, side ORDER BY executed_at, rfq_id) AS upto
    FROM trades),
matches AS (
    SELECT b.base_asset, greatest(b.executed_at, s.executed_at)::DATE AS trade_date,
           s.unit_price - b.unit_price AS gain,
           least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS units
    FROM lots b JOIN lots s ON b.base_asset = s.base_asset AND b.side = 'BUY' AND s.side = 'SELL'
     AND b.upto > s.upto - s.quantity AND s.upto > b.upto - b.quantity),
realized AS (SELECT base_asset, trade_date, sum(units) AS matched, sum(units * gain) AS pnl FROM matches GROUP BY ALL),
days AS (
    SELECT base_asset, executed_at::DATE AS trade_date, sum({DIRECTION} * quantity) AS net FROM trades GROUP BY ALL)
SELECT base_asset, trade_date, coalesce(matched, 0) AS matched_quantity, {zero_if_negligible("coalesce(pnl, 0)")} AS realized_pnl,
       sum(net) OVER (PARTITION BY base_asset ORDER BY trade_date) AS open_quantity
FROM days LEFT JOIN realized USING (base_asset, trade_date)"""


def average_cost_pnl(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each asset's position, moving average cost and realized PnL after all trades."""
    return trading.compute_average_cost_pnl(Books.at(spark, inputs).trades)
