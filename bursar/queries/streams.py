"""Queries that run a streaming job over all available input and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.queries.definitions import (
    DIRECTION,
    FALLBACK_PRICES,
    FEES,
    HOLDINGS,
    MERGED_QUOTES,
    POSITIONS,
    QUOTES,
    RISK,
    STABLE_ASSETS,
    TICKS,
)
from bursar.session import new_scratch_dir
from bursar.streaming.base import StreamJob
from bursar.streaming.breaks import BreakAlerts
from bursar.streaming.monitor import InventoryMonitor
from bursar.streaming.overdue import OverdueQuotes
from bursar.streaming.prices import PriceMarks, PriceStore
from bursar.streaming.totals import (
    FundingIncome,
    LedgerBalances,
    ReconciledAssets,
    TradedVolume,
)


def inventory_monitor_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the change feed and tick stream, and return risk metrics for the open inventory."""
    risk_df = _run_available_now(InventoryMonitor, spark, inputs)
    return risk_df.select(
        "ticker", "current_delta", "vwap", "price", "current_pnl", "kind"
    )


INVENTORY_MONITOR_STREAM_SQL = f"""WITH {MERGED_QUOTES}, {TICKS}, market AS (SELECT pair, price FROM last_ticks), {RISK}
SELECT ticker, current_delta, vwap, price, current_pnl, kind FROM risk"""


def stream_reconcile_assets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the snapshot stream and return each holding's uncorrected gap."""
    holdings_df = _run_available_now(ReconciledAssets, spark, inputs)
    return holdings_df.select(
        "epoch",
        "snapshot_ts",
        "asset",
        "price",
        "source_rows",
        "diff_native",
        "diff_nominal",
        "current_nominal",
    )


STREAM_RECONCILE_ASSETS_SQL = f"""WITH {POSITIONS}, {HOLDINGS}
SELECT epoch, snapshot_ts, asset, price, source_rows, computed_gap AS diff_native, computed_gap * price AS diff_nominal,
       held * price AS current_nominal
FROM computed"""


def stream_break_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the snapshot and correction streams, and return unresolved reconciliation breaks."""
    return _run_available_now(BreakAlerts, spark, inputs)


STREAM_BREAK_ALERTS_SQL = f"""WITH {POSITIONS}, {HOLDINGS}
SELECT asset, epoch, previous_epoch, gap - d0 AS delta_native, (gap - d0) * price AS delta_nominal
FROM steps WHERE asset NOT IN {STABLE_ASSETS} AND abs((gap - d0) * price) > 2000"""


def stream_funding_income(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the ledger stream and return funding income per account and reconciliation day."""
    return _run_available_now(FundingIncome, spark, inputs)


STREAM_FUNDING_INCOME_SQL = f"""WITH {FEES},
placed AS (SELECT *, (booked_at - INTERVAL 22 HOUR)::DATE + INTERVAL 22 HOUR AS period_start FROM fees)
SELECT period_start, account, count(*) FILTER (booked_at > period_start) AS fees,
       coalesce(sum(quantity) FILTER (booked_at > period_start), 0) AS income,
       coalesce(sum(quantity) FILTER (booked_at = period_start), 0) AS on_boundary
FROM placed WHERE booked_at IS NOT NULL GROUP BY period_start, account"""


def stream_ledger_balances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the ledger stream and return the booked balance per account and asset."""
    return _run_available_now(LedgerBalances, spark, inputs)


STREAM_LEDGER_BALANCES_SQL = """
SELECT account, asset, count(*) AS mutations, coalesce(sum(quantity) FILTER (quantity > 0), 0) AS inflow,
       coalesce(sum(quantity) FILTER (quantity < 0), 0) AS outflow, coalesce(sum(quantity), 0) AS balance,
       max(booked_at) AS last_booked_at
FROM ledger_mutations WHERE account IS NOT NULL AND asset IS NOT NULL GROUP BY account, asset"""


def stream_traded_volume(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the quote stream and return executed volume per asset in one-hour windows sliding every five minutes."""
    return _run_available_now(TradedVolume, spark, inputs)


STREAM_TRADED_VOLUME_SQL = f"""WITH {QUOTES},
copies AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, executed_at) - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM quotes WHERE base_asset IS NOT NULL AND accepted_at IS NOT NULL AND executed_at IS NOT NULL)
SELECT window_start, base_asset, count(*) AS quotes, coalesce(sum(quote_quantity), 0) AS volume,
       coalesce(sum({DIRECTION} * quote_quantity), 0) AS net_value
FROM copies GROUP BY ALL"""


def stream_price_store(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the tick stream and return the latest price per pair, using fallback prices for pairs without ticks."""
    return _run_available_now(PriceStore, spark, inputs)


STREAM_PRICE_STORE_SQL = f"""WITH {TICKS}, {FALLBACK_PRICES}
SELECT pair, price, tick_at, 'tick' AS origin FROM last_ticks UNION ALL
SELECT pair, coalesce(price, 0), NULL, if(price IS NULL, 'unreadable', 'fallback')
FROM market ANTI JOIN last_ticks USING (pair)"""


def stream_price_marks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the tick stream and return five-minute OHLC prices per pair."""
    return _run_available_now(PriceMarks, spark, inputs)


STREAM_PRICE_MARKS_SQL = f"""WITH {TICKS}
SELECT pair, time_bucket(INTERVAL 5 MINUTE, tick_at) AS window_start, count(*) AS ticks,
       first(price ORDER BY tick_at, tick_id) AS first_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY tick_at, tick_id) AS last_price
FROM ticks WHERE received_at <= tick_at + INTERVAL 5 MINUTE GROUP BY ALL"""


def stream_overdue_quotes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process the change feed and return quotes that stayed open for more than five minutes."""
    return _run_available_now(OverdueQuotes, spark, inputs)


STREAM_OVERDUE_QUOTES_SQL = """WITH lives AS (
    SELECT rfq_id, min(accepted_at) FILTER (op <> 'D') AS accepted_at,
           min(executed_at) FILTER (op <> 'D') AS executed_at,
           min(if(op = 'D', changed_at, executed_at)) AS closed_at, max(max(changed_at)) OVER () AS feed_end
    FROM rfq_changes GROUP BY rfq_id)
SELECT rfq_id, accepted_at, closed_at,
       date_diff('microsecond', accepted_at, coalesce(closed_at, feed_end)) / 1e6 AS waited_seconds,
       CASE WHEN closed_at IS NULL THEN 'open' WHEN closed_at = executed_at THEN 'executed' ELSE 'removed' END
           AS outcome
FROM lives WHERE waited_seconds > 300"""


def _run_available_now(
    job: type[StreamJob], spark: SparkSession, inputs: Inputs
) -> DataFrame:
    return job(Books.at(spark, inputs), new_scratch_dir(spark)).catch_up()
