"""Queries for current and historical open inventory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bursar.books import Books, Inputs
from bursar.functions.nulls import all_not_null
from bursar.jobs import monitor
from bursar.operators import exposure, inventory
from bursar.queries.definitions import (
    BASKETS,
    DIRECTION,
    FALLBACK_PRICES,
    PNL,
    QUOTES,
    RISK,
    TICKS,
    round_to_cents,
)
from bursar.session import new_scratch_dir

_RISK = f"WITH {QUOTES}, {FALLBACK_PRICES}, {RISK}"
_ALERT = f"""kind, 'SIM Alert - ' || ticker || ' - ' || kind AS title,
       printf('Asset %s: PnL Position %.2f. Value Position %.2f.', ticker, current_pnl, {round_to_cents("current_delta")})
           AS message,
       1 AS priority"""
_LAST_ACCEPTANCE = "(SELECT max(accepted_at) FROM rfqs) AS logged_at"


def inventory_monitor_run(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the inventory monitor once and return its risk metrics."""
    risk_df = monitor.run_monitor(
        Books.at(spark, inputs), new_scratch_dir(spark), datetime.now(UTC)
    )
    return risk_df.drop("open_quotes")


INVENTORY_MONITOR_RUN_SQL = f"{_RISK} SELECT * FROM risk"


def inventory_risk(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the open quote count, exposure, PnL, limits and alert type per asset, without writing logs."""
    return Books.at(spark, inputs).risk


INVENTORY_RISK_SQL = f"""
{_RISK} SELECT ticker, open_quotes, risk.* EXCLUDE (ticker) FROM risk JOIN baskets USING (ticker)"""


def open_rfqs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return quotes that are accepted but not executed."""
    return Books.at(spark, inputs).open_quotes


OPEN_RFQS_SQL = f"WITH {QUOTES}, {BASKETS} SELECT * FROM waiting"


def export_open_rfqs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Export the open quotes and the USDT basket to CSV, then read back the exported open quotes."""
    books = Books.at(spark, inputs)
    output_dir = new_scratch_dir(spark)
    monitor.export_basket(books.open_quotes, output_dir, books.desk.settlement_asset)
    return monitor.export_quotes(books.open_quotes, output_dir)


EXPORT_OPEN_RFQS_SQL = OPEN_RFQS_SQL


def export_asset_basket(
    spark: SparkSession, inputs: Inputs, asset: str | None = None
) -> DataFrame:
    """Export the open quotes for one asset (USDT by default) to CSV, then read them back."""
    books = Books.at(spark, inputs)
    return monitor.export_basket(
        books.open_quotes, new_scratch_dir(spark), asset or books.desk.settlement_asset
    )


EXPORT_ASSET_BASKET_SQL = f"{OPEN_RFQS_SQL} WHERE base_asset = 'USDT'"


def asset_baskets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate open quotes by asset into gross amounts per side, net delta and break-even price."""
    return Books.at(spark, inputs).baskets.filter(all_not_null("base_asset"))


ASSET_BASKETS_SQL = f"""WITH {QUOTES}, {BASKETS},
sides AS (
    SELECT base_asset, count(*) AS open_quotes, count(*) - count({DIRECTION}) AS other_side_quotes,
           coalesce(sum(quantity) FILTER (side = 'BUY'), 0) AS buy_quantity,
           coalesce(sum(quantity) FILTER (side = 'SELL'), 0) AS sell_quantity,
           coalesce(sum(quote_quantity) FILTER (side = 'BUY'), 0) AS buy_value,
           coalesce(sum(quote_quantity) FILTER (side = 'SELL'), 0) AS sell_value
    FROM waiting WHERE base_asset IS NOT NULL GROUP BY base_asset)
SELECT *, buy_value - sell_value AS current_delta,
       (buy_value - sell_value) / nullif(buy_quantity - sell_quantity, 0) AS vwap
FROM sides"""


def net_open_delta(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the net open delta (buy value minus sell value) per asset."""
    return asset_baskets(spark, inputs).select("base_asset", "current_delta")


NET_OPEN_DELTA_SQL = f"SELECT base_asset, current_delta FROM ({ASSET_BASKETS_SQL})"


def net_vwap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the net VWAP (break-even price) of each asset's open quotes."""
    return asset_baskets(spark, inputs).select("base_asset", "vwap")


NET_VWAP_SQL = f"SELECT base_asset, vwap FROM ({ASSET_BASKETS_SQL})"


def rejected_baskets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return baskets whose PnL cannot be computed, with the rejection reason."""
    return inventory.rejected_baskets(Books.at(spark, inputs).baskets)


REJECTED_BASKETS_SQL = f"""WITH {QUOTES}, {BASKETS}
SELECT ticker,
       CASE WHEN ticker IS NULL THEN 'no_asset' WHEN current_delta = 0 THEN 'zero_delta' ELSE 'zero_quantity' END
           AS reject_reason,
       open_quotes, current_delta, net_quantity
FROM baskets WHERE ticker IS NULL OR current_delta = 0 OR net_quantity = 0"""


def mark_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the market price and a missing-price flag for each asset with open quotes."""
    books = Books.at(spark, inputs)
    return inventory.attach_market_prices(
        _get_open_tickers(books), books.prices, books.desk
    )


MARK_PRICES_SQL = f"""{_RISK}
SELECT ticker, coalesce(price, 0) AS price, market.price IS NULL AS price_missing
FROM baskets LEFT JOIN market ON pair = ticker || '/EUR' WHERE ticker IS NOT NULL"""


def risk_limits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the loss and exposure limits for each asset with open quotes."""
    books = Books.at(spark, inputs)
    return inventory.attach_limits(
        _get_open_tickers(books), books.limit_overrides, books.desk
    )


RISK_LIMITS_SQL = f"""{_RISK}
SELECT ticker, -1.0::DOUBLE AS threshold_pnl, 100.0::DOUBLE AS threshold_delta FROM baskets WHERE ticker IS NOT NULL"""


def open_pnl_pct(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the percentage PnL of each asset's open quotes, with the VWAP and market price."""
    return Books.at(spark, inputs).risk.select("ticker", "vwap", "price", "current_pnl")


OPEN_PNL_PCT_SQL = f"{_RISK} SELECT ticker, vwap, price, current_pnl FROM risk"


def classify_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each asset by the limits its open quotes breach, if any."""
    return Books.at(spark, inputs).risk.select(
        "ticker", "current_delta", "current_pnl", "kind"
    )


CLASSIFY_ALERTS_SQL = (
    f"{_RISK} SELECT ticker, current_delta, current_pnl, kind FROM risk"
)


def append_inventory_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append risk metrics as of the latest quote acceptance time and return the inventory log."""
    books = Books.at(spark, inputs)
    logs = monitor.MonitorLogs(spark, new_scratch_dir(spark))
    logs.log_risk(books.risk, _get_latest_acceptance_time(books))
    return logs.inventory.read()


APPEND_INVENTORY_LOG_SQL = f"""{_RISK}
SELECT ticker, {_LAST_ACCEPTANCE}, open_quotes, risk.* EXCLUDE (ticker, price_missing, kind)
FROM risk JOIN baskets USING (ticker)"""


def append_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append alerts as of the latest quote acceptance time and return the alerts table."""
    books = Books.at(spark, inputs)
    return _append_and_read_alerts(books, _get_latest_acceptance_time(books))


APPEND_ALERTS_SQL = f"{_RISK} SELECT ticker, {_LAST_ACCEPTANCE}, {_ALERT} FROM risk WHERE kind IS NOT NULL"


def alert_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append and return an alert message for each asset that currently breaches a limit."""
    return _append_and_read_alerts(Books.at(spark, inputs), datetime.now(UTC)).drop(
        "logged_at"
    )


ALERT_MESSAGES_SQL = f"{_RISK} SELECT ticker, {_ALERT} FROM risk WHERE kind IS NOT NULL"


def open_quote_ageing(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate open inventory by asset and quote age band."""
    return inventory.compute_quote_ageing(Books.at(spark, inputs).open_quotes)


OPEN_QUOTE_AGEING_SQL = f"""WITH {QUOTES}, {BASKETS},
aged AS (SELECT *, date_diff('microsecond', accepted_at, max(accepted_at) OVER ()) / 1e6 AS waited FROM waiting)
SELECT base_asset,
       CASE WHEN waited < 300 THEN 'under_5m' WHEN waited < 3600 THEN 'under_1h' WHEN waited < 86400 THEN 'under_1d'
            WHEN waited < 604800 THEN 'under_7d' ELSE 'older' END AS age_band,
       count(*) AS open_quotes, min(accepted_at) AS oldest_accepted_at,
       coalesce(sum({DIRECTION} * quote_quantity), 0) AS net_value,
       coalesce(sum(abs({DIRECTION}) * quote_quantity), 0) AS gross_value
FROM aged WHERE base_asset IS NOT NULL GROUP BY ALL"""


def inventory_log_backfill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backfill the five-minute inventory log over the full history and return it."""
    return monitor.backfill_log(Books.at(spark, inputs), new_scratch_dir(spark)).drop(
        "threshold_pnl", "threshold_delta"
    )


INVENTORY_LOG_BACKFILL_SQL = f"""WITH {QUOTES}, {TICKS},
edges AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, unnest([accepted_at, executed_at]) - INTERVAL 1 MICROSECOND)
              + INTERVAL 5 MINUTE AS mark
    FROM quotes WHERE base_asset IS NOT NULL),
marks AS (
    SELECT DISTINCT base_asset AS ticker, mark FROM edges
    WHERE (accepted_at <= mark AND coalesce(executed_at > mark, true))
       <> (accepted_at <= mark - INTERVAL 5 MINUTE AND coalesce(executed_at > mark - INTERVAL 5 MINUTE, true))),
sums AS (
    SELECT ticker, mark, count(rfq_id) AS open_quotes, coalesce(sum({DIRECTION} * quote_quantity), 0) AS current_delta,
           coalesce(sum({DIRECTION} * quantity), 0) AS net_quantity
    FROM marks LEFT JOIN quotes ON base_asset = ticker AND accepted_at <= mark AND coalesce(executed_at > mark, true)
    GROUP BY ALL),
priced AS (
    SELECT ticker, mark AS logged_at, open_quotes, current_delta,
           nullif(current_delta, 0) / nullif(net_quantity, 0) AS vwap, coalesce(price, 0) AS price
    FROM sums ASOF LEFT JOIN instants ON pair = ticker || '/EUR' AND mark >= tick_at)
SELECT *, {PNL} AS current_pnl FROM priced"""


def delta_limit_breaches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every interval in which an asset's open exposure exceeded its limit, regardless of duration."""
    books = Books.at(spark, inputs)
    return exposure.find_delta_limit_breaches(books.quotes, books.desk)


DELTA_LIMIT_BREACHES_SQL = f"""WITH {QUOTES},
moments AS (SELECT DISTINCT base_asset AS ticker, unnest([accepted_at, executed_at]) AS moment FROM quotes),
sizes AS (
    SELECT ticker, moment, abs(coalesce(sum({DIRECTION} * quote_quantity), 0)) AS size
    FROM moments
    LEFT JOIN quotes ON base_asset = ticker AND accepted_at <= moment AND coalesce(executed_at > moment, true)
    WHERE moment IS NOT NULL GROUP BY ALL),
ends AS (
    SELECT *, min(moment) FILTER (size <= 100) OVER (PARTITION BY ticker ORDER BY moment DESC) AS ended_at FROM sizes)
SELECT ticker, min(moment) AS started_at, ended_at, max(size) AS peak_delta FROM ends WHERE size > 100 GROUP BY ALL"""


def _get_open_tickers(books: Books) -> DataFrame:
    return books.baskets.select(col("base_asset").alias("ticker")).dropna()


def _get_latest_acceptance_time(books: Books) -> datetime:
    return books.quotes.agg(F.max("accepted_at")).first()[0] or datetime.now(UTC)


def _append_and_read_alerts(books: Books, run_time: datetime) -> DataFrame:
    logs = monitor.MonitorLogs(books.spark, new_scratch_dir(books.spark))
    logs.log_alerts(books.risk, run_time)
    return logs.alerts.read()
