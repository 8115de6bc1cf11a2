"""Open inventory risk from quotes that have been accepted but not yet executed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    min_by,
    signum,
    struct,
    try_divide,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import market_pair
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import (
    exact_sum,
    null_to_zero,
    round_cents,
    total,
    normalize_negative_zero,
)
from bursar.functions.quotes import BUY, SELL, is_open, amount_for_side
from bursar.functions.times import timestamp_literal

# Alert templates use the wording that recipients expect.
ALERT_TITLE = "SIM Alert - %s - %s"
ALERT_MESSAGE = "Asset %s: PnL Position %.2f. Value Position %.2f."

AGE_BANDS = {
    "under_5m": timedelta(minutes=5),
    "under_1h": timedelta(hours=1),
    "under_1d": timedelta(days=1),
    "under_7d": timedelta(days=7),
}


def open_quotes(quotes: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Return the quotes that are accepted but not executed."""
    pending_quotes = quotes.filter(is_open())
    if not desk.one_quote_per_asset:
        return pending_quotes
    first_quote = min_by(struct(*quotes.columns), "rfq_id").alias("first")
    return pending_quotes.groupBy("base_asset").agg(first_quote).select("first.*")


def build_asset_baskets(pending_quotes: DataFrame) -> DataFrame:
    """Aggregate open quotes into one basket per asset. Quotes with a null asset form a separate basket.

    `current_delta` is the buy value minus the sell value. `vwap` is that delta divided by the net quantity, so it is
    the basket's break-even price and can be negative.
    """
    baskets = pending_quotes.groupBy("base_asset").agg(
        count("*").alias("open_quotes"),
        (count("*") - count_if(col("side").isin(BUY, SELL))).alias("other_side_quotes"),
        exact_sum(amount_for_side(BUY, "quantity")).alias("buy_quantity"),
        exact_sum(amount_for_side(SELL, "quantity")).alias("sell_quantity"),
        exact_sum(amount_for_side(BUY, "quote_quantity")).alias("buy_value"),
        exact_sum(amount_for_side(SELL, "quote_quantity")).alias("sell_value"),
    )
    delta = col("buy_value") - col("sell_value")
    return baskets.withColumns(
        {
            "current_delta": delta,
            "vwap": normalize_negative_zero(try_divide(delta, _net_quantity())),
        }
    )


def rejected_baskets(baskets: DataFrame) -> DataFrame:
    """Return the baskets whose PnL cannot be computed, each with the first matching rejection reason."""
    return baskets.select(
        col("base_asset").alias("ticker"),
        _reject_reason().alias("reject_reason"),
        "open_quotes",
        "current_delta",
        _net_quantity().alias("net_quantity"),
    ).filter(all_not_null("reject_reason"))


def compute_exposures(baskets: DataFrame) -> DataFrame:
    """Return `(ticker, open_quotes, current_delta, vwap)` for each basket that is not rejected."""
    valid_baskets = baskets.filter(_reject_reason().isNull())
    return valid_baskets.select(
        col("base_asset").alias("ticker"), "open_quotes", "current_delta", "vwap"
    )


def attach_market_prices(
    df: DataFrame, prices: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Add each ticker's `price` in the reporting currency. Missing prices default to 0 and set `price_missing`."""
    joined = df.join(
        prices.select("pair", "price"),
        col("pair") == market_pair(col("ticker"), desk),
        "left",
    )
    return joined.withColumns(
        {"price": null_to_zero("price"), "price_missing": col("price").isNull()}
    ).drop("pair")


def pnl_percent() -> Column:
    """Compute percentage PnL at `price` relative to `vwap`, to two decimals. Short baskets gain when the price falls."""
    return round_cents(
        try_divide(col("price") - col("vwap"), col("vwap"))
        * signum("current_delta")
        * 100
    )


def attach_limits(
    df: DataFrame, overrides: DataFrame | None = None, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Add `threshold_pnl` and `threshold_delta` from each ticker's strictest override, defaulting to the desk limits."""
    default_limits = {
        "threshold_pnl": lit(float(desk.pnl_limit)),
        "threshold_delta": lit(float(desk.delta_limit)),
    }
    if overrides is None:
        return df.withColumns(default_limits)
    strictest_overrides = overrides.groupBy("ticker").agg(
        F.max("threshold_pnl").alias("threshold_pnl"),
        F.min("threshold_delta").alias("threshold_delta"),
    )
    joined = df.join(strictest_overrides, "ticker", "left")
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in default_limits.items()}
    )


def alert_kind() -> Column:
    """Classify a risk row's limit breaches. Comparisons are strict, so a row exactly at either limit gets no alert."""
    pnl = col("current_pnl")
    abs_delta = F.abs("current_delta")
    pnl_limit = col("threshold_pnl")
    delta_limit = col("threshold_delta")
    return (
        when((pnl < pnl_limit) & (abs_delta < delta_limit), "PNL")
        .when((pnl > pnl_limit) & (abs_delta > delta_limit), "DELTA")
        .when((pnl < pnl_limit) & (abs_delta > delta_limit), "PNL AND DELTA")
    )


def compute_inventory_risk(
    baskets: DataFrame,
    prices: DataFrame,
    overrides: DataFrame | None = None,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return one risk row per valid basket: exposure, break-even price, market price, PnL, limits and alert kind."""
    marked_to_market = attach_market_prices(
        compute_exposures(baskets), prices, desk
    ).withColumn("current_pnl", pnl_percent())
    return attach_limits(marked_to_market, overrides, desk).withColumn(
        "kind", alert_kind()
    )


def build_alert_messages(risk: DataFrame, priority: int = 1) -> DataFrame:
    """Build a notification for each risk row that breaches a limit."""
    return risk.filter(all_not_null("kind")).select(
        "ticker",
        "kind",
        format_string(ALERT_TITLE, "ticker", "kind").alias("title"),
        format_string(
            ALERT_MESSAGE, "ticker", "current_pnl", round_cents(col("current_delta"))
        ).alias("message"),
        lit(priority).alias("priority"),
    )


def compute_quote_ageing(
    pending_quotes: DataFrame, report_time: datetime | None = None
) -> DataFrame:
    """Aggregate open quotes by asset and age band as of `report_time`, which defaults to the latest acceptance time."""
    as_of = (
        timestamp_literal(report_time)
        if report_time
        else pending_quotes.agg(F.max("accepted_at")).scalar()
    )
    age_band = coalesce(
        *(when(col("age") < limit, name) for name, limit in AGE_BANDS.items()),
        lit("older"),
    )
    buy_value = total(amount_for_side(BUY, "quote_quantity"))
    sell_value = total(amount_for_side(SELL, "quote_quantity"))
    return (
        pending_quotes.filter(all_not_null("base_asset"))
        .withColumn("age", as_of - col("accepted_at"))
        .groupBy("base_asset", age_band.alias("age_band"))
        .agg(
            count("*").alias("open_quotes"),
            F.min("accepted_at").alias("oldest_accepted_at"),
            (buy_value - sell_value).alias("net_value"),
            (buy_value + sell_value).alias("gross_value"),
        )
    )


def _net_quantity() -> Column:
    return col("buy_quantity") - col("sell_quantity")


def _reject_reason() -> Column:
    return (
        when(col("base_asset").isNull(), "no_asset")
        .when(col("current_delta") == 0, "zero_delta")
        .when(_net_quantity() == 0, "zero_quantity")
    )
