"""Historical open inventory, reconstructed from quote acceptance and execution timestamps.

Each quote produces two delta events, one adding its amounts and one subtracting them, so the cost does not depend
on how long the quote stayed open.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import market_pair
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import ExactAmount, null_to_zero
from bursar.functions.quotes import is_valid_tick, signed_amount
from bursar.functions.times import mark_at_or_after
from bursar.operators.inventory import pnl_percent
from bursar.plans.latest import latest_per_key
from bursar.plans.ordered import Ordering


def compute_inventory_at_marks(
    quotes: DataFrame, ticks: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Reconstruct the inventory monitor's log at each five-minute mark where an asset's open quotes changed.

    Quotes and ticks are pre-aggregated by mark, so each asset's window partition has at most two rows per mark.
    """
    value = ExactAmount("value")
    units = ExactAmount("units")
    amounts = {
        "open_quotes": lit(1),
        **value.split(null_to_zero(signed_amount("quote_quantity"))),
        **units.split(null_to_zero(signed_amount("quantity"))),
    }
    deltas = _compute_exposure_deltas(
        quotes,
        mark_at_or_after(col("accepted_at")),
        mark_at_or_after(col("executed_at")),
        amounts,
    )
    valid_ticks = ticks.filter(
        is_valid_tick() & col("pair").endswith(market_pair(lit(""), desk))
    )
    mark_prices = latest_per_key(
        valid_ticks.select(
            "pair",
            mark_at_or_after(col("tick_at")).alias("at"),
            "tick_at",
            "tick_id",
            "price",
        ),
        ["pair", "at"],
        ["tick_at", "tick_id"],
    )
    prices_first_window = Window.partitionBy("pair").orderBy(
        "at", col("ticker").asc_nulls_first()
    )
    cumulative_window = prices_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {name: F.sum(name).over(cumulative_window) for name in amounts}
    return (
        deltas.withColumn("pair", market_pair(col("ticker"), desk))
        .unionByName(
            mark_prices.select("pair", "at", "price"), allowMissingColumns=True
        )
        .withColumns(
            {
                **running_totals,
                "price": last("price", ignorenulls=True).over(cumulative_window),
            }
        )
        .filter(all_not_null("ticker"))
        .select(
            "ticker",
            col("at").alias("logged_at"),
            "open_quotes",
            value.joined().alias("current_delta"),
            when(value.joined() != 0, try_divide(value.joined(), units.joined())).alias(
                "vwap"
            ),
            null_to_zero("price").alias("price"),
        )
        .withColumn("current_pnl", pnl_percent())
    )


def find_delta_limit_breaches(
    quotes: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return each asset's contiguous delta limit breach periods, at microsecond precision, with their peak exposure."""
    step = ExactAmount("step")
    delta = ExactAmount("delta")
    ordering = Ordering(["ticker"], ["at"])
    value = signed_amount("quote_quantity")
    deltas = _compute_exposure_deltas(
        quotes.filter(value.isNotNull()),
        col("accepted_at"),
        col("executed_at"),
        step.split(value),
    )
    abs_delta = F.abs(delta.joined())
    is_breached = abs_delta > desk.delta_limit
    was_breached = F.abs(delta.minus(step)) > desk.delta_limit
    breach_start = when(~was_breached, col("at"))
    breach_events = ordering.running_sum(
        ordering.split(deltas), delta.summing(step)
    ).filter(is_breached | was_breached)
    return (
        ordering.previous(breach_events, {"earlier_start": breach_start})
        .groupBy("ticker", coalesce(breach_start, "earlier_start").alias("started_at"))
        .agg(
            F.max(when(~is_breached, col("at"))).alias("ended_at"),
            F.max(abs_delta).alias("peak_delta"),
        )
    )


def _compute_exposure_deltas(
    quotes: DataFrame,
    open_time: Column,
    close_time: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Return the net change in each amount (quotes opened minus quotes closed) per ticker and timestamp `at`."""
    intervals = (
        quotes.filter(all_not_null("base_asset", "accepted_at"))
        .withColumns({"opens": open_time, "closes": close_time, **amounts})
        .filter(col("closes").isNull() | (col("closes") > col("opens")))
    )
    signs = {"opens": 1, "closes": -1}
    events = (
        struct(col(time_col).alias("at"), lit(sign).alias("sign"))
        for time_col, sign in signs.items()
    )
    return (
        intervals.select(
            col("base_asset").alias("ticker"), inline(array(*events)), *amounts
        )
        .filter(all_not_null("at"))
        .groupBy("ticker", "at")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in amounts))
    )
