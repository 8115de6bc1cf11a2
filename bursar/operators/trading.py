"""P&L on executed quotes: spread to market, FIFO, and moving average cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    lag,
    least,
    lit,
    log,
    signum,
    try_divide,
    when,
    window,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import market_pair
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import (
    ExactAmount,
    denoise,
    null_to_zero,
    total,
    normalize_negative_zero,
)
from bursar.functions.quotes import (
    BUY,
    SELL,
    is_executed,
    is_valid_tick,
    amount_for_side,
    signed_amount,
)
from bursar.functions.times import MARK_MINUTES, day_of, mark_at_or_before
from bursar.plans.joins import join_as_of
from bursar.plans.ordered import Ordering
from bursar.session import materialize

_TRADE_ORDER = ("executed_at", "rfq_id")


def filter_valid_trades(quotes: DataFrame) -> DataFrame:
    """Keep executed buys and sells with a non-null asset and positive amounts, and add `unit_price`."""
    return quotes.filter(
        is_executed()
        & all_not_null("base_asset")
        & col("side").isin(BUY, SELL)
        & (col("quantity") > 0)
        & (col("quote_quantity") > 0)
    ).withColumn("unit_price", try_divide(col("quote_quantity"), col("quantity")))


def compute_spread_to_market(
    trades: DataFrame, ticks: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Compute each trade's margin against the market price as of acceptance, or nulls if there is no price."""
    priced_trades = join_as_of(
        trades.select(
            "rfq_id", "base_asset", "side", "quantity", "quote_quantity", "accepted_at"
        ).withColumn("pair", market_pair(col("base_asset"), desk)),
        "accepted_at",
        ticks.filter(is_valid_tick()).select(
            "pair", "tick_at", "tick_id", col("price").alias("market_price")
        ),
        "tick_at",
        keys=["pair"],
        tiebreak="tick_id",
    )
    margin = normalize_negative_zero(
        signed_amount(col("quantity") * col("market_price") - col("quote_quantity"))
    )
    margin_pct = 100 * margin / col("quote_quantity")
    return priced_trades.select(
        "rfq_id",
        "base_asset",
        "tick_at",
        "market_price",
        margin.alias("margin"),
        margin_pct.alias("margin_pct"),
    )


def compute_fifo_realized_pnl(trades: DataFrame) -> DataFrame:
    """Compute the FIFO matched quantity, realized P&L and open quantity per asset and trading day.

    The n-th unit bought is matched with the n-th unit sold. At the end of a day, the first m = min(bought, sold)
    units are matched, and cumulative P&L is their sale proceeds minus their cost. This requires two lookups
    per day in the running totals instead of a queue of lots.
    """
    side_ordering = Ordering(["base_asset", "side"], _TRADE_ORDER)
    blocks = side_ordering.split(
        trades.select(
            *side_ordering.keys,
            *_TRADE_ORDER,
            "quantity",
            "quote_quantity",
            "unit_price",
        )
    )
    lots = side_ordering.running_sum(
        blocks, {"units": col("quantity"), "value": col("quote_quantity")}
    ).select(
        *side_ordering.keys,
        "unit_price",
        "units",
        (col("units") - col("quantity")).alias("units_before"),
        (col("value") - col("quote_quantity")).alias("value_before"),
    )

    daily_window = Window.partitionBy("base_asset").orderBy("trade_date")
    cumulative_bought = F.sum("bought").over(daily_window)
    cumulative_sold = F.sum("sold").over(daily_window)
    daily_positions = materialize(
        blocks.groupBy("base_asset", day_of("executed_at").alias("trade_date"))
        .agg(
            total(amount_for_side(BUY, "quantity")).alias("bought"),
            total(amount_for_side(SELL, "quantity")).alias("sold"),
        )
        .withColumns(
            {
                "matched": least(cumulative_bought, cumulative_sold),
                "open_quantity": cumulative_bought - cumulative_sold,
            }
        )
        .drop("bought", "sold")
    )
    daily_by_side = daily_positions.withColumn("side", explode(lit([BUY, SELL])))
    matched_value = col("value_before") + (col("matched") - col("units_before")) * col(
        "unit_price"
    )
    return (
        join_as_of(
            daily_by_side,
            "matched",
            lots,
            "units_before",
            keys=side_ordering.keys,
            tiebreak="units",
        )
        .groupBy(*daily_positions.columns)
        .agg(total(-signed_amount(matched_value)).alias("realized"))
        .select(
            "base_asset",
            "trade_date",
            (col("matched") - null_to_zero(lag("matched").over(daily_window))).alias(
                "matched_quantity"
            ),
            denoise(
                col("realized") - null_to_zero(lag("realized").over(daily_window))
            ).alias("realized_pnl"),
            "open_quantity",
        )
    )


def compute_average_cost_pnl(trades: DataFrame) -> DataFrame:
    """Compute each asset's final position, moving average cost and realized P&L.

    Average cost need not be computed sequentially: it is a weighted mean of trade prices since the position last
    opened or changed sign. A trade's initial weight is its share of the position, and each later increase dilutes
    it by a factor that depends only on the positions. A forward scan computes the positions and a reverse scan
    computes the dilution. Realized P&L is then net cash received plus the cost basis of the final position.
    """
    delta = ExactAmount("step")
    position = ExactAmount("position")
    trade_ordering = Ordering(["base_asset"], _TRADE_ORDER)
    blocks = trade_ordering.split(
        trades.withColumns(
            {
                **delta.split(signed_amount("quantity")),
                "spent": signed_amount("quote_quantity"),
            }
        ).select(
            "base_asset", *_TRADE_ORDER, "quantity", "unit_price", "spent", *delta.parts
        )
    )
    position_after = position.joined()
    position_before = position.minus(delta)
    resets_cost_basis = (signum(position_after) != signum(position_before)) & (
        position_after != 0
    )
    increases_position = signum(delta.joined()) == signum(position_before)
    classified_trades = trade_ordering.running_sum(
        blocks, position.summing(delta)
    ).withColumns(
        {
            "restart": resets_cost_basis.cast("int"),
            "share": when(resets_cost_basis, 1.0).when(
                increases_position, try_divide(col("quantity"), F.abs(position_after))
            ),
            "dilution": null_to_zero(
                when(
                    increases_position, log(try_divide(position_before, position_after))
                )
            ),
        }
    )
    suffix_sums = {"restarts_on": col("restart"), "dilution_on": col("dilution")}
    no_later_reset = col("restarts_on") == col("restart")
    weight = when(
        no_later_reset, col("share") * exp(col("dilution_on") - col("dilution"))
    )
    asset_totals = (
        trade_ordering.reversed()
        .running_sum(classified_trades, suffix_sums)
        .groupBy("base_asset")
        .agg(
            count("*").alias("trades"),
            F.sum("spent").alias("spent"),
            try_divide(F.sum(weight * col("unit_price")), F.sum(weight)).alias("cost"),
            *(
                F.sum(part).alias(name)
                for name, part in position.summing(delta).items()
            ),
        )
    )
    return asset_totals.select(
        "base_asset",
        "trades",
        position_after.alias("open_quantity"),
        when(position_after != 0, col("cost")).alias("average_cost"),
        denoise(position_after * null_to_zero("cost") - col("spent")).alias(
            "realized_pnl"
        ),
    )


def compute_hourly_volume(quotes: DataFrame) -> DataFrame:
    """Compute executed volume and net value per asset over one-hour windows that slide every five minutes.

    Quotes are pre-aggregated into five-minute buckets before being expanded into their twelve windows.
    """
    executed_quotes = quotes.filter(is_executed() & all_not_null("base_asset"))
    aggregates = {
        "quotes": count("*"),
        "volume": total("quote_quantity"),
        "net_value": total(signed_amount("quote_quantity")),
    }
    return (
        executed_quotes.groupBy(
            mark_at_or_before(col("executed_at")).alias("mark"), "base_asset"
        )
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy(
            window("mark", "1 hour", f"{MARK_MINUTES} minutes")["start"].alias(
                "window_start"
            ),
            "base_asset",
        )
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
