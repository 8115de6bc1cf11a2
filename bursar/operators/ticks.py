"""Aggregation of market ticks into five-minute price marks, and validation of snapshot prices against ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.numbers import normalize_negative_zero
from bursar.functions.quotes import is_valid_tick
from bursar.functions.times import mark_at_or_before
from bursar.operators.holdings import HOLDING_KEY
from bursar.plans.joins import join_as_of
from bursar.plans.latest import latest_per_key
from bursar.plans.small import broadcast_if_small, pin

MAX_DELAY = timedelta(minutes=5)

_TICK_TYPE = "struct<tick_at: timestamp_ntz, tick_id: bigint, price: double>"
MARK_SCHEMA = {
    "pair": "string",
    "window_start": "timestamp_ntz",
    "ticks": "bigint",
    "high_price": "double",
    "low_price": "double",
    "first_tick": _TICK_TYPE,
    "last_tick": _TICK_TYPE,
}


def tick_reject_reason() -> Column:
    """Return `unusable` for an invalid tick, `late` if received over `MAX_DELAY` after its event time, else null."""
    is_late = col("received_at") - col("tick_at") > MAX_DELAY
    return when(~is_valid_tick(), "unusable").when(is_late, "late")


def price_marks(ticks: DataFrame) -> DataFrame:
    """Aggregate non-rejected ticks into one `MARK_SCHEMA` row per pair and five-minute window.

    `ticks` must already be deduplicated.
    """
    tick = struct("tick_at", "tick_id", "price")
    single_tick_marks = ticks.filter(tick_reject_reason().isNull()).select(
        "pair",
        mark_at_or_before(col("tick_at")).alias("window_start"),
        lit(1).alias("ticks"),
        col("price").alias("high_price"),
        col("price").alias("low_price"),
        tick.alias("first_tick"),
        tick.alias("last_tick"),
    )
    return combine_marks(single_tick_marks)


def combine_marks(marks: DataFrame) -> DataFrame:
    """Merge partial marks, built from disjoint sets of ticks, into one mark per pair and window."""
    return marks.groupBy("pair", "window_start").agg(
        F.sum("ticks").alias("ticks"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )


def check_prices(
    holdings: DataFrame,
    calendar: DataFrame,
    ticks: DataFrame,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """As-of join each holding to the latest valid tick and compute its misstatements against that market price.

    A tick may quote the asset in USD, or in the reporting currency if the epoch has an FX rate. The reporting
    currency itself is not checked. Holdings with no matching tick are retained.
    """
    candidate_pairs = array(
        *(
            struct(
                concat("asset", lit(f"/{currency}")).alias("pair"), rate.alias("rate")
            )
            for currency, rate in (("USD", lit(1.0)), (desk.fx_asset, col("fx")))
        )
    )
    holdings_by_pair = (
        holdings.filter(col("asset") != desk.fx_asset)
        .join(broadcast_if_small(pin(calendar.select("epoch", "fx"))), "epoch", "left")
        .select(
            *HOLDING_KEY, "current_quantity", "diff_native", inline(candidate_pairs)
        )
        .filter("rate IS NOT NULL")
    )
    quotes = ticks.filter(is_valid_tick()).select(
        "pair", "tick_at", "tick_id", col("price").alias("quote")
    )
    holdings_with_quotes = join_as_of(
        holdings_by_pair, "snapshot_ts", quotes, "tick_at", ["pair"], "tick_id"
    )
    market_price = col("quote") * col("rate")
    price_error = col("price") - market_price
    return latest_per_key(
        holdings_with_quotes, HOLDING_KEY, ["tick_at", "tick_id"]
    ).select(
        *HOLDING_KEY,
        when(isnotnull("tick_at"), col("pair")).alias("pair"),
        "tick_at",
        market_price.alias("market_price"),
        normalize_negative_zero(col("current_quantity") * price_error).alias(
            "held_misstatement"
        ),
        normalize_negative_zero(col("diff_native") * price_error).alias(
            "gap_misstatement"
        ),
    )
