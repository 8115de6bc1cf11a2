"""Desk activity statistics computed with mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftrightunsigned,
    unix_date,
    xxhash64,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.quotes import is_executed
from bursar.functions.times import day_of, seconds_between
from bursar.plans.ordered import calendar_window
from bursar.session import materialize

# Quantiles have a rank error of at most 0.1%. Distinct counts have a relative standard error of 0.8%.
QUANTILE_ACCURACY = 1000
DISTINCT_PRECISION_BITS = 14
COUNTER_BITS = 14


def compute_execution_delay_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute quantiles of the acceptance-to-execution delay in seconds, per asset and overall (null asset)."""
    valid_quotes = quotes.filter(
        all_not_null("base_asset") & (col("executed_at") >= col("accepted_at"))
    )
    delay = seconds_between(col("accepted_at"), col("executed_at"))
    return _rollup_quantiles(
        valid_quotes, "base_asset", delay, (50, 95, 99), {"quotes": F.count("*")}
    )


def compute_difference_quantiles(
    positions: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Compute quantiles of the accounts' absolute nominal differences, per epoch and overall (null epoch)."""
    abs_diff = F.abs("nominal_difference")
    counts = {
        "row_count": F.count("*"),
        "over_threshold": count_if(abs_diff > desk.break_threshold),
    }
    return _rollup_quantiles(
        positions.filter(abs_diff.isNotNull()), "epoch", abs_diff, (50, 90, 99), counts
    )


def estimate_active_traders(quotes: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct trader counts for each trading day."""
    daily_sketches = (
        quotes.filter(is_executed() & all_not_null("trader_id"))
        .groupBy(day_of("executed_at").alias("trade_date"))
        .agg(
            F.count("*").alias("quotes"),
            hll_sketch_agg("trader_id", DISTINCT_PRECISION_BITS).alias("traders"),
        )
    )

    def estimate_traders_since(start_offset: int) -> Column:
        window = calendar_window(unix_date("trade_date")).rangeBetween(
            start_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("traders").over(window))

    return daily_sketches.select(
        "trade_date",
        "quotes",
        estimate_traders_since(Window.currentRow).alias("traders_day"),
        estimate_traders_since(-6).alias("traders_7d"),
        estimate_traders_since(Window.unboundedPreceding).alias("traders_to_date"),
    )


def find_heavy_hitter_holdings(
    ledger: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the account/asset keys with at least `min_share` of all ledger entries, and their exact counts.

    The first pass counts entries in a fixed number of hash buckets. A heavy hitter's bucket must also reach
    `min_share`, and at most 1 / `min_share` buckets can. Only their entries are then counted by key, so the long
    tail of the ledger is never shuffled (Fang et al., "Computing iceberg queries efficiently", VLDB 1998).
    """
    entries = ledger.filter(all_not_null("account", "asset"))
    bucket = shiftrightunsigned(xxhash64("account", "asset"), 64 - COUNTER_BITS)
    bucket_counts = materialize(entries.groupBy(bucket.alias("counter")).count())
    total = lit(bucket_counts.agg(F.sum("count")).first()[0]).cast("long")
    candidate_buckets = broadcast(
        bucket_counts.filter(col("count") / total >= min_share)
    )
    return (
        entries.join(candidate_buckets, bucket == col("counter"), "left_semi")
        .groupBy("account", "asset")
        .agg(F.count("*").alias("mutations"), total.alias("total_mutations"))
        .filter(col("mutations") / total >= min_share)
    )


def _rollup_quantiles(
    df: DataFrame,
    key: str,
    value: Column,
    percentiles: Sequence[int],
    counts: Mapping[str, Column],
) -> DataFrame:
    quantiles = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return df.rollup(key).agg(
        *(count.alias(name) for name, count in counts.items()),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
