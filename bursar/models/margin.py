"""Estimation of the trading account's realized margin on traded volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import null_to_zero
from bursar.operators.income import estimate_trading_income
from bursar.operators.runs import endpoint_delta, compare_endpoints


def fit_margin(
    positions: DataFrame,
    quotes: DataFrame,
    runs: DataFrame,
    min_points: int = 3,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Regress run income on volume per asset, without an intercept, and compare the slope with the margin band."""
    low, high = desk.margin_band
    volumes = estimate_trading_income(quotes, runs, desk).withColumnRenamed(
        "base_asset", "asset"
    )
    trading_positions = positions.filter(col("account") == desk.trading_account)
    surpluses = compare_endpoints(
        trading_positions, runs, ["asset"], {"surplus": col("nominal_difference")}
    )
    volume = col("volume")
    income = null_to_zero(endpoint_delta("surplus"))
    rate = col("margin_rate")
    return (
        volumes.filter(all_not_null("asset") & (volume > 0))
        .join(surpluses, ["run_id", "asset"], "left")
        .groupBy("asset")
        .agg(
            count("*").alias("points"),
            try_divide(F.sum(volume * income), F.sum(volume * volume)).alias(
                "margin_rate"
            ),
        )
        .filter(col("points") >= min_points)
        .withColumn(
            "verdict",
            when(rate < low, "below").when(rate > high, "above").otherwise("within"),
        )
    )
