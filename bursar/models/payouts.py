"""Forecasting daily reward payouts as an asset's recent level times a weekday factor shared by all assets."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from bursar.session import materialize

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 14
MIN_PAYOUTS = 14

# Pseudocount that shrinks each weekday factor toward 1, stabilizing it on small samples.
_PRIOR_DAYS = 2


def get_daily_payouts(rewards: DataFrame) -> DataFrame:
    """Return `(asset, flow_date, payout)` with the largest non-null payout per asset and day."""
    payouts = rewards.select(
        "asset", "flow_date", (col("earn_out") + col("stake_out")).alias("payout")
    ).dropna()
    return payouts.groupBy("asset", "flow_date").agg(F.max("payout").alias("payout"))


def forecast_week(payouts: DataFrame, start_date: date) -> DataFrame:
    """Return `(asset, flow_date, forecast)` for the week from `start_date`, using only earlier payouts."""
    age_days = datediff(lit(start_date), "flow_date")
    history = payouts.filter(age_days > 0).withColumn(
        "payout", greatest("payout", lit(0.0))
    )
    factor = _weekday_factor(history)
    # Sum in date order so the floating-point result is deterministic.
    by_date = Window.partitionBy("asset").orderBy("flow_date")
    window = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.pow(0.5, (age_days - F.min(age_days).over(window)) / HALF_LIFE_DAYS)
    level = F.sum(col("weight") * col("payout")).over(window) / F.sum(
        col("weight") * factor
    ).over(window)
    forecast_dates = sequence(
        lit(start_date), date_add(lit(start_date), HORIZON_DAYS - 1)
    )
    return (
        history.withColumns({"weight": weight, "points": count("*").over(window)})
        .filter(col("points") >= MIN_PAYOUTS)
        .select("asset", level.alias("level"))
        .distinct()
        .withColumn("flow_date", explode(forecast_dates))
        .select("asset", "flow_date", (col("level") * factor).alias("forecast"))
    )


def backtest_last_week(rewards: DataFrame) -> DataFrame:
    """Hold out the last week of payouts and return its forecasts alongside the `actual` values."""
    payouts = materialize(get_daily_payouts(rewards))
    end_date = payouts.agg(F.max("flow_date")).first()[0] or date(1970, 1, 1)
    forecasts = forecast_week(payouts, end_date - timedelta(days=HORIZON_DAYS - 1))
    return forecasts.join(payouts, ["asset", "flow_date"], "left").select(
        "asset", "flow_date", col("payout").alias("actual"), "forecast"
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return the weekday seasonality factor for `flow_date`, based on payouts relative to each asset's mean."""
    ratio = try_divide(col("payout"), avg("payout").over(Window.partitionBy("asset")))
    factor = (F.sum("relative") + _PRIOR_DAYS) / (count("relative") + _PRIOR_DAYS)
    weekdays = (
        history.withColumn("relative", ratio)
        .dropna()
        .groupBy(F.weekday("flow_date"))
        .agg(factor.cast("float"))
    )
    factors = dict(weekdays.collect())
    return lit([factors.get(weekday, 1.0) for weekday in range(7)])[
        F.weekday("flow_date")
    ]
