"""Attribution of the equity change between two snapshots. Every public function takes the output of `pair_totals`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    format_number,
    lit,
    row_number,
    try_divide,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import SEGMENTS
from bursar.functions.numbers import denoise, total
from bursar.operators.holdings import explode_segments
from bursar.plans.small import pin

EXPOSURE_METRICS = (
    "equity_t",
    "equity_t_1",
    "long_equity",
    "short_equity",
    "equity_lag",
)
EFFECT_METRICS = (
    "delta_equity",
    "delta_price_diff",
    "delta_pos_diff",
    "delta_fx_diff",
    "delta_market_diff",
)


def segment_overview(
    totals: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return the `EXPOSURE_METRICS` and `EFFECT_METRICS` for each run and segment.

    The price, position and FX effects sum to the change in equity. Amounts are in the reporting currency, and are
    null if they depend on a snapshot without a valid FX rate.
    """
    return _to_overview(_aggregate_by_segment(totals, runs, desk))


def overview_report(
    totals: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return the segment overview unpivoted to one row per metric.

    `amount` is truncated to an integer, and `shown` is that amount formatted with thousands separators.
    """
    return _to_report(_aggregate_by_segment(totals, runs, desk))


def build_overview_and_report(
    totals: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `segment_overview` and `overview_report` in a single pass over `totals`."""
    segment_totals = pin(_aggregate_by_segment(totals, runs, desk))
    return _to_overview(segment_totals), _to_report(segment_totals)


def _to_overview(segment_totals: DataFrame) -> DataFrame:
    metric_cols = (
        denoise(value).alias(name) for name, value in _overview_metrics().items()
    )
    return segment_totals.select("run_id", "segment", *metric_cols)


def _to_report(segment_totals: DataFrame) -> DataFrame:
    metric_cols = (
        value.try_cast("long").alias(name)
        for name, value in _overview_metrics().items()
    )
    return (
        segment_totals.select("run_id", "segment", *metric_cols)
        .unpivot(
            ["run_id", "segment"],
            [*EXPOSURE_METRICS, *EFFECT_METRICS],
            "metric",
            "amount",
        )
        .withColumn("shown", format_number("amount", 0))
    )


def compute_aum_change(
    totals: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return the AUM at both endpoints and its change per run and segment, using each endpoint's own FX rate."""
    aum_t = _convert_currency("held_t", "fx_t")
    aum_t_1 = _convert_currency("held_t_1", "fx_t_1")
    return _aggregate_by_segment(totals, runs, desk).select(
        "run_id",
        "segment",
        denoise(aum_t).alias("aum_t"),
        denoise(aum_t_1).alias("aum_t_1"),
        denoise(aum_t - aum_t_1).alias("delta_aum"),
    )


def top_equity_drivers(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` assets per run by the magnitude of their combined price and position effects."""
    effects = totals.select(
        "run_id",
        "asset",
        denoise(col("price_effect")).alias("price_effect"),
        denoise(col("position_effect")).alias("position_effect"),
        denoise(col("price_effect") + col("position_effect")).alias("total_effect"),
    )
    # Spark applies the rank limit in each task before the shuffle, so no partition receives all of a run's rows.
    rank_window = Window.partitionBy("run_id").orderBy(
        F.abs("total_effect").desc(), "asset"
    )
    return (
        effects.filter(col("total_effect") != 0)
        .withColumn("driver_rank", row_number().over(rank_window))
        .filter(col("driver_rank") <= count)
        .select(
            "run_id",
            col("driver_rank").cast("long"),
            "asset",
            "price_effect",
            "position_effect",
            "total_effect",
        )
    )


def _aggregate_by_segment(totals: DataFrame, runs: DataFrame, desk: Desk) -> DataFrame:
    """Sum `totals` by run and segment. An extra row per group supplies the FX rates and preserves empty segments."""
    fx_rates = runs.select(
        "run_id", "fx_t", "fx_t_1", explode(lit(list(SEGMENTS))).alias("segment")
    )
    sum_exprs = (
        total(name).alias(name)
        for name in totals.columns
        if name not in ("run_id", "asset")
    )
    return (
        explode_segments(totals, desk)
        .unionByName(fx_rates, allowMissingColumns=True)
        .groupBy("run_id", "segment")
        .agg(F.max("fx_t").alias("fx_t"), F.max("fx_t_1").alias("fx_t_1"), *sum_exprs)
    )


def _convert_currency(amount_col: str, rate_col: str) -> Column:
    return try_divide(col(amount_col), col(rate_col))


def _overview_metrics() -> dict[str, Column]:
    equity_t = _convert_currency("value_t", "fx_t")
    equity_t_1 = _convert_currency("value_t_1", "fx_t_1")
    price_effect = _convert_currency("price_effect", "fx_t")
    fx_effect = _convert_currency("value_t_1", "fx_t") - equity_t_1
    return {
        "equity_t": equity_t,
        "equity_t_1": equity_t_1,
        "long_equity": _convert_currency("long_value", "fx_t"),
        "short_equity": _convert_currency("short_value", "fx_t"),
        "equity_lag": _convert_currency("lag_value", "fx_t"),
        "delta_equity": equity_t - equity_t_1,
        "delta_price_diff": price_effect,
        "delta_pos_diff": _convert_currency("position_effect", "fx_t"),
        "delta_fx_diff": fx_effect,
        "delta_market_diff": price_effect + fx_effect,
    }
