"""Reconcile snapshots by comparing current and target quantities, summed across all accounts.

A holding is keyed by epoch, snapshot timestamp, asset and price. Its gap, `diff_native`, is the current quantity minus
the target quantity. Late-arriving rows or multiple prices can give an asset several holdings in one epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import all_segments
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import total, normalize_negative_zero
from bursar.operators.corrections import apply_corrections

HOLDING_KEY = ("epoch", "snapshot_ts", "asset", "price")


def sum_holdings(positions: DataFrame) -> DataFrame:
    """Aggregate the row count and current and target quantities per holding. Rows with a null key column are dropped."""
    return (
        positions.filter(all_not_null(*HOLDING_KEY))
        .groupBy(*HOLDING_KEY)
        .agg(
            count("*").alias("source_rows"),
            total("current_quantity").alias("current_quantity"),
            total("global_desired_quantity").alias("target_quantity"),
        )
    )


def value_holdings(holding_totals: DataFrame) -> DataFrame:
    """Compute the gap and the nominal values of the gap and current quantity from the `sum_holdings` output."""
    gap = col("current_quantity") - col("target_quantity")
    return holding_totals.withColumns(
        {
            "current_nominal": normalize_negative_zero(
                col("current_quantity") * col("price")
            ),
            "diff_native": gap,
            "diff_nominal": normalize_negative_zero(gap * col("price")),
        }
    ).drop("target_quantity")


def reconcile_assets(positions: DataFrame) -> DataFrame:
    """Compute the gap for each holding, before corrections."""
    return value_holdings(sum_holdings(positions)).drop("source_rows")


def build_corrected_holdings(
    positions: DataFrame, corrections: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Reconcile the holdings and apply the manual corrections."""
    return apply_corrections(reconcile_assets(positions), corrections, desk)


def explode_segments(df: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Explode each row into one row per `segment` that its asset belongs to."""
    return df.withColumn("segment", explode(all_segments(desk)))
