"""Time series analysis of each asset's gap across snapshots.

A level is an asset's corrected gap and maximum price at one epoch. Positions are aggregated across accounts first,
so each window partition has one row per snapshot regardless of the asset's input row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lag,
    lead,
    least,
    rank,
    row_number,
    struct,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import is_stable
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import denoise, total
from bursar.operators.corrections import apply_corrections
from bursar.operators.runs import with_previous_epoch
from bursar.plans.ordered import calendar_window
from bursar.plans.small import broadcast_if_small, pin

SNAPSHOTS_PER_PAGE = 256


def sum_levels(positions: DataFrame) -> DataFrame:
    """Compute the maximum price and uncorrected gap per epoch and asset, ignoring rows with a null price."""
    gap = total("current_quantity") - total("global_desired_quantity")
    priced_positions = positions.filter(all_not_null("asset", "price"))
    return priced_positions.groupBy("epoch", "asset").agg(
        F.max("price").alias("price"), gap.alias("diff_native")
    )


def build_asset_levels(positions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the levels `(epoch, asset, price, diff_native)` with manual corrections applied."""
    return apply_corrections(sum_levels(positions), corrections).select(
        "epoch", "asset", "price", "diff_native"
    )


def add_level_changes(levels: DataFrame) -> DataFrame:
    """Add each asset's previous level and the gap delta since then. Both are null on the asset's first row."""
    window = _asset_window()
    gap_delta = col("diff_native") - col("previous_gap")
    return levels.withColumns(
        {
            "previous_epoch": lag("epoch").over(window),
            "previous_gap": lag("diff_native").over(window),
            "previous_price": lag("price").over(window),
        }
    ).withColumns(
        {"delta_native": gap_delta, "delta_nominal": gap_delta * col("price")}
    )


def chained_attribution(levels: DataFrame) -> DataFrame:
    """Compute the price and position effects between each asset's consecutive levels, with running totals."""
    price_effect = (col("price") - col("previous_price")) * col("previous_gap")
    position_effect = col("delta_nominal")
    return (
        add_level_changes(levels)
        .filter(all_not_null("previous_epoch"))
        .select(
            "asset",
            "epoch",
            "previous_epoch",
            denoise(price_effect).alias("price_effect"),
            denoise(position_effect).alias("position_effect"),
            denoise(F.sum(price_effect).over(_asset_window())).alias("price_to_date"),
            denoise(F.sum(position_effect).over(_asset_window())).alias(
                "position_to_date"
            ),
        )
    )


def gap_episodes(
    levels: DataFrame, positions: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Find sequences of consecutive snapshots in which an asset's absolute nominal gap exceeds the threshold."""
    abs_nominal_gap = F.abs(col("diff_native") * col("price"))
    return (
        levels.filter(abs_nominal_gap > desk.break_threshold)
        .join(broadcast_if_small(_build_epoch_sequence(positions)), "epoch")
        .withColumn("stretch", col("place") - row_number().over(_asset_window()))
        .groupBy("asset", "stretch")
        .agg(
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            count("*").alias("snapshots"),
            F.max(abs_nominal_gap).alias("peak_value"),
            bool_or("is_last").alias("still_open"),
        )
        .drop("stretch")
    )


def break_reversals(levels: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Find each break in a crypto asset's gap and the first later snapshot at which the gap reverted.

    Each asset's levels are grouped into fixed-size pages. A break is joined only to later pages whose min/max
    gap range comes within the threshold of the pre-break gap.
    """

    def is_reverted(gap: Column) -> Column:
        return F.abs((gap - col("previous_gap")) * col("price")) <= desk.break_threshold

    changes = add_level_changes(levels.filter(~is_stable(desk))).withColumn(
        "place", row_number().over(_asset_window())
    )
    breaks = changes.filter(F.abs("delta_nominal") > desk.break_threshold)
    pages = changes.groupBy(
        col("asset").alias("page_asset"), floor(col("place") / SNAPSHOTS_PER_PAGE)
    ).agg(
        collect_list(struct("place", "epoch", "diff_native", "price")).alias("page"),
        F.max("place").alias("last_place"),
        F.min("diff_native").alias("lowest"),
        F.max("diff_native").alias("highest"),
    )
    closest_gap = least(greatest("previous_gap", "lowest"), "highest")
    is_candidate_page = (
        (col("asset") == col("page_asset"))
        & (col("last_place") > col("place"))
        & is_reverted(closest_gap)
    )
    reversals = F.filter(
        "page",
        lambda level: (level["place"] > col("place"))
        & is_reverted(level["diff_native"]),
    )
    return (
        breaks.join(pages, is_candidate_page, "left")
        .groupBy("asset", "epoch", "place", "delta_nominal")
        .agg(F.min(array_min(reversals)).alias("cleared"))
        .select(
            "asset",
            "epoch",
            col("delta_nominal").alias("break_nominal"),
            col("cleared.epoch").alias("cleared_epoch"),
            (col("cleared.place") - col("place"))
            .cast("long")
            .alias("snapshots_to_clear"),
        )
    )


def compute_price_stress(levels: DataFrame, positions: DataFrame) -> DataFrame:
    """Simulate the P&L of the latest long and short gaps under each historical epoch's price returns."""
    epochs = _build_epoch_sequence(positions)
    window = _asset_window()
    previous_price = when(
        lag("epoch").over(window) == col("previous_epoch"), lag("price").over(window)
    )
    price_return = when(
        (col("price") > 0) & (previous_price > 0), col("price") / previous_price - 1
    )
    exposure = F.max(when(col("is_last"), col("diff_native") * col("price"))).over(
        Window.partitionBy("asset")
    )
    scenarios = levels.join(broadcast_if_small(epochs), "epoch").select(
        "epoch", exposure.alias("exposure"), (exposure * price_return).alias("pnl")
    )
    return (
        scenarios.filter(all_not_null("pnl"))
        .unionByName(
            epochs.filter(col("place") > 1).select("epoch"), allowMissingColumns=True
        )
        .groupBy("epoch")
        .agg(
            total(when(col("exposure") > 0, col("pnl"))).alias("long_pnl"),
            total(when(col("exposure") < 0, col("pnl"))).alias("short_pnl"),
        )
        .withColumn("total_pnl", col("long_pnl") + col("short_pnl"))
        .withColumn("loss_rank", rank().over(calendar_window("total_pnl")).cast("long"))
    )


def _asset_window() -> WindowSpec:
    return Window.partitionBy("asset").orderBy("epoch")


def _build_epoch_sequence(positions: DataFrame) -> DataFrame:
    """Return the distinct epochs with their ascending row number (`place`), previous epoch and `is_last` flag."""
    window = calendar_window("epoch")
    return pin(
        with_previous_epoch(positions.select("epoch").distinct()).withColumns(
            {
                "place": row_number().over(window),
                "is_last": lead("epoch").over(window).isNull(),
            }
        )
    )
