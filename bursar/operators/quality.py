"""Data quality checks on snapshots before reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import is_stable
from bursar.functions.nulls import all_not_null
from bursar.operators.ledger import TOLERANCE
from bursar.plans.ordered import calendar_window
from bursar.plans.small import broadcast_if_small, pin

EPOCHS_PER_MASK = 60


def compute_snapshot_quality(positions: DataFrame) -> DataFrame:
    """Count the rows per epoch that reconciliation would drop, double-count or split.

    `late_rows` counts rows later than the epoch's earliest timestamp, and `surplus_rows` counts duplicates by
    account and asset. `split_assets` counts assets with multiple prices. `inconsistent` counts rows whose reported
    difference does not match their quantities. `dropped_holdings` counts account/asset keys that are present in
    both adjacent epochs but missing from this one.
    """
    counts = pin(
        _count_row_issues(positions).withColumn(
            "place", row_number().over(calendar_window("epoch"))
        )
    )
    return (
        counts.join(_compute_asset_coverage(positions, counts), "epoch", "left")
        .join(_count_price_conflicts(positions), "epoch", "left")
        .fillna(0)
        .select(
            "epoch",
            "row_count",
            "missing_keys",
            "unpriced",
            "late_rows",
            (col("named_rows") - col("distinct_rows")).alias("surplus_rows"),
            "split_assets",
            "inconsistent",
            "dropped_holdings",
        )
    )


def find_stale_prices(
    positions: DataFrame, min_snapshots: int = 4, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Find periods where a crypto asset's price is unchanged for at least `min_snapshots` priced snapshots."""
    window = Window.partitionBy("asset").orderBy("epoch")
    price_changed = ~col("price").eqNullSafe(lag("price").over(window))
    return (
        positions.filter(~is_stable(desk) & all_not_null("price"))
        .groupBy("asset", "epoch")
        .agg(F.max("price").alias("price"))
        .withColumns(
            {
                "moved": price_changed.cast("int"),
                "next_price": lead("price").over(window),
            }
        )
        .withColumn("stretch", F.sum("moved").over(window))
        .groupBy("asset", "stretch")
        .agg(
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            count("*").alias("snapshots"),
            F.max("price").alias("price"),
            max_by("next_price", "epoch").alias("next_price"),
        )
        .filter(col("snapshots") >= min_snapshots)
        .drop("stretch")
    )


def _count_row_issues(positions: DataFrame) -> DataFrame:
    has_keys = all_not_null("account", "asset")
    discrepancy = col("native_difference") - (
        col("current_quantity") - col("desired_quantity")
    )
    conditions = {
        "row_count": lit(True),
        "named_rows": has_keys,
        "timed_rows": all_not_null("snapshot_ts"),
        "missing_keys": col("snapshot_ts").isNull() | ~has_keys,
        "unpriced": col("price").isNull(),
        "inconsistent": F.abs(discrepancy) > TOLERANCE,
    }
    on_time_count = coalesce(min_by("timed_rows", "snapshot_ts"), lit(0))
    return (
        positions.groupBy("epoch", "snapshot_ts")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy("epoch")
        .agg(
            (F.sum("timed_rows") - on_time_count).alias("late_rows"),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )


def _compute_asset_coverage(positions: DataFrame, epochs: DataFrame) -> DataFrame:
    """Count each epoch's distinct account/asset keys, and the keys it lacks that both adjacent epochs contain.

    The epochs in which a key appears are encoded as bitmasks, which needs one aggregation and no sort.
    Each bitmask page overlaps the adjacent pages by one epoch on either side.
    """
    epoch_index = col("place")
    page = col("page")
    bit = col("bit")
    mask = col("mask")
    pages = sequence(
        floor((epoch_index - 1) / EPOCHS_PER_MASK),
        floor((epoch_index + 1) / EPOCHS_PER_MASK),
    )
    epoch_bits = (
        broadcast_if_small(epochs)
        .select("epoch", epoch_index, explode(pages).alias("page"))
        .withColumn(
            "bit", F.pow(2, epoch_index - page * EPOCHS_PER_MASK + 1).cast("long")
        )
    )
    adjacent_bits = shiftleft(bit, 1) + shiftright(bit, 1)
    return (
        positions.filter(all_not_null("account", "asset"))
        .join(epoch_bits, "epoch")
        .groupBy("account", "asset", page)
        .agg(bit_or(bit).alias("mask"))
        .groupBy(page, mask)
        .count()
        .join(epoch_bits.filter(page == floor(epoch_index / EPOCHS_PER_MASK)), "page")
        .groupBy("epoch")
        .agg(
            F.sum(when(mask.bitwiseAND(bit) == bit, col("count"))).alias(
                "distinct_rows"
            ),
            F.sum(
                when(
                    mask.bitwiseAND(adjacent_bits + bit) == adjacent_bits, col("count")
                )
            ).alias("dropped_holdings"),
        )
    )


def _count_price_conflicts(positions: DataFrame) -> DataFrame:
    return (
        positions.filter(all_not_null("asset"))
        .groupBy("epoch", "asset")
        .agg((F.min("price") != F.max("price")).alias("is_split"))
        .groupBy("epoch")
        .agg(count_if("is_split").alias("split_assets"))
    )
