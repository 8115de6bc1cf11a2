"""Per-asset comparison of the two snapshots of each run.

An asset's pairs are the Cartesian product of its holdings at the two endpoints. If the asset is absent from an
endpoint, its gap and price there default to 0. These functions aggregate over the pairs without materializing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.operators.runs import endpoint_delta, compare_endpoints


def pair_totals(
    holdings: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return totals over all holding pairs for each run and asset, before FX conversion.

    With gap d and price p at the later (1) and earlier (0) endpoint, the columns are sums of:

    - `value_t`: d1*p1, split into `long_value` and `short_value`.
    - `value_t_1`: d0*p0.
    - `lag_value`: d0*p1.
    - `price_effect`: (p1-p0)*d0.
    - `position_effect`: (d1-d0)*p1.
    - `held_t` and `held_t_1`: the value of the units held.

    Each total factors into per-endpoint sums, so the cost is linear in the number of holdings.
    """
    value = col("diff_native") * col("price")
    measures = {
        "count": lit(1.0),
        "gap": col("diff_native"),
        "price": col("price"),
        "value": value,
        "long": greatest(value, lit(0.0)),
        "short": least(value, lit(0.0)),
        "held": col("current_nominal"),
    }
    # A holding appears in one pair per holding at the other endpoint, or in a single pair if there are none.
    multiplicity_t = greatest("count_t_1", lit(1.0))
    multiplicity_t_1 = greatest("count_t", lit(1.0))
    value_t = col("value_t") * multiplicity_t
    value_t_1 = col("value_t_1") * multiplicity_t_1
    is_price_carried = lit(desk.carry_price) & (col("count_t") == 0)
    lag_value = when(is_price_carried, value_t_1).otherwise(
        col("gap_t_1") * col("price_t")
    )
    # For a single pair, subtract before multiplying to preserve precision for a small change in a large position.
    is_single_pair = (multiplicity_t * multiplicity_t_1 == 1) & ~is_price_carried
    return compare_endpoints(holdings, runs, ["asset"], measures).select(
        "run_id",
        "asset",
        value_t.alias("value_t"),
        value_t_1.alias("value_t_1"),
        (col("long_t") * multiplicity_t).alias("long_value"),
        (col("short_t") * multiplicity_t).alias("short_value"),
        lag_value.alias("lag_value"),
        when(is_single_pair, endpoint_delta("price") * col("gap_t_1"))
        .otherwise(lag_value - value_t_1)
        .alias("price_effect"),
        when(is_single_pair, endpoint_delta("gap") * col("price_t"))
        .otherwise(value_t - lag_value)
        .alias("position_effect"),
        (col("held_t") * multiplicity_t).alias("held_t"),
        (col("held_t_1") * multiplicity_t_1).alias("held_t_1"),
    )


def find_entries_and_exits(
    holdings: DataFrame, positions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the assets held at only one endpoint of each run, with their held and gap values.

    `only_unpriced` is true if the other endpoint has rows for the asset, but all of them lack a price or timestamp.
    """
    unpriced = positions.filter(
        all_not_null("asset") & (col("price").isNull() | col("snapshot_ts").isNull())
    )
    combined = holdings.unionByName(
        unpriced.select("epoch", "asset"), allowMissingColumns=True
    )
    is_holding = all_not_null("price")
    measures = {
        "count": is_holding.cast("double"),
        "unpriced": (~is_holding).cast("double"),
        "held": col("current_nominal"),
        "value": col("diff_native") * col("price"),
    }
    is_entry = col("count_t") > 0
    return (
        compare_endpoints(combined, runs, ["asset"], measures)
        .filter(is_entry != (col("count_t_1") > 0))
        .select(
            "run_id",
            "asset",
            when(is_entry, "entered").otherwise("left").alias("direction"),
            (col("held_t") + col("held_t_1")).alias("held_value"),
            (col("value_t") + col("value_t_1")).alias("gap_value"),
            (
                when(is_entry, col("unpriced_t_1")).otherwise(col("unpriced_t")) > 0
            ).alias("only_unpriced"),
        )
    )
