"""Column expressions for asset classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, lit, when

from bursar.config import Desk

SEGMENTS = ("crypto", "stable", "usd_stable", "eur_stable")


def is_stable(desk: Desk) -> Column:
    """Return whether the `asset` column is one of the desk's stable assets."""
    return col("asset").isin(*desk.stable_assets)


def most_specific_segment(desk: Desk) -> Column:
    """Classify the `asset` column as `eur_stable`, `usd_stable` or `crypto`."""
    return (
        when(col("asset") == desk.fx_asset, "eur_stable")
        .when(is_stable(desk), "usd_stable")
        .otherwise("crypto")
    )


def all_segments(desk: Desk) -> Column:
    """Return an array of all segments for the `asset` column. Stable assets belong to two segments."""
    segment = most_specific_segment(desk)
    return when(is_stable(desk), array(segment, lit("stable"))).otherwise(
        array(segment)
    )


def market_pair(asset: Column, desk: Desk) -> Column:
    """Return the lookup key for an asset's market price, such as `BTC/EUR`."""
    return concat(asset, lit(f"/{desk.fx_asset}"))
