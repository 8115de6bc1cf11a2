"""Holding pairs compared by each run, for reports that filter or count them.

An asset's holdings at the two run endpoints are paired as a Cartesian product. Most assets have one holding per
endpoint and use a regular join. Assets with hundreds use a salted join. For assets with thousands, the earlier
gaps are sorted into bands that exceed the same thresholds. Only the pairs a report returns are then expanded,
and reports that count or sum need no expansion.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.numbers import null_to_zero, normalize_negative_zero
from bursar.operators.runs import (
    join_run_endpoint,
    endpoint_delta,
    filter_to_run_epochs,
)
from bursar.plans.bands import Bands, bisect_upper_bound
from bursar.plans.joins import salted_full_join, join_lookup
from bursar.plans.small import broadcast_if_small, pin
from bursar.session import materialize

# Holding counts per asset and epoch above which the join is salted, and above which banding is cheaper than salting.
LANE_SIZE = 64
BANDS_ABOVE = 4096

_KEY = ["run_id", "asset"]


class Pairs:
    """Builds the holding pairs for each run.

    A pair has the gap and price at both endpoints (0 where there is no holding). `held_at` is `both`, `t` or `t_1`.
    `snapshot_ts` is the timestamp of the later holding. `delta_native` is the change in the gap and `delta_nominal`
    is its value at the later price. `breaks_native` and `breaks_nominal` are the residuals after subtracting
    `in_out_flow`, which comes from `flows` if provided.
    """

    def __init__(
        self,
        holdings: DataFrame,
        runs: DataFrame,
        desk: Desk = DEFAULT_DESK,
        flows: DataFrame | None = None,
    ):
        self._runs = runs
        self._desk = desk
        self._flows = flows
        holdings = materialize(
            filter_to_run_epochs(holdings, runs).select(
                "epoch", "snapshot_ts", "asset", "price", "diff_native"
            )
        )
        holding_count = col("count")
        skewed_keys = pin(
            holdings.groupBy("epoch", "asset").count().filter(holding_count > LANE_SIZE)
        )
        self._lanes = skewed_keys.select(
            "epoch", "asset", ceil(holding_count / LANE_SIZE).alias("lanes")
        )
        self._joinable, self._banded = holdings, None
        banded_assets = skewed_keys.filter(holding_count > BANDS_ABOVE).select("asset")
        if not banded_assets.isEmpty():
            asset_lookup = broadcast_if_small(banded_assets)
            self._joinable, self._banded = (
                holdings.join(asset_lookup, "asset", how)
                for how in ("left_anti", "left_semi")
            )

    def all(self) -> DataFrame:
        """Return all pairs."""
        return self._where(lit(True))

    def moved(self, threshold: float) -> DataFrame:
        """Return the pairs whose absolute `delta_nominal` exceeds `threshold`."""
        return self._where(exceeds("delta_nominal", threshold), threshold)

    def moved_or_unexplained(self, threshold: float) -> DataFrame:
        """Return the pairs whose `delta_nominal` or `breaks_nominal` exceeds `threshold` in absolute value."""
        return self._where(
            exceeds("delta_nominal", threshold) | exceeds("breaks_nominal", threshold),
            threshold,
        )

    def only_unexplained(self, threshold: float) -> DataFrame:
        """Return the pairs where `breaks_nominal`, but not `delta_nominal`, exceeds `threshold` in absolute value."""
        return self._where(
            ~exceeds("delta_nominal", threshold) & exceeds("breaks_nominal", threshold),
            threshold,
        )

    def weighted(self, *thresholds: float) -> DataFrame:
        """Return representative pairs, each with a `weight` giving the number of pairs it represents.

        The count, sum, min and max of every amount are preserved among pairs that exceed the same `thresholds`.
        Each band yields up to three rows: its min gap, its max gap and the mean of the rest. `price_t_1` is dropped.
        """
        pairs = self._joined().withColumn("weight", lit(1).cast("long"))
        if self._banded is not None:
            count = col("members")
            min_gap = col("lowest")
            max_gap = col("highest")
            trimmed_mean = least(
                greatest(
                    try_divide(col("total") - min_gap - max_gap, count - 2), min_gap
                ),
                max_gap,
            )
            representatives = (
                struct(
                    gap.alias("diff_native_t_1"),
                    lit(0.0).alias("price_t_1"),
                    weight.alias("weight"),
                )
                for gap, weight in (
                    (min_gap, lit(1)),
                    (max_gap, least(count - 1, lit(1))),
                    (trimmed_mean, count - 2),
                )
            )
            banded_pairs = (
                self._bands(thresholds)
                .summary.select("*", inline(array(*representatives)))
                .filter("weight > 0")
            )
            pairs = pairs.union(banded_pairs.select(*pairs.columns))
        return self._measure(pairs).drop("price_t_1")

    def _where(self, condition: Column, *thresholds: float) -> DataFrame:
        """Filter the pairs by `condition`.

        It must depend only on which `thresholds` the nominal amounts exceed, so that it is constant within a band.
        """
        pairs = self._joined()
        if self._banded is not None:
            bands = self._bands(thresholds)
            representative_cols = {
                "diff_native_t_1": col("lowest"),
                "price_t_1": lit(0.0),
            }
            matching_bands = self._measure(
                bands.summary.withColumns(representative_cols)
            ).filter(condition)
            pairs = pairs.unionByName(bands.expand(matching_bands))
        return self._measure(pairs).filter(condition)

    def _sides(self, holdings: DataFrame) -> tuple[DataFrame, DataFrame]:
        def select_endpoint(endpoint: str, *extra_cols: str) -> DataFrame:
            measures = (
                f"{name} AS {name}_{endpoint}" for name in ("price", "diff_native")
            )
            return join_run_endpoint(holdings, self._runs, endpoint).selectExpr(
                *_KEY, *extra_cols, *measures
            )

        return select_endpoint("t", "snapshot_ts"), select_endpoint("t_1")

    def _with_flows(self, df: DataFrame, skewed: bool = False) -> DataFrame:
        """Add `in_out_flow`. Unless the input is skewed by asset, this reuses the shuffle of the pair join."""
        if self._flows is None:
            return df.withColumn("in_out_flow", lit(0.0))
        flows = self._flows.select(*_KEY, col("flow_native").alias("in_out_flow"))
        joined = (
            join_lookup(df, flows, _KEY) if skewed else df.join(flows, _KEY, "left")
        )
        return joined.withColumn("in_out_flow", null_to_zero("in_out_flow"))

    def _joined(self) -> DataFrame:
        """Return the pairs for non-banded assets, plus banded holdings with no match at the other endpoint."""

        def join_earlier(df: DataFrame) -> DataFrame:
            if self._lanes.isEmpty():
                return df.join(earlier, _KEY, "full")
            salt_counts = join_run_endpoint(self._lanes, self._runs, "t").drop("epoch")
            return salted_full_join(
                df, earlier, _KEY, salt_counts, spread_by=["snapshot_ts", "price_t"]
            )

        later, earlier = self._sides(self._joinable)
        if self._desk.carry_price:
            pairs = self._with_flows(join_earlier(later), skewed=True)
        else:
            # A flow with no later price has zero nominal value, so join flows first to avoid shuffling the pairs.
            pairs = join_earlier(self._with_flows(later))
        if self._banded is None:
            return pairs
        for side, other_side in permutations(self._sides(self._banded)):
            unmatched = join_lookup(
                side, other_side.select(*_KEY).distinct(), _KEY, "left_anti"
            )
            pairs = pairs.unionByName(
                self._with_flows(unmatched, skewed=True), allowMissingColumns=True
            )
        return pairs

    def _bands(self, thresholds: Sequence[float]) -> Bands:
        later, earlier = self._sides(self._banded)
        offsets = [lit(0.0)] if self._flows is None else [lit(0.0), col("in_out_flow")]
        bounds = [
            bound
            for threshold in thresholds
            for offset in offsets
            for bound in _within_threshold_bounds(offset, threshold)
        ]
        return Bands(
            self._with_flows(later, skewed=True),
            bounds,
            earlier,
            "diff_native_t_1",
            _KEY,
        )

    def _measure(self, pairs: DataFrame) -> DataFrame:
        held_at = (
            when(col("price_t").isNull(), "t_1")
            .when(col("price_t_1").isNull(), "t")
            .otherwise("both")
        )
        price = (
            coalesce("price_t", "price_t_1")
            if self._desk.carry_price
            else null_to_zero("price_t")
        )
        zero_filled = {
            name: null_to_zero(name)
            for name in ("price_t_1", "diff_native_t", "diff_native_t_1", "in_out_flow")
        }
        gap_delta = endpoint_delta("diff_native")
        residual = gap_delta - col("in_out_flow")
        return pairs.withColumns(
            {"held_at": held_at, "price_t": price, **zero_filled}
        ).withColumns(
            {
                "delta_native": gap_delta,
                "delta_nominal": normalize_negative_zero(gap_delta * col("price_t")),
                "breaks_native": residual,
                "breaks_nominal": normalize_negative_zero(residual * col("price_t")),
            }
        )


def exceeds(amount: str, threshold: float) -> Column:
    """Check whether the absolute value of the `amount` column is strictly greater than `threshold`."""
    return F.abs(amount) > threshold


def _within_threshold_bounds(offset: Column, threshold: float) -> tuple[Column, Column]:
    """Return the bounds on the earlier gap for which the nominal delta, net of `offset`, is within `threshold`."""
    gap = col("diff_native_t")
    price = F.abs("price_t")
    native_threshold = try_divide(lit(float(threshold)), price)
    rounding_margin = (
        F.abs(gap) + F.abs(offset) + native_threshold
    ) * 2.0**-48 + 2.0**-500
    return (
        bisect_upper_bound(
            lambda gap_t_1: (gap - gap_t_1 - offset) * price > threshold,
            gap - offset - native_threshold,
            rounding_margin,
        ),
        bisect_upper_bound(
            lambda gap_t_1: (gap - gap_t_1 - offset) * price >= -threshold,
            gap - offset + native_threshold,
            rounding_margin,
        ),
    )
