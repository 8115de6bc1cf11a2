"""Break detection. A break is a gap that changed by more than the threshold between the two snapshots of a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import is_stable
from bursar.functions.numbers import null_to_zero, total
from bursar.operators.pairs import Pairs, exceeds
from bursar.operators.runs import (
    join_run_endpoint,
    endpoint_delta,
    filter_to_run_epochs,
    run_ends,
    endpoint_totals,
)
from bursar.plans.joins import find_skewed_keys, join_in_lanes, join_lookup
from bursar.plans.ordered import rank_descending
from bursar.plans.small import broadcast_if_small
from bursar.session import materialize

SWEEP_THRESHOLDS = (500, 1000, 2000, 5000, 10000)


def filter_delta_breaks(pairs: Pairs, threshold: float) -> DataFrame:
    """Return the pairs whose gap changed by a nominal value strictly greater than `threshold`."""
    return pairs.moved(threshold)


def rank_breaks(breaks: DataFrame, amount: str) -> DataFrame:
    """Add `break_rank`, ranking rows within each run by descending absolute `amount`. Ties share a rank."""
    return rank_descending(breaks, ["run_id"], F.abs(amount), "break_rank")


def threshold_breaks(pairs: Pairs, threshold: float) -> DataFrame:
    """Return ranked breaks for all assets, including stable assets, without adjusting for reward flows."""
    breaks = filter_delta_breaks(pairs, threshold).select(
        "run_id",
        "asset",
        "snapshot_ts",
        "diff_native_t",
        "diff_native_t_1",
        col("delta_native").alias("break_native"),
        col("delta_nominal").alias("break_nominal"),
    )
    return rank_breaks(breaks, "break_nominal")


def compute_crypto_moves(
    holdings: DataFrame, runs: DataFrame, flows: DataFrame, desk: Desk = DEFAULT_DESK
) -> Pairs:
    """Pair the crypto holdings of each run's snapshots, net of the flows from `expected_flows`."""
    return Pairs(holdings.filter(~is_stable(desk)), runs, desk, flows)


def break_candidates(moves: Pairs, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Filter the output of `compute_crypto_moves` to breaks, whether or not the flows explain them."""
    filter_fn = moves.moved if desk.prefilter_breaks else moves.moved_or_unexplained
    return filter_fn(desk.break_threshold)


def get_extreme_candidates(moves: Pairs, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Return representative `break_candidates` that include each asset's largest. Use when only that one is needed."""
    return moves.weighted(desk.break_threshold).filter(_is_candidate(desk))


def build_break_report(candidates: DataFrame) -> DataFrame:
    """Format the `break_candidates` as the desk's report, ranked by unexplained amount."""
    report = candidates.select(
        "run_id",
        "asset",
        "snapshot_ts",
        col("diff_native_t").alias("position_t"),
        col("diff_native_t_1").alias("position_t_1"),
        "delta_native",
        "delta_nominal",
        "in_out_flow",
        "breaks_native",
        "breaks_nominal",
    )
    return rank_breaks(report, "breaks_nominal")


def unexplained(candidates: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Return the `break_candidates` that still exceed the threshold after adjusting for reward flows."""
    return candidates.filter(exceeds("breaks_nominal", desk.break_threshold))


def watch_list(candidates: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Return the size of the largest unexplained break for each run and asset that has one."""
    max_break_size = F.max(F.abs("breaks_nominal")).alias("break_size")
    return unexplained(candidates, desk).groupBy("run_id", "asset").agg(max_break_size)


def unflagged_flow_breaks(moves: Pairs, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Return large expected flows that are missing from the balances.

    These are not flagged as breaks because the change in the gap is within the threshold.
    """
    missing_flows = moves.only_unexplained(desk.break_threshold)
    return missing_flows.select(
        "run_id", "asset", "delta_nominal", "in_out_flow", "breaks_nominal"
    )


def sweep_thresholds(
    moves: Pairs, runs: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the break candidates and unexplained breaks that each threshold would produce for each run."""

    def aggregate_for_threshold(threshold: int) -> Column:
        candidate_weight = when(
            exceeds("delta_nominal", threshold), col("weight")
        ).otherwise(0)
        unexplained_weight = when(
            exceeds("breaks_nominal", threshold), candidate_weight
        ).otherwise(0)
        return struct(
            lit(threshold).cast("long").alias("threshold"),
            F.sum(candidate_weight).alias("candidates"),
            F.sum(unexplained_weight).alias("unexplained"),
            total(unexplained_weight * F.abs("breaks_nominal")).alias(
                "unexplained_value"
            ),
        )

    return (
        moves.weighted(*thresholds)
        .filter(exceeds("delta_nominal", min(thresholds)))
        .select("run_id", "delta_nominal", "breaks_nominal", "weight")
        .unionByName(runs.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            array(*map(aggregate_for_threshold, sorted(set(thresholds)))).alias(
                "outcomes"
            )
        )
        .select("run_id", inline("outcomes"))
    )


def find_assets_with_breaks(
    holdings: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return the crypto assets in each run that have at least one break before adjusting for reward flows.

    A holding's largest change is always against the minimum or maximum earlier gap, so no other pairs are generated.
    """
    crypto_holdings = filter_to_run_epochs(holdings, runs).filter(~is_stable(desk))
    gap_bounds = crypto_holdings.groupBy("epoch", "asset").agg(
        F.min("diff_native").alias("lowest"),
        F.max("diff_native").alias("highest"),
        F.max(F.abs(col("diff_native") * col("price"))).alias("largest_value"),
    )
    later = join_run_endpoint(crypto_holdings, runs, "t")
    earlier = join_run_endpoint(gap_bounds, runs, "t_1").drop("epoch")
    deltas = (
        F.abs((col("diff_native") - null_to_zero(bound)) * col("price"))
        for bound in ("lowest", "highest")
    )
    join_keys = ["run_id", "asset"]
    breaks = (
        later.join(earlier, join_keys, "left")
        .filter(greatest(*deltas) > desk.break_threshold)
        .select(*join_keys)
    )
    if desk.carry_price:
        exited = earlier.filter(exceeds("largest_value", desk.break_threshold)).join(
            later, join_keys, "left_anti"
        )
        breaks = breaks.union(exited.select(*join_keys))
    return breaks.distinct()


def build_account_drilldown(
    holdings: DataFrame,
    positions: DataFrame,
    runs: DataFrame,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return the accounts whose raw gap changed, for each asset from `find_assets_with_breaks`.

    `share` is the account's fraction of the asset's gross change. The join is salted to handle skew from assets
    held by many accounts.
    """
    endpoints = find_assets_with_breaks(holdings, runs, desk).join(
        run_ends(broadcast_if_small(runs)), "run_id"
    )
    account_gap = null_to_zero("current_quantity") - null_to_zero(
        "global_desired_quantity"
    )
    crypto_positions = filter_to_run_epochs(positions, runs).filter(~is_stable(desk))
    join_keys = ["epoch", "asset"]
    skewed_keys = find_skewed_keys(
        materialize(crypto_positions.groupBy(*join_keys).count()), join_keys, "count"
    )
    changes = materialize(
        join_in_lanes(
            crypto_positions,
            endpoints,
            join_keys,
            skewed_keys,
            ["account", "current_quantity"],
            "inner",
        )
        .groupBy("run_id", "asset", "account")
        .agg(*endpoint_totals({"gap": account_gap}))
        .select(
            "run_id", "asset", "account", endpoint_delta("gap").alias("change_native")
        )
        .filter(col("change_native") != 0)
    )
    gross_changes = changes.groupBy("run_id", "asset").agg(
        F.sum(F.abs("change_native")).alias("gross")
    )
    share = F.abs("change_native") / col("gross")
    return join_lookup(changes, gross_changes, ["run_id", "asset"]).select(
        *changes.columns, share.alias("share")
    )


def _is_candidate(desk: Desk) -> Column:
    is_delta_break = exceeds("delta_nominal", desk.break_threshold)
    return (
        is_delta_break
        if desk.prefilter_breaks
        else is_delta_break | exceeds("breaks_nominal", desk.break_threshold)
    )
