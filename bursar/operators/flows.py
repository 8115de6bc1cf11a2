"""Earn and staking reward flows, which account for expected changes in an asset's gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, try_divide, weekday

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import null_to_zero, total
from bursar.functions.times import start_of_day
from bursar.operators.runs import join_run_periods

# Rewards are dated up to a day after they are reflected in the balances.
REPORTING_LAG = timedelta(days=1)


def compute_daily_net_flows(rewards: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Compute rewards received minus paid per day and asset. `erased_native` is the amount lost to null propagation."""
    net_native = _net_flow("", desk.blank_reward_as_zero)
    return (
        rewards.filter(all_not_null("flow_date", "asset"))
        .groupBy("flow_date", "asset")
        .agg(
            count("*").alias("source_rows"),
            total(net_native).alias("flow_native"),
            total(_net_flow("_fiat", desk.blank_reward_as_zero)).alias("flow_fiat"),
            total(_net_flow("", blank_as_zero=True) - net_native).alias(
                "erased_native"
            ),
        )
    )


def get_rewards_in_window(rewards: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rewards dated from each run's start through one day after its end, treating dates as midnight."""
    run_rewards = join_run_periods(
        rewards, start_of_day(col("flow_date")), runs, after=REPORTING_LAG
    )
    return run_rewards.select("run_id", *rewards.columns)


def expected_flows(
    rewards: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Compute the net reward flow per run and asset, in native units and in fiat."""
    return (
        get_rewards_in_window(rewards.filter(all_not_null("asset")), runs)
        .groupBy("run_id", "asset")
        .agg(
            total(_net_flow("", desk.blank_reward_as_zero)).alias("flow_native"),
            total(_net_flow("_fiat", desk.blank_reward_as_zero)).alias("flow_fiat"),
        )
    )


def compute_net_reward_income(flows: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum the fiat flows from `expected_flows` per run, returning 0 for runs with no flows."""
    padded_flows = flows.unionByName(runs.select("run_id"), allowMissingColumns=True)
    return padded_flows.groupBy("run_id").agg(total("flow_fiat").alias("flow_fiat"))


def append_flow_totals(flows: DataFrame, runs: DataFrame) -> DataFrame:
    """Append each run's net reward income to the `expected_flows` output as a total row with a null asset."""
    return flows.unionByName(
        compute_net_reward_income(flows, runs), allowMissingColumns=True
    )


def weekly_reward_margin(rewards: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Compare fiat rewards received and paid per asset and week (starting Monday), with cumulative net income."""
    week_start = date_sub("flow_date", weekday("flow_date"))
    weekly_totals = (
        rewards.filter(all_not_null("flow_date", "asset"))
        .groupBy("asset", week_start.alias("week_start"))
        .agg(
            total(_gross_flow("in_fiat", desk.blank_reward_as_zero)).alias("fiat_in"),
            total(_gross_flow("out_fiat", desk.blank_reward_as_zero)).alias("fiat_out"),
        )
    )
    net_income = col("fiat_in") - col("fiat_out")
    return weekly_totals.withColumns(
        {
            "net_income": net_income,
            "payout_ratio": try_divide(col("fiat_out"), col("fiat_in")),
            "net_to_date": F.sum(net_income).over(
                Window.partitionBy("asset").orderBy("week_start")
            ),
        }
    )


def _gross_flow(suffix: str, blank_as_zero: bool) -> Column:
    """Sum the earn and staking rewards for one flow direction."""
    earn = col(f"earn_{suffix}")
    stake = col(f"stake_{suffix}")
    return (
        null_to_zero(earn) + null_to_zero(stake)
        if blank_as_zero
        else null_to_zero(earn + stake)
    )


def _net_flow(unit_suffix: str, blank_as_zero: bool) -> Column:
    return _gross_flow(f"in{unit_suffix}", blank_as_zero) - _gross_flow(
        f"out{unit_suffix}", blank_as_zero
    )
