"""Queries over earn and staking rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.operators import flows
from bursar.queries.definitions import FLOWS, REWARDS, RUNS


def reward_flows_in_window(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the reward records within each reconciliation run's window."""
    books = Books.at(spark, inputs)
    return flows.get_rewards_in_window(books.rewards, books.runs)


REWARD_FLOWS_IN_WINDOW_SQL = f"""WITH {RUNS}, {REWARDS}
SELECT run_id, r.* FROM runs JOIN clean_rewards r ON flow_date::TIMESTAMP BETWEEN t0 AND t1 + INTERVAL 1 DAY"""


def daily_net_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the net reward flow per day and asset, along with the amount excluded due to null values."""
    books = Books.at(spark, inputs)
    return flows.compute_daily_net_flows(books.rewards, books.desk)


DAILY_NET_FLOWS_SQL = f"""WITH {REWARDS}
SELECT flow_date, asset, count(*) AS source_rows, sum(native) AS flow_native, sum(fiat_in - fiat_out) AS flow_fiat,
       sum(coalesce(earn_in, 0) + coalesce(stake_in, 0) - coalesce(earn_out, 0) - coalesce(stake_out, 0)) - sum(native)
           AS erased_native
FROM rewards GROUP BY ALL"""


def net_reward_income(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each run's net reward income in fiat."""
    books = Books.at(spark, inputs)
    return flows.compute_net_reward_income(books.flows, books.runs)


NET_REWARD_INCOME_SQL = f"""WITH {RUNS}, {FLOWS}
SELECT run_id, coalesce(sum(flow_fiat), 0) AS flow_fiat FROM runs LEFT JOIN flows USING (run_id) GROUP BY run_id"""


def expected_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the expected net reward flows per run and asset, plus a total row per run with a null asset."""
    books = Books.at(spark, inputs)
    return flows.append_flow_totals(books.flows, books.runs)


EXPECTED_FLOWS_SQL = f"""WITH {RUNS}, {FLOWS}
SELECT * FROM flows UNION ALL
SELECT run_id, NULL, NULL, coalesce(sum(flow_fiat), 0) FROM runs LEFT JOIN flows USING (run_id) GROUP BY run_id"""


def weekly_reward_margin(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare rewards received with rewards paid out, per asset and week."""
    books = Books.at(spark, inputs)
    return flows.weekly_reward_margin(books.rewards, books.desk)


WEEKLY_REWARD_MARGIN_SQL = f"""WITH {REWARDS},
weeks AS (
    SELECT asset, date_trunc('week', flow_date)::DATE AS week_start, sum(fiat_in) AS fiat_in, sum(fiat_out) AS fiat_out
    FROM rewards GROUP BY ALL)
SELECT *, fiat_in - fiat_out AS net_income, fiat_out / nullif(fiat_in, 0) AS payout_ratio,
       sum(fiat_in - fiat_out) OVER (PARTITION BY asset ORDER BY week_start) AS net_to_date
FROM weeks"""
