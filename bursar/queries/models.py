"""Queries that fit models to the desk's data and return the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.jobs import slow_quotes
from bursar.models import anomalies, gap_behaviour, margin, payouts
from bursar.models.review import Habits
from bursar.queries.definitions import CELLS, QUOTES, RUNS, zero_if_negligible
from bursar.session import new_scratch_dir


def gap_drift_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a linear trend to each asset's gap to detect drift too gradual to trigger the break threshold."""
    return gap_behaviour.fit_drift(Books.at(spark, inputs).history)


GAP_DRIFT_FIT_SQL = f"""WITH {CELLS},
dated AS (
    SELECT asset, diff_native AS y, history_date - max(history_date) OVER (PARTITION BY asset) - 1 AS x
    FROM cells WHERE diff_native IS NOT NULL),
fits AS (
    SELECT asset, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS explained
    FROM dated GROUP BY asset HAVING count(*) >= 5)
SELECT asset, points, {zero_if_negligible("slope", "1e-6")} AS slope_per_day, {zero_if_negligible("explained", "1e-6")} AS r_squared,
       {zero_if_negligible("intercept", "1e-6")} AS next_value
FROM fits"""


def adaptive_break_limits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the normal range of daily gap changes per asset, excluding historical breaks."""
    return gap_behaviour.compute_adaptive_limits(Books.at(spark, inputs).history)


def asset_gap_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster assets into four groups by gap behaviour so that similar assets can be reviewed consistently."""
    return gap_behaviour.cluster_gaps(Books.at(spark, inputs).history)


def si_margin_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the trading account's margin rate on traded volume per asset and compare it to the expected range."""
    books = Books.at(spark, inputs)
    return margin.fit_margin(
        books.compared_positions, books.run_quotes, books.runs, desk=books.desk
    )


SI_MARGIN_FIT_SQL = f"""WITH {RUNS}, {QUOTES},
volumes AS (
    SELECT run_id, epoch_t, epoch_t_1, base_asset AS asset, sum(quote_quantity) AS x
    FROM runs JOIN quotes ON executed_at BETWEEN t0 AND t1
    WHERE accepted_at IS NOT NULL AND base_asset IS NOT NULL GROUP BY ALL),
surpluses AS (SELECT epoch, asset, sum(nominal_difference) AS surplus FROM pos WHERE account = 'SI' GROUP BY ALL),
fits AS (
    SELECT v.asset, count(*) AS points, sum(x * (coalesce(a.surplus, 0) - coalesce(b.surplus, 0))) / sum(x * x)
        AS margin_rate
    FROM volumes v LEFT JOIN surpluses a ON a.asset = v.asset AND a.epoch = epoch_t
    LEFT JOIN surpluses b ON b.asset = v.asset AND b.epoch = epoch_t_1
    WHERE x > 0 GROUP BY v.asset HAVING count(*) >= 3)
SELECT *, CASE WHEN margin_rate < 0.008 THEN 'below' WHEN margin_rate > 0.01 THEN 'above' ELSE 'within' END AS verdict
FROM fits"""


def slow_execution_model(
    spark: SparkSession, inputs: Inputs, split: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Train the slow-execution model on quotes accepted before `split`, save it, and score subsequent quotes."""
    quotes_df = Books.at(spark, inputs).quotes
    model_dir = new_scratch_dir(spark)
    slow_quotes.train_model(quotes_df, model_dir, before=split)
    return slow_quotes.score_quotes(quotes_df, model_dir, since=split)


def reward_payout_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backtest each asset's reward payout forecast against actual payouts for the latest week."""
    return payouts.backtest_last_week(Books.at(spark, inputs).rewards)


def ledger_anomaly_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute an anomaly score and rank for each ledger entry, relative to its account's activity."""
    books = Books.at(spark, inputs)
    return anomalies.score_anomalies(books.ledger, books.positions)


def score_incoming_movements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score and rank movements pending review against a baseline fitted on the ledger history."""
    books = Books.at(spark, inputs)
    incoming_df = books.tables.read("incoming_movements")
    return (
        Habits.learn(books.ledger, books.positions)
        .review(incoming_df)
        .select("mutation_id", "score", "review_rank")
    )
