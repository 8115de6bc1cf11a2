"""Test the models against reference implementations, held-out data and injected anomalies."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from bursar.books import Books
from bursar.functions.times import timestamp_literal
from bursar.jobs import slow_quotes
from bursar.models import anomalies, gap_behaviour, payouts
from bursar.operators.history import to_long
from bursar.sources.schemas import history_column
from tests.builders import at, make_df, with_sequential_ids, make_records
from tests.compare import assert_rows, collect_rows

SPLIT_TIME = at(25)


@pytest.fixture(scope="module")
def ordinary(spark, data_dir):
    return Books.at(spark, str(data_dir / "sf0.1"))


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return Books.at(spark, str(messy_dir))


def compute_changes_per_asset(books):
    values = defaultdict(list)
    for asset, _, value in sorted(collect_rows(to_long(books.history).dropna())):
        values[asset].append(value)
    return {
        asset: np.diff(series).tolist()
        for asset, series in values.items()
        if len(series) > 10
    }


@pytest.mark.parametrize("inputs", ["ordinary", "messy"])
def test_adaptive_limits_match_iterative_sigma_clipping(request, inputs):
    books = request.getfixturevalue(inputs)
    expected = []
    for asset, changes in compute_changes_per_asset(books).items():
        sample, iterations = changes, 0
        while True:
            mean, stddev = statistics.mean(sample), statistics.stdev(sample)
            inliers = [change for change in sample if abs(change - mean) <= 3 * stddev]
            if inliers == sample:
                break
            sample, iterations = inliers, iterations + 1
        expected.append(
            (
                asset,
                len(changes),
                len(sample),
                iterations,
                0 if abs(mean) < 1e-6 else mean,
                stddev,
            )
        )
    assert_rows(gap_behaviour.compute_adaptive_limits(books.history), expected)


def test_gap_clusters_are_compact_and_independent_of_partitioning(ordinary):
    rows = sorted(collect_rows(gap_behaviour.cluster_gaps(ordinary.history)))
    expected = [
        (
            asset,
            np.count_nonzero(c) / len(c),
            abs(sum(c)) / np.abs(c).sum(),
            np.abs(c).max() / np.abs(c).sum(),
        )
        for asset, c in compute_changes_per_asset(ordinary).items()
        if any(c)
    ]
    assert_rows([row[:4] for row in rows], expected)

    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_rows(gap_behaviour.cluster_gaps(ordinary.history.repartition(7)), rows)


def test_gap_clusters_separate_similar_assets_despite_outlier(spark):
    rng = random.Random(2)
    day_cols = [history_column(date(2025, 3, day)) for day in range(1, 22)]
    series = [
        np.cumsum([(-1) ** day * rng.uniform(1, 1.01) for day in range(21)])
        for _ in range(150)
    ]
    rows = [
        {"asset": f"A{n}", **dict(zip(day_cols, values))}
        for n, values in enumerate([*series, [0] * 20 + [9]])
    ]
    result = collect_rows(
        gap_behaviour.cluster_gaps(make_df(spark, "diff_history", rows))
    )
    points = np.array([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_rows(
        gap_behaviour.cluster_gaps(make_df(spark, "diff_history", rows).repartition(7)),
        result,
    )


@pytest.mark.parametrize("assets", [["BTC"], ["BTC", "USDT", "EUR"]])
def test_gap_clusters_with_fewer_assets_than_clusters(messy, assets):
    clusters_df = gap_behaviour.cluster_gaps(
        messy.history.filter(col("asset").isin(assets))
    )
    assert_rows(
        clusters_df.select("cluster_id"), [(label,) for label in range(len(assets))]
    )


def test_payout_forecast_outperforms_naive_baseline(ordinary):
    rows = collect_rows(payouts.backtest_last_week(ordinary.rewards))
    holdout_start = min(row[1] for row in rows)
    history = defaultdict(list)
    for asset, day, payout in sorted(
        collect_rows(payouts.get_daily_payouts(ordinary.rewards))
    ):
        if day < holdout_start:
            history[asset].append(payout)
    assert len(rows) == 7 * sum(len(series) >= 14 for series in history.values())

    scored = [
        (history[asset], actual, forecast)
        for asset, _, actual, forecast in rows
        if actual is not None
    ]
    error = sum(
        abs(actual - forecast) / statistics.fmean(series)
        for series, actual, forecast in scored
    )
    naive_error = sum(
        abs(actual - series[-1]) / statistics.fmean(series)
        for series, actual, _ in scored
    )
    assert error <= 0.9 * naive_error


def test_payout_forecast_is_non_negative_and_has_no_holdout_leakage(spark):
    def get_payout(asset, day):
        return 1e9 if day >= 21 else {"STEADY": 5, "NOTHING": 0, "REFUNDS": -5}[asset]

    rewards = [
        {
            "asset": asset,
            "flow_date": date(2025, 3, 1) + timedelta(day),
            "earn_out": get_payout(asset, day),
            "stake_out": 0,
        }
        for asset in ("STEADY", "NOTHING", "REFUNDS")
        for day in range(28)
    ]
    forecasts_df = payouts.backtest_last_week(make_df(spark, "reward_flows", rewards))
    assert_rows(
        forecasts_df.select("asset", "forecast"),
        [("STEADY", 5), ("NOTHING", 0), ("REFUNDS", 0)] * 7,
    )


def collect_slow_quote_scores(quotes_df, output, split_time=SPLIT_TIME):
    slow_quotes.train_model(quotes_df, output, before=split_time)
    return sorted(
        collect_rows(slow_quotes.score_quotes(quotes_df, output, since=split_time))
    )


def test_slow_execution_model_generalizes_without_target_leakage(ordinary, output):
    _, is_slow, probs = map(
        np.array, zip(*collect_slow_quote_scores(ordinary.quotes, output))
    )
    assert (np.sign(probs[is_slow][:, None] - probs[~is_slow]).mean() + 1) / 2 >= 0.70
    assert abs(probs.mean() - is_slow.mean()) <= 0.06

    masked_time = when(
        col("accepted_at") < timestamp_literal(SPLIT_TIME), col("executed_at")
    )
    rescored = collect_slow_quote_scores(
        ordinary.quotes.withColumn("executed_at", masked_time).repartition(5), output
    )
    assert [row[2] for row in rescored] == probs.tolist()


@pytest.mark.parametrize(
    "split", [at(1), at(10)], ids=["nothing to learn from", "dirty rows"]
)
def test_every_accepted_quote_gets_a_probability(messy, output, split):
    rows = collect_slow_quote_scores(messy.quotes, output, split)
    assert (
        len(rows)
        == messy.quotes.filter(col("accepted_at") >= timestamp_literal(split)).count()
    )
    assert all(0 <= prob <= 1 for _, _, prob in rows)


def test_injected_anomalies_rank_in_top_ten_with_expected_reason(spark):
    rng = random.Random(6)

    def make_trade(account, asset, hour, size):
        quantity = f"{size * rng.lognormvariate(0, 0.3):.4f}"
        booked_at = at(rng.randint(1, 28), hour + rng.randint(0, 5))
        return {
            "account": account,
            "asset": asset,
            "sub_type": "TRADE",
            "booked_at": booked_at,
            "quantity": quantity,
        }

    injected = [
        make_trade("DAY", "BTC", 9, 5000),
        make_trade("DAY", "ETH", 9, 10),
        make_trade("DAY", "BTC", 0, 1),
    ]
    baseline = [
        make_trade(*profile)
        for profile in (("DAY", "BTC", 9, 1), ("NIGHT", "ETH", 0, 50000))
        for _ in range(3000)
    ]
    positions_df = make_df(
        spark,
        "positions",
        make_records("epoch asset price", (1, "BTC", 100), (1, "ETH", 10)),
    )
    ledger_df = make_df(
        spark,
        "ledger_mutations",
        with_sequential_ids("mutation_id", injected + baseline),
    )
    flagged_df = anomalies.score_anomalies(ledger_df, positions_df).filter(
        "mutation_id <= 3 AND review_rank <= 10"
    )
    assert_rows(
        flagged_df.select("mutation_id", "reason"),
        [(1, "amount"), (2, "asset"), (3, "hour")],
    )


def test_unpriced_amount_outlier_and_wrong_sign_rank_highest(spark):
    rng = random.Random(7)
    sizes = [1e7, -1, *(rng.lognormvariate(0, 0.3) for _ in range(1000))]
    deposit = {
        "account": "SI",
        "asset": "UNPRICED",
        "sub_type": "DEPOSIT",
        "booked_at": at(1, 9),
    }
    movements = [deposit | {"quantity": f"{size:.4f}"} for size in sizes]
    movements += [deposit | {"sub_type": "WITHDRAWAL", "quantity": "-1"}] * 500
    ledger_df = make_df(
        spark, "ledger_mutations", with_sequential_ids("mutation_id", movements)
    )
    flagged_df = anomalies.score_anomalies(
        ledger_df, make_df(spark, "positions", [])
    ).filter("review_rank <= 2")
    assert_rows(
        flagged_df.select("mutation_id", "reason"), [(1, "amount"), (2, "sign")]
    )


def test_every_movement_gets_one_finite_anomaly_score(messy):
    scores_df = anomalies.score_anomalies(messy.ledger, messy.positions)
    finite_df = scores_df.filter(col("score").between(0, 1e9))
    assert_rows(
        finite_df.select("mutation_id"),
        collect_rows(messy.ledger.select("mutation_id")),
    )
