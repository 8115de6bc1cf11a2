"""Validate sketch-based approximations against exact counts and quantiles."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from bursar.queries import profiles
from tests.compare import assert_rows, connect, collect_rows


@pytest.fixture(params=["ordinary", "messy"])
def folder(request, data_dir, messy_dir):
    return str(messy_dir if request.param == "messy" else data_dir / "sf0.1")


def fetch_rows(folder, sql):
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def sort_per_key_and_overall(pairs):
    groups = defaultdict(list)
    for key, value in sorted(pairs, key=lambda pair: pair[1]):
        groups[key].append(value)
        groups[None].append(value)
    return groups


def assert_quantiles(sorted_values, estimates, probabilities):
    rank_tolerance = 0.005 * len(sorted_values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_execution_delays(spark, folder):
    sql = """SELECT base_asset, date_diff('microsecond', accepted_at, executed_at) / 1e6
             FROM rfqs WHERE base_asset IS NOT NULL AND executed_at >= accepted_at"""
    delays = sort_per_key_and_overall(fetch_rows(folder, sql))
    rows = collect_rows(profiles.approx_execution_delays(spark, folder))
    assert_rows(
        [row[:2] for row in rows],
        [(asset, len(values)) for asset, values in delays.items()],
    )
    for asset, _, *estimates in rows:
        assert_quantiles(delays[asset], estimates, (0.5, 0.95, 0.99))


def test_difference_quantiles(spark, folder):
    sql = "SELECT epoch, abs(nominal_difference) FROM positions WHERE isfinite(nominal_difference)"
    abs_diffs = sort_per_key_and_overall(fetch_rows(folder, sql))
    rows = collect_rows(profiles.approx_difference_quantiles(spark, folder))
    counts = [
        (epoch, len(values), len(values) - bisect_right(values, 2000))
        for epoch, values in abs_diffs.items()
    ]
    assert_rows([row[:3] for row in rows], counts)
    for epoch, _, _, *estimates in rows:
        assert_quantiles(abs_diffs[epoch], estimates, (0.5, 0.9, 0.99))


def test_active_traders(spark, folder):
    sql = """SELECT executed_at::DATE, trader_id FROM rfqs
             WHERE trader_id IS NOT NULL AND accepted_at IS NOT NULL AND executed_at IS NOT NULL"""
    trades = fetch_rows(folder, sql)
    rows = collect_rows(profiles.approx_active_traders(spark, folder))
    assert_rows([row[:2] for row in rows], Counter(day for day, _ in trades).items())
    for as_of_date, _, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 9999), strict=True):
            exact = len(
                {
                    trader
                    for day, trader in trades
                    if 0 <= (as_of_date - day).days < window_days
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_most_active_holdings(spark, folder):
    movements = fetch_rows(
        folder,
        "SELECT account, asset FROM ledger_mutations WHERE account || asset IS NOT NULL",
    )
    total = len(movements)
    expected = [
        (*holding, count, total)
        for holding, count in Counter(movements).items()
        if count / total >= 0.002
    ]
    assert_rows(profiles.approx_most_active_holdings(spark, folder), expected)
