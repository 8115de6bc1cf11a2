"""Salted and banded joins on skewed assets (those with many holdings) must exactly match the full pairwise join."""

from __future__ import annotations

import random
from datetime import date

import pytest

from bursar import Books, Desk
from bursar.operators import breaks, corrections, pairs
from bursar.queries.catalog import QUERIES, get_sql_definition
from tests.builders import at, make_books, make_records, write_tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows

ONE_RUN = make_records("run_id epoch_t epoch_t_1", (1, 2, 1))
PAIR_QUERIES = (
    "aligned_snapshots",
    "threshold_breaks",
    "flow_adjusted_breaks",
    "unflagged_flow_breaks",
    "unexplained_break_assets",
    "break_threshold_sweep",
)


@pytest.fixture(scope="module", autouse=True)
def two_holdings_are_salted_and_three_are_banded():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pairs, "LANE_SIZE", 1)
        patch.setattr(pairs, "BANDS_ABOVE", 2)
        yield


def holdings(epoch, asset, gaps_and_prices):
    rows = [
        (epoch, at(epoch, second=i), asset, *holding)
        for i, holding in enumerate(gaps_and_prices)
    ]
    return make_records("epoch snapshot_ts asset current_quantity price", *rows)


@pytest.fixture(scope="module")
def on_the_limits(tmp_path_factory):
    """Write decimal gaps whose changes are within rounding error of the thresholds, plus added and removed assets."""
    rng = random.Random(11)

    def make_holdings(epoch, asset):
        gaps = (
            rng.randint(-6, 6) * 5 + rng.choice((0, 0.1, 0.3, 0.001))
            for _ in range(150)
        )
        return holdings(
            epoch,
            asset,
            [(gap, rng.choice((100, 100, -100, 200, 100 / 3, 0))) for gap in gaps],
        )

    return write_tables(
        tmp_path_factory.mktemp("limits"),
        positions=make_holdings(1, "BOTH")
        + make_holdings(2, "BOTH")
        + make_holdings(1, "GONE")
        + make_holdings(2, "NEW"),
        recon_runs=ONE_RUN,
        reward_flows=make_records(
            "flow_date asset earn_in stake_in",
            (date(2025, 3, 2), "BOTH", 45.1, 0.1),
            (date(2025, 3, 2), "NEW", 30, 0),
        ),
    )


@pytest.mark.parametrize("inputs", ["messy", "on the limits"])
@pytest.mark.parametrize("name", PAIR_QUERIES)
def test_query_matches_sql_definition(
    spark, side_by_side, messy_dir, on_the_limits, inputs, name
):
    def check(inputs, name):
        input_dir = messy_dir if inputs == "messy" else on_the_limits
        assert_matches_sql(
            QUERIES[name](spark, str(input_dir)),
            get_sql_definition(QUERIES[name]),
            input_dir,
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "desk", [Desk(carry_price=True, prefilter_breaks=False), Desk(break_threshold=0)]
)
def test_banded_join_matches_salted_join_with_non_default_config(
    spark, on_the_limits, monkeypatch, desk
):
    def collect_candidates():
        candidates_df = Books.at(spark, str(on_the_limits), desk).break_candidates
        return collect_rows(candidates_df.select(*sorted(candidates_df.columns)))

    banded_rows = collect_candidates()
    monkeypatch.setattr(pairs, "BANDS_ABOVE", 10**9)
    assert_rows(banded_rows, collect_candidates())


def test_counts_and_filters_billions_of_pairs_without_materializing_them(
    spark, tmp_path
):
    row_count = 50_000
    baseline_holdings = [(i % 100, 1) for i in range(row_count)]
    positions = holdings(1, "A", [*baseline_holdings[1:], (-9000, 1)]) + holdings(
        2, "A", baseline_holdings
    )
    books = make_books(spark, tmp_path, positions=positions, recon_runs=ONE_RUN)
    sweep_df = breaks.sweep_thresholds(books.moves, books.runs, thresholds=[0])
    assert_rows(
        sweep_df.select("candidates"),
        [(row_count * row_count - 100 * 500 * 500 + 500,)],
    )
    assert books.break_candidates.count() == row_count


@pytest.mark.parametrize(
    "method", ["moved", "moved_or_unexplained", "only_unexplained"]
)
def test_pair_filters_match_with_and_without_banding(
    spark, on_the_limits, monkeypatch, method
):
    def collect_filtered_pairs():
        filtered_df = getattr(Books.at(spark, str(on_the_limits)).moves, method)(2000)
        return collect_rows(filtered_df.select(*sorted(filtered_df.columns)))

    banded_rows = collect_filtered_pairs()
    monkeypatch.setattr(pairs, "BANDS_ABOVE", 10**9)
    assert_rows(banded_rows, collect_filtered_pairs())
    assert not hasattr(pairs.Pairs, "where")


def test_correction_trail_matches_sql_when_every_key_is_salted(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(corrections, "LANE_SIZE", 1)
    query = QUERIES["correction_restatements"]
    assert_matches_sql(
        query(spark, str(messy_dir)), get_sql_definition(query), messy_dir
    )
