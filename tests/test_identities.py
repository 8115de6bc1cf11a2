"""Accounting identities that must hold for any input."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pytest import approx

from bursar import Books, Desk
from bursar.operators.attribution import (
    EFFECT_METRICS,
    EXPOSURE_METRICS,
    segment_overview,
)
from bursar.operators.corrections import apply_corrections
from tests import messy
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows

few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_messy_books(spark, seed, **desk_options):
    books = Books.at(spark, "unused", Desk(**desk_options))
    tables = messy.tables(seed)
    table_names = ("positions", "corrections", "recon_runs")
    books.positions, books.corrections, books.requests = (
        make_df(spark, name, tables[name]) for name in table_names
    )
    return books


@few_examples
@given(seed=st.integers(10, 10_000), carry_price=st.booleans())
def test_effects_sides_and_segments_sum_to_totals(spark, seed, carry_price):
    books = make_messy_books(spark, seed, carry_price=carry_price)
    overview_df = segment_overview(books.pair_totals, books.runs).dropna()
    rows = {(row.run_id, row.segment): row for row in overview_df.collect()}
    for (run_id, segment), row in rows.items():
        assert row.delta_equity == approx(
            row.delta_price_diff + row.delta_pos_diff + row.delta_fx_diff, abs=1e-3
        )
        assert row.equity_t == approx(row.long_equity + row.short_equity, abs=1e-3)
        for metric in EXPOSURE_METRICS + EFFECT_METRICS if segment == "stable" else ():
            stable_total = (
                rows[run_id, "usd_stable"][metric] + rows[run_id, "eur_stable"][metric]
            )
            assert row[metric] == approx(stable_total, abs=1e-3)


def test_factored_totals_match_pairwise_sums_with_carried_prices(spark):
    books = make_messy_books(spark, seed=4, carry_price=True)
    expected_totals = defaultdict(lambda: [0.0, 0.0, 0.0])
    pairs_df = books.pairs.all().select(
        "run_id", "asset", "diff_native_t", "price_t", "diff_native_t_1", "price_t_1"
    )
    for run_id, asset, gap, price, prev_gap, prev_price in collect_rows(pairs_df):
        for i, term in enumerate(
            (
                prev_gap * price,
                (price - prev_price) * prev_gap,
                (gap - prev_gap) * price,
            )
        ):
            expected_totals[run_id, asset][i] += term
    totals_df = books.pair_totals.select(
        "run_id", "asset", "lag_value", "price_effect", "position_effect"
    )
    assert_rows(totals_df, [(*key, *terms) for key, terms in expected_totals.items()])


def test_apply_corrections_is_idempotent(spark):
    books = make_messy_books(spark, seed=5)
    assert_rows(
        apply_corrections(books.holdings, books.corrections),
        collect_rows(books.holdings),
    )
