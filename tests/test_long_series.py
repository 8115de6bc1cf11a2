"""Tests for queries that process snapshots in pages, using a time series that spans multiple pages."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from bursar.queries.catalog import QUERIES, get_sql_definition
from tests.builders import at, write_tables
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng, rows = random.Random(9), []
    for asset in "ABCDEFGH":
        gap = 0
        for epoch in range(700):
            gap += rng.choice([0] * 40 + [-3000, 3000, -500, 500])
            if rng.random() < 0.7:
                row = {
                    "epoch": epoch,
                    "snapshot_ts": at(1) + timedelta(minutes=10 * epoch),
                    "account": "SI",
                }
                rows.append(row | {"asset": asset, "price": 1, "current_quantity": gap})
    return write_tables(tmp_path_factory.mktemp("long"), positions=rows)


@pytest.mark.parametrize(
    "name",
    ["snapshot_quality_report", "break_reversals", "gap_episodes", "align_snapshots"],
)
def test_query_matches_sql_across_page_boundaries(spark, side_by_side, folder, name):
    def check(name):
        assert_matches_sql(
            QUERIES[name](spark, str(folder)), get_sql_definition(QUERIES[name]), folder
        )

    side_by_side(check)
