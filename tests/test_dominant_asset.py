"""Break queries spread rows across partitions when one asset dominates the data, even with adaptive execution disabled."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from bursar.operators import breaks, explanations
from bursar.plans.joins import join_in_lanes
from bursar.queries.catalog import QUERIES, get_sql_definition
from tests.builders import at, with_sequential_ids, make_records, write_tables
from tests.compare import assert_matches_sql

ROW_COUNT = 3000
ONE_RUN = make_records("run_id epoch_t epoch_t_1", (1, 2, 1))
POSITION_COLUMNS = "epoch snapshot_ts account asset current_quantity price"


@pytest.fixture
def unaided(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


@pytest.fixture
def busiest_shares(monkeypatch):
    """Record the fraction of output rows in the largest partition of each salted join."""
    max_partition_shares = []

    def salted_join_spy(*args):
        joined_df = join_in_lanes(*args)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    for module in (breaks, explanations):
        monkeypatch.setattr(module, "join_in_lanes", salted_join_spy)
    return max_partition_shares


def test_drilldown_spreads_skewed_asset_across_partitions(
    unaided, busiest_shares, tmp_path
):
    position_rows = [
        (epoch, at(epoch), f"wallet {n}", "BTC", epoch * (n % 7), 10)
        for epoch in (1, 2)
        for n in range(ROW_COUNT)
    ]
    null_asset_rows = [
        (epoch, at(epoch), "wallet 1", None, epoch * 9000, 10) for epoch in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        positions=make_records(POSITION_COLUMNS, *position_rows, *null_asset_rows),
        recon_runs=ONE_RUN,
    )
    query = QUERIES["break_account_drilldown"]
    assert_matches_sql(
        query(unaided, str(data_dir)), get_sql_definition(query), data_dir
    )
    assert len(busiest_shares) == 1 and max(busiest_shares) < 1 / 3


def test_explanation_search_spreads_single_day_mutations_across_partitions(
    unaided, busiest_shares, tmp_path
):
    position_rows = [
        (1, at(1, 22), "SI", "BTC", 0, 10),
        (2, at(2, 22), "SI", "BTC", -70_000, 10),
    ]
    mutation_rows = [
        (at(2, 9, second=n), "SI", "BTC", 70_000 if n == 499 else 1 + n % 9)
        for n in range(ROW_COUNT)
    ]
    ledger = with_sequential_ids(
        "mutation_id", make_records("booked_at account asset quantity", *mutation_rows)
    )
    data_dir = write_tables(
        tmp_path,
        positions=make_records(POSITION_COLUMNS, *position_rows),
        ledger_mutations=ledger,
        recon_runs=ONE_RUN,
    )
    result_df = QUERIES["break_explanation_search"](unaided, str(data_dir))
    assert list(
        map(tuple, result_df.select("records", "mutation_id", "cause").collect())
    ) == [(ROW_COUNT, 500, "lost")]
    assert len(busiest_shares) == 2 and max(busiest_shares) < 1 / 3
