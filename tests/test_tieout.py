"""Test the ledger-to-snapshot tie-out for correctness on edge cases and for sort and shuffle cost."""

from __future__ import annotations

import random
import re

import pytest

from bursar.plans import small
from bursar.queries.catalog import QUERIES, get_sql_definition
from tests.builders import at, with_sequential_ids, make_records, write_tables
from tests.compare import assert_matches_sql, collect_rows
from tests.metrics import count_rows_shuffled

TIEOUT_QUERY = QUERIES["ledger_position_tieout"]
POSITION_COLUMNS = "epoch snapshot_ts account asset current_quantity"
MOVEMENT_COLUMNS = "booked_at account asset quantity"
WALLETS = [f"wallet {n}" for n in range(200)]
CALENDARS = {
    "rising": {epoch: at(epoch) for epoch in range(1, 7)},
    "tied": {1: at(1), 2: at(3), 3: at(3), 4: None, 5: at(5), 6: at(5)},
    "falling back": {1: at(2), 2: at(5), 3: at(1), 4: None, 5: at(5), 6: at(4)},
}


def make_steady_positions():
    return [
        (epoch, time, wallet, "BTC", epoch)
        for epoch, time in CALENDARS["rising"].items()
        for wallet in WALLETS
    ]


@pytest.mark.parametrize("max_rows", [small.MAX_ROWS, 2], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("calendar", CALENDARS)
def test_matches_sql_definition_with_duplicate_missing_and_null_rows(
    spark, tmp_path, monkeypatch, calendar, max_rows
):
    monkeypatch.setattr(small, "MAX_ROWS", max_rows)
    # Synthetic data with deliberate duplicates, missing rows and invalid quantities.
    rng = random.Random(4)
    holdings = [
        *((wallet, "BTC") for wallet in WALLETS),
        (None, "BTC"),
        ("wallet 1", None),
    ]
    positions = [
        (
            epoch,
            time,
            *holding,
            rng.choice([-1, 0, 1, 2, 3, None, float("nan"), float("inf")]),
        )
        for epoch, time in [*CALENDARS[calendar].items(), (None, at(2))]
        for holding in holdings
        for _ in range(rng.randrange(4))
    ]
    times = [None, *(at(day, hour) for day in range(1, 8) for hour in (0, 12))]
    movements = [
        (rng.choice(times), *holding, rng.choice([-1, 1, 2, None]))
        for holding in holdings * 6
    ]
    ledger = with_sequential_ids(
        "mutation_id", make_records(MOVEMENT_COLUMNS, *movements)
    )
    folder = write_tables(
        tmp_path,
        positions=make_records(POSITION_COLUMNS, *positions),
        ledger_mutations=ledger,
    )
    assert_matches_sql(
        TIEOUT_QUERY(spark, str(folder)), get_sql_definition(TIEOUT_QUERY), folder
    )


def test_snapshots_in_time_order_are_sorted_once(spark, tmp_path):
    folder = write_tables(
        tmp_path, positions=make_records(POSITION_COLUMNS, *make_steady_positions())
    )
    plan = (
        TIEOUT_QUERY(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    )
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_positions_are_shuffled_once(spark, tmp_path):
    positions = make_steady_positions()
    folder = write_tables(
        tmp_path, positions=make_records(POSITION_COLUMNS, *positions)
    )
    assert count_rows_shuffled(
        spark, lambda: collect_rows(TIEOUT_QUERY(spark, str(folder)))
    ) < 1.2 * len(positions)


def test_duplicates_of_skewed_key_are_not_shuffled(spark, tmp_path):
    positions = make_steady_positions()
    duplicates = [
        (epoch, at(epoch), "SI", "USDT", epoch * n)
        for epoch in (1, 2, 3)
        for n in range(1000)
    ]
    movements = [(at(2), "SI", "USDT", 1)] * 999
    ledger = with_sequential_ids(
        "mutation_id", make_records(MOVEMENT_COLUMNS, *movements)
    )
    folder = write_tables(
        tmp_path,
        positions=make_records(POSITION_COLUMNS, *positions, *duplicates),
        ledger_mutations=ledger,
    )
    assert count_rows_shuffled(
        spark, lambda: collect_rows(TIEOUT_QUERY(spark, str(folder)))
    ) < 1.2 * len(positions)
    assert collect_rows(TIEOUT_QUERY(spark, str(folder)).filter("account = 'SI'")) == [
        ("SI", "USDT", 3, 2, 999, 0, 999)
    ]


def test_redelivered_snapshots_are_deduplicated_before_window(spark, tmp_path):
    # Synthetic data: each snapshot is delivered five times with varying quantities.
    positions = make_steady_positions()
    redelivered = [
        (*row, quantity * n) for n in (2, 5, 1, 5, 3) for *row, quantity in positions
    ]
    folder = write_tables(
        tmp_path, positions=make_records(POSITION_COLUMNS, *redelivered)
    )
    assert count_rows_shuffled(
        spark, lambda: collect_rows(TIEOUT_QUERY(spark, str(folder)))
    ) < 2.2 * len(positions)
    assert_matches_sql(
        TIEOUT_QUERY(spark, str(folder)), get_sql_definition(TIEOUT_QUERY), folder
    )


def test_movements_are_matched_to_balances_when_aqe_coalesces_partitions(
    spark, tmp_path
):
    aqe_session = spark.newSession()
    aqe_session.conf.set("spark.sql.shuffle.partitions", "16")
    aqe_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    aqe_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    aqe_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "3k")
    movements = [(at(2), wallet, "BTC", n) for n, wallet in enumerate(WALLETS)]
    ledger = with_sequential_ids(
        "mutation_id", make_records(MOVEMENT_COLUMNS, *movements)
    )
    folder = write_tables(
        tmp_path,
        positions=make_records(POSITION_COLUMNS, *make_steady_positions()),
        ledger_mutations=ledger,
    )
    assert_matches_sql(
        TIEOUT_QUERY(aqe_session, str(folder)), get_sql_definition(TIEOUT_QUERY), folder
    )
