"""Test partition pruning: jobs read only the epochs and days they need, regardless of history size."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from bursar import Books, Desk, Source, Tables
from bursar.jobs.daily_close import close_day
from bursar.jobs.reconciliation import reconcile
from bursar.operators import snapshots
from bursar.queries.catalog import QUERIES, get_sql_definition
from bursar.sources import columns
from bursar.sources.schemas import MissingColumnsError
from tests.builders import make_arrow_table, at, append_input_file, write_tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.examples import LONG_HISTORY_TABLES, FILLER_COUNT
from tests.metrics import count_rows_read

PARTITIONERS = {
    "positions": lambda row: f"epoch={row['epoch']}",
    "ledger_mutations": lambda row: f"booked_date={_format_partition_date(row['booked_at'])}",
    "rfqs": lambda row: f"executed_date={_format_partition_date(row['executed_at'])}",
}


def _format_partition_date(timestamp, date_format="%Y-%m-%d"):
    return (
        timestamp.strftime(date_format) if timestamp else "__HIVE_DEFAULT_PARTITION__"
    )


def append_partitioned_input(root, name, rows, partitioner=None, without=()):
    partitions = defaultdict(list)
    for row in rows:
        partitions[
            root / f"{name}.parquet" / (partitioner or PARTITIONERS[name])(row)
        ].append(row)
    for partition_dir, partition_rows in partitions.items():
        partition_dir.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table(name, partition_rows).drop_columns(
            [*without, *["epoch"] * (name == "positions")]
        )
        pq.write_table(
            table, partition_dir / f"part {len(list(partition_dir.iterdir()))}.parquet"
        )


def write_partitioned_tables(root):
    for name in ("recon_runs", "corrections", "reward_flows", "diff_history"):
        append_input_file(root, name, LONG_HISTORY_TABLES[name])
    for name in PARTITIONERS:
        for offset in (0, 1):
            append_partitioned_input(root, name, LONG_HISTORY_TABLES[name][offset::2])
    return str(root)


@pytest.fixture(scope="module")
def flat(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("flat"), **LONG_HISTORY_TABLES)


@pytest.fixture(scope="module")
def partitioned(tmp_path_factory):
    return write_partitioned_tables(tmp_path_factory.mktemp("partitioned"))


@pytest.mark.parametrize("name", PARTITIONERS)
def test_partitioned_table_is_read_lazily(spark, partitioned, name):
    assert count_rows_read(spark, lambda: Tables(spark, partitioned).read(name)) == 0
    assert count_rows_read(
        spark, lambda: collect_rows(Tables(spark, partitioned).read(name))
    ) == len(LONG_HISTORY_TABLES[name])


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_at_epoch",
        "segment_overview",
        "flow_adjusted_breaks",
        "reconciliation_run",
        "history_upsert",
        "history_update_date",
        "funding_fees_in_window",
        "executed_rfqs_in_window",
        "funding_income",
        "traded_volume",
        "income_summary",
    ],
)
def test_run_prunes_epoch_and_date_partitions(spark, flat, partitioned, name):
    query = QUERIES[name]
    assert (
        count_rows_read(
            spark,
            lambda: assert_matches_sql(
                query(spark, partitioned), get_sql_definition(query), flat
            ),
        )
        < 200
    )


def test_positions_at_reads_only_requested_epochs(spark, partitioned):
    assert (
        count_rows_read(
            spark,
            lambda: collect_rows(Books.at(spark, partitioned).positions_at([244, 999])),
        )
        == 9
    )
    assert collect_rows(Books.at(spark, partitioned).positions_at([999])) == []


@pytest.mark.parametrize(
    ("name", "column", "outside", "inside"),
    [
        ("positions", "price", {"epoch": 50}, {"epoch": 100}),
        ("ledger_mutations", "quantity", {"booked_at": at(3)}, {"booked_at": at(2)}),
        ("rfqs", "accepted_at", {"executed_at": None}, {"executed_at": at(1)}),
    ],
)
def test_missing_column_fails_run_only_in_required_partitions(
    spark, side_by_side, tmp_path, name, column, outside, inside
):
    def check(name, column, outside, inside):
        root = write_partitioned_tables(tmp_path / name)
        append_partitioned_input(tmp_path / name, name, [outside], without=[column])
        assert QUERIES["income_summary"](spark, root).count() == 1
        append_partitioned_input(tmp_path / name, name, [inside], without=[column])
        with pytest.raises(MissingColumnsError, match=f"{column} in .*part%202"):
            reconcile(Books.at(spark, root), f"{root}/output")
        assert not (tmp_path / name / "output").exists()

    side_by_side(check)


@pytest.mark.parametrize("reached_as", ["{}", "viewfs://desk/inputs"])
def test_footer_reads_are_distributed_when_executors_can_access_files(
    spark, tmp_path, monkeypatch, reached_as
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.desk.link./inputs", tmp_path.as_uri()
    )
    driver_file_lists = []
    original_suspects = columns._suspects

    def record_suspects(*args):
        driver_file_lists.append(original_suspects(*args))
        return driver_file_lists[-1]

    monkeypatch.setattr(columns, "_suspects", record_suspects)
    tables = Tables(spark, reached_as.format(tmp_path))
    append_partitioned_input(
        tmp_path, "positions", [{"epoch": epoch} for epoch in range(40)]
    )
    assert count_rows_read(spark, lambda: tables.read("positions")) == 0
    append_partitioned_input(tmp_path, "positions", [{"epoch": 39}], without=["asset"])
    with pytest.raises(MissingColumnsError, match="asset in .*epoch=39"):
        tables.read("positions")
    assert list(map(len, driver_file_lists)) == (
        [0, 1] if reached_as == "{}" else [40, 41]
    )


def test_prunes_nested_date_partition_with_custom_name(spark, tmp_path):
    def get_partition_path(row):
        return f"desk=a/day={_format_partition_date(row['booked_at'], '%Y%m%d')}/batch={row['mutation_id'] % 2}"

    append_partitioned_input(
        tmp_path,
        "ledger_mutations",
        LONG_HISTORY_TABLES["ledger_mutations"],
        get_partition_path,
    )
    source = Source(f"{tmp_path}/ledger_mutations.parquet", date_column="day")
    tables = Tables(spark, "unused", {"ledger_mutations": source})
    days = {date(2025, 3, 2), date(2025, 3, 9)}
    assert (
        count_rows_read(
            spark, lambda: collect_rows(tables.read_days("ledger_mutations", days))
        )
        == 3 + FILLER_COUNT
    )
    assert tables.read_days("ledger_mutations", set()).count() == 0


def test_read_days_falls_back_to_partition_filter_for_glob_paths(spark, partitioned):
    pattern = f"{partitioned}/rfqs.parquet/*"
    source = Source(
        pattern,
        options={"basePath": f"{partitioned}/rfqs.parquet"},
        date_column="executed_date",
    )
    quotes_df = Tables(spark, "unused", {"rfqs": source}).read_days(
        "rfqs", {date(2025, 3, 1), date(2025, 3, 2)}
    )
    assert count_rows_read(spark, lambda: collect_rows(quotes_df)) == 5


def test_indexed_close_reads_only_required_epochs_and_new_files(
    spark, tmp_path, output
):
    tables = Tables(spark, write_partitioned_tables(tmp_path))
    day = date(2025, 3, 2)

    def assert_epoch_counts(expected):
        snapshot_df = QUERIES["snapshot_as_of"](spark, Books(tables, index=output), day)
        assert_rows(snapshot_df.groupBy("epoch").count(), expected)

    assert (
        count_rows_read(spark, lambda: assert_epoch_counts([(244, 9)]))
        > 2 * FILLER_COUNT
    )
    assert count_rows_read(spark, lambda: assert_epoch_counts([(244, 9)])) < 100
    append_partitioned_input(
        tmp_path,
        "positions",
        [{"epoch": 100, "snapshot_ts": time} for time in (at(2, 22), at(8))],
    )
    assert (
        count_rows_read(spark, lambda: assert_epoch_counts([(100, 1), (244, 9)])) < 100
    )
    empty_table = make_arrow_table("positions", []).drop_columns("epoch")
    pq.write_table(
        empty_table, tmp_path / "positions.parquet" / "epoch=100" / "part 2.parquet"
    )
    for _ in range(2):
        assert count_rows_read(spark, lambda: assert_epoch_counts([(244, 9)])) < 100
    assert len(list(tmp_path.glob("output/commits/[0-9]*.json"))) == 3
    assert (
        count_rows_read(
            spark,
            lambda: close_day(Books(tables, index=output), f"{tmp_path}/closed", day),
        )
        < 400
    )


@pytest.mark.parametrize("close_hour", [0, 22])
def test_close_index_matches_full_scan(spark, messy_dir, output, close_hour):
    books = Books(Tables(spark, str(messy_dir)), Desk(close_hour=close_hour), output)
    full_scan_df = snapshots.get_daily_snapshots(books.positions, books.desk)
    closes = {
        day: books.closes.of(day)
        for day in (date(2025, 3, day) for day in range(5, 14))
    }
    indexed_rows = [
        (day, close.time, epoch)
        for day, close in closes.items()
        for epoch in close.epochs
    ]
    assert_rows(
        full_scan_df.select("as_of_date", "snapshot_ts", "epoch").distinct(),
        indexed_rows,
    )
    assert QUERIES["snapshot_as_of"](spark, books).count() == full_scan_df.count()
