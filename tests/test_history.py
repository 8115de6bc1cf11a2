from __future__ import annotations

from datetime import date

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from bursar import Desk
from bursar.operators import history
from bursar.sources.schemas import history_column
from tests.builders import at, make_df, make_records
from tests.compare import assert_rows

GAPS = st.dictionaries(st.sampled_from("ABCD"), st.integers(-9, 9))


def build_upserted_history(spark, first_day, snapshots, **desk_options):
    """Build a history for March 1, then upsert one run for each `(day, gaps)` in `snapshots`."""
    column = history_column(date(2025, 3, 1))
    wide_df = make_df(
        spark,
        "diff_history",
        make_records(f"asset {column}", (None, 0), *first_day.items()),
    )
    gap_rows = [
        (run_id, asset, float(gap))
        for run_id, (_, gaps) in enumerate(snapshots)
        for asset, gap in gaps.items()
    ]
    holdings_df = spark.createDataFrame(
        gap_rows, "epoch long, asset string, diff_native double"
    )
    run_rows = [
        (run_id, run_id, at(day, 22), bool(gaps))
        for run_id, (day, gaps) in enumerate(snapshots)
    ]
    runs_df = spark.createDataFrame(
        run_rows,
        "run_id long, epoch_t long, time_t timestamp_ntz, has_holdings_t boolean",
    )
    return history.upsert_history(wide_df, holdings_df, runs_df, Desk(**desk_options))


def test_upsert_of_new_date_keeps_existing_and_incoming_assets(spark):
    wide_df = build_upserted_history(spark, {"A": 1, "B": 2}, [(2, {"B": 3, "C": 4})])
    assert wide_df.columns == ["asset", "diff_native_20250301", "diff_native_20250302"]
    assert_rows(wide_df, [("A", 1, None), ("B", 2, 3), ("C", None, 4)])
    latest_df = history.get_recent_history(
        wide_df, wide_df.filter("asset = 'A'"), length=1
    )
    assert_rows(latest_df, [("A", date(2025, 3, 2), None)])


def test_upsert_of_existing_date_inserts_new_assets_only_when_enabled(spark):
    revision = [(1, {"B": 5, "C": 6})]
    assert_rows(
        build_upserted_history(spark, {"A": 1, "B": 2}, revision), [("A", 1), ("B", 5)]
    )
    assert_rows(
        build_upserted_history(
            spark, {"A": 1, "B": 2}, revision, admit_new_assets=True
        ),
        [("A", 1), ("B", 5), ("C", 6)],
    )


def test_empty_snapshot_does_not_add_date_column(spark):
    assert_rows(
        build_upserted_history(spark, {"A": 1}, [(2, {}), (3, {}), (2, {"B": 7})]),
        [("A", 1, None), ("B", None, 7)],
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    first_day=GAPS,
    snapshots=st.lists(st.tuples(st.integers(1, 3), GAPS), min_size=3, max_size=7),
)
@example(
    first_day={"A": 1},
    snapshots=[
        (1, {"B": 1}),
        (2, {"A": 2}),
        (2, {"B": 3}),
        (3, {"B": 4}),
        (1, {"B": 5}),
    ],
)
def test_batch_upsert_matches_sequential_upserts(spark, first_day, snapshots):
    cells = {(asset, 1): gap for asset, gap in first_day.items()}
    assets = set(first_day)
    days = {1}
    for day, gaps in snapshots:
        if gaps and day not in days:
            days.add(day)
            assets.update(gaps)
        cells.update(
            {(asset, day): gap for asset, gap in gaps.items() if asset in assets}
        )
    expected = [(asset, date(2025, 3, day), gap) for (asset, day), gap in cells.items()]
    assert_rows(
        history.get_non_null_cells(build_upserted_history(spark, first_day, snapshots)),
        expected,
    )
