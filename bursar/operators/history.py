"""Daily history of reconciliation gaps.

The wide format, which the desk maintains, has one row per asset and one `diff_native_YYYYMMDD` column per day. The
long format has one cell `(asset, history_date, diff_native)` per row. A long-format row with a null date is an asset
marker: it only records that the asset is registered in the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.times import day_of
from bursar.plans.small import (
    broadcast_if_small,
    collect_calendar_rows,
    pin,
    filter_by_values,
)
from bursar.sources.schemas import history_column, parse_history_dates

_SENTINEL_RUN_ID = -(2**63)


def normalize_history(wide_history: DataFrame) -> DataFrame:
    """Deduplicate to one row per non-null asset, taking the maximum for each date and sorting the date columns."""
    valid_rows = wide_history.filter(all_not_null("asset"))
    date_columns = [
        history_column(day) for day in parse_history_dates(wide_history.columns)
    ]
    return (
        valid_rows.groupBy("asset").max(*date_columns).toDF("asset", *date_columns)
        if date_columns
        else valid_rows.select("asset").distinct()
    )


def history_cells(dates: Sequence[date]) -> Column:
    """Build an array of `(history_date, diff_native)` structs from a wide row's columns for the given dates."""
    cells = ", ".join(
        f"(DATE '{day}', {history_column(day)} AS diff_native)" for day in dates
    )
    return expr(f"array({cells})").cast(
        "array<struct<history_date: date, diff_native: double>>"
    )


def to_long(wide_history: DataFrame) -> DataFrame:
    """Unpivot the history to one row per cell, including null cells."""
    return normalize_history(wide_history).select(
        "asset", inline(history_cells(parse_history_dates(wide_history.columns)))
    )


def get_non_null_cells(normalized_history: DataFrame) -> DataFrame:
    """Return the non-null cells of a history that already has one row per asset."""
    return normalized_history.select(
        "asset", inline(history_cells(parse_history_dates(normalized_history.columns)))
    ).dropna()


def to_wide(cells: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Pivot to one row per asset and one column per date, taking the maximum of any duplicate cells."""
    if not dates:
        return cells.select("asset").distinct()
    pivoted = cells.groupBy("asset").pivot(
        "history_date", [day.isoformat() for day in dates]
    )
    return pivoted.agg(F.max("diff_native")).toDF("asset", *map(history_column, dates))


def build_closing_history(
    holdings: DataFrame, calendar: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Rebuild the wide history for `dates` from the last snapshot of each day."""
    closing_epochs = pin(
        calendar.groupBy(day_of("snapshot_ts").alias("history_date"))
        .agg(F.max("epoch").alias("epoch"))
        .filter(col("history_date").isin(list(dates)))
    )
    return to_wide(
        filter_by_values(holdings, "epoch", closing_epochs.select("epoch")).join(
            broadcast_if_small(closing_epochs), "epoch"
        ),
        dates,
    )


def is_new_date(wide_history: DataFrame) -> Column:
    """Check whether a run's end snapshot falls on a date that has no column in the history."""
    return ~day_of("time_t").isin(parse_history_dates(wide_history.columns))


def upsert_history(
    wide_history: DataFrame,
    holdings: DataFrame,
    runs: DataFrame,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Apply the runs with `upsert_cells` and return the updated wide history."""
    history = normalize_history(wide_history)
    existing_dates = parse_history_dates(wide_history.columns)
    cells, dates = upsert_cells(
        lambda _: get_cells_with_asset_markers(history),
        existing_dates,
        holdings,
        runs,
        desk,
    )
    return to_wide(cells, dates)


def get_cells_with_asset_markers(normalized_history: DataFrame) -> DataFrame:
    """Return the non-null cells plus one marker row with a null date for each asset."""
    cells = F.filter(
        history_cells(parse_history_dates(normalized_history.columns)),
        lambda cell: cell["diff_native"].isNotNull(),
    )
    return normalized_history.select("asset", inline(array_append(cells, lit(None))))


def upsert_cells(
    read_cells: Callable[[list[date]], DataFrame],
    existing_dates: Sequence[date],
    holdings: DataFrame,
    runs: DataFrame,
    desk: Desk = DEFAULT_DESK,
) -> tuple[DataFrame, list[date]]:
    """Upsert each run's end snapshot in `run_id` order. Return the updated cells and all history dates.

    `read_cells` must return the non-null cells for at least the requested dates, plus all asset markers.

    A run on a new date inserts all its gaps and registers its assets. A run on an existing date only updates
    registered assets. An asset is therefore registered by the first run that includes it on a new date, and each
    cell takes the latest gap from that run onward. This allows all runs to be applied in a single pass.
    """
    snapshots = _get_snapshots_to_apply(runs, existing_dates)
    incoming_dates = sorted(
        {day for (day,) in collect_calendar_rows(snapshots.select("history_date"))}
    )
    end_holdings = filter_by_values(holdings, "epoch", snapshots.select("epoch"))
    gaps = end_holdings.groupBy("epoch", "asset").agg(
        F.max("diff_native").alias("diff_native")
    )
    incoming_cells = gaps.join(broadcast_if_small(snapshots), "epoch").drop("epoch")

    # Each asset's window partition has at most one row per date and snapshot, regardless of its number of holdings.
    last_run = col("last_run")
    asset_window = Window.partitionBy("asset")
    is_asset_allowed = (
        bool_or(last_run.isNull()).over(asset_window) | desk.admit_new_assets
    )
    cell = struct("history_date", "diff_native")
    cells = (
        read_cells(incoming_dates)
        .unionByName(incoming_cells, allowMissingColumns=True)
        .withColumn(
            "accepted",
            is_asset_allowed | (last_run >= F.min("opening_run").over(asset_window)),
        )
        .filter("accepted")
        .select("asset", "last_run", inline(array(cell, lit(None))))
        .groupBy("asset", "history_date")
        .agg(
            max_by("diff_native", coalesce(last_run, lit(_SENTINEL_RUN_ID))).alias(
                "diff_native"
            )
        )
    )
    return cells, sorted({*existing_dates, *incoming_dates})


def resolve_current_entries(entries: DataFrame, snapshot_order: DataFrame) -> DataFrame:
    """Flag the `current` entry for each cell, using the same rules as `upsert_cells`.

    An entry is a candidate gap from a `snapshot`, or an imported gap if `snapshot` is null. Superseded and rejected
    entries are retained so the current entry can change later without reconciling any snapshot again. An entry with a
    null date marks the snapshot that registered its asset, and is regenerated if that snapshot's entry is in the input.
    `snapshot_order` holds each snapshot's latest sequence number (`turn`), its `run_id`, and the sequence number at
    which it registered its assets (`admitting_turn`).
    """
    is_imported = isnull("snapshot")
    asset_window = Window.partitionBy("asset")
    entry_seq, registration_seq = (
        when(is_imported, -1).otherwise(col(name))
        for name in ("turn", "admitting_turn")
    )
    first_registration_seq = F.min(registration_seq).over(asset_window)
    is_latest = entry_seq == F.max(entry_seq).over(
        Window.partitionBy("asset", "history_date")
    )
    registers_asset = all_not_null("snapshot", "history_date") & (
        registration_seq == col("known_since")
    )
    dates = when(registers_asset, array("history_date", lit(None))).otherwise(
        array("history_date")
    )
    # Each asset has at most one entry per date and snapshot, regardless of its number of holdings.
    return (
        entries.join(broadcast_if_small(snapshot_order), "snapshot", "left")
        .withColumn("known_since", first_registration_seq)
        .withColumn(
            "current",
            coalesce(is_latest & (entry_seq >= col("known_since")), lit(False)),
        )
        .withColumn("history_date", explode(dates))
        .select(
            *entries.columns,
            "run_id",
            (col("current") | isnull("history_date")).alias("current"),
        )
    )


def find_restated_cells(
    old_cells: DataFrame, new_cells: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return cells whose gaps differ by more than `tolerance` or exist on only one side, with the new `run_id`."""
    old_gaps = old_cells.selectExpr("asset", "history_date", "diff_native AS old_gap")
    new_gaps = new_cells.selectExpr(
        "asset", "history_date", "diff_native AS new_gap", "run_id"
    )
    exceeds_tolerance = F.abs(col("new_gap") - col("old_gap")) > tolerance
    return old_gaps.join(new_gaps, ["asset", "history_date"], "full").filter(
        coalesce(exceeds_tolerance, lit(True))
    )


def get_recent_history(
    normalized_history: DataFrame, watchlist: DataFrame, length: int
) -> DataFrame:
    """Return the cells for the last `length` history dates of each asset in `watchlist`, including null cells."""
    dates = parse_history_dates(normalized_history.columns)[-length:]
    watchlist_history = (
        watchlist.select("asset").distinct().join(normalized_history, "asset", "left")
    )
    return watchlist_history.select("asset", inline(history_cells(dates)))


def _get_snapshots_to_apply(
    runs: DataFrame, existing_dates: Sequence[date]
) -> DataFrame:
    """Return each end snapshot's date, the `last_run` that uses it, and the `opening_run` if it adds a new date."""
    is_first_run_of_day = col("run_id") == F.min("run_id").over(
        Window.partitionBy("history_date")
    )
    adds_new_date = is_first_run_of_day & ~col("history_date").cast("string").isin(
        [day.isoformat() for day in existing_dates]
    )
    return pin(
        runs.filter("has_holdings_t")
        .select(
            "run_id",
            col("epoch_t").alias("epoch"),
            day_of("time_t").alias("history_date"),
        )
        .withColumn("opening_run", when(adds_new_date, col("run_id")))
        .groupBy("epoch", "history_date")
        .agg(
            F.max("run_id").alias("last_run"), F.min("opening_run").alias("opening_run")
        )
    )
