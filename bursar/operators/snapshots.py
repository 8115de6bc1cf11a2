"""Raw snapshot lookups by epoch or timestamp."""

from __future__ import annotations

import bisect
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lead,
    lit,
    max_by,
    sort_array,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.times import (
    ONE_MICROSECOND,
    close_at_or_after,
    day_of,
    date_range,
    timestamp_literal,
    time_slot,
)
from bursar.plans.joins import find_skewed_keys, join_in_lanes
from bursar.plans.ordered import Ordering, calendar_window
from bursar.plans.small import (
    broadcast_if_small,
    collect_calendar_rows,
    pin,
    filter_by_values,
)
from bursar.sources.file_index import FILE_METADATA_COLUMNS, with_file_metadata


class DailyClose(NamedTuple):
    """The latest snapshot `time` at or before a day's close (or None), and the `epochs` with rows at that time."""

    time: datetime | None
    epochs: list[int]


class DailyCloseIndex:
    """Index of daily closes, built from the output of `snapshot_times` without scanning any snapshots."""

    def __init__(self, times: DataFrame, desk: Desk = DEFAULT_DESK):
        epochs = sort_array(collect_set("epoch")).alias("at")
        epochs_by_ts = times.dropna(subset="last_at").groupBy("last_at").agg(epochs)
        first_day = day_of(close_at_or_after(col("last_at"), desk.close_hour)).alias(
            "first_day"
        )
        self._days = sorted(
            collect_calendar_rows(
                epochs_by_ts.groupBy(first_day).agg(
                    F.max("last_at"), max_by("at", "last_at")
                )
            )
        )

    def of(self, day: date) -> DailyClose:
        """Return the close for `day`, falling back to the most recent earlier close if it has no snapshot."""
        index = bisect.bisect(self._days, day, key=lambda row: row[0])
        return DailyClose(*self._days[index - 1][1:]) if index else DailyClose(None, [])

    def epochs(self) -> list[int]:
        """Return the sorted, distinct epochs that appear in any daily close."""
        return sorted({epoch for *_, epochs in self._days for epoch in epochs})


def snapshot_times(positions: DataFrame) -> DataFrame:
    """Compute the row count (`rows`) and latest timestamp (`last_at`) per file, epoch and hour.

    The only data columns read are `epoch` and `snapshot_ts`. Hourly buckets are end-inclusive and days close on
    the hour, so this gives the exact latest timestamp up to any close, no matter how late an epoch's rows are.
    """
    hour = time_slot(col("snapshot_ts") - ONE_MICROSECOND, 3600).alias("hour")
    by_hour = with_file_metadata(positions).groupBy(
        *FILE_METADATA_COLUMNS, "epoch", hour
    )
    return by_hour.agg(
        count("*").alias("rows"), F.max("snapshot_ts").alias("last_at")
    ).drop("hour")


def snapshot_at_epoch(positions: DataFrame, epoch: int | None) -> DataFrame:
    """Return the rows for one epoch, with `asset_order` ranking its assets by code point, nulls first."""
    snapshot = positions.filter(col("epoch") == lit(epoch))
    asset_ordering = Ordering([], ["asset"])
    assets = asset_ordering.split(snapshot.groupBy("asset").count())
    asset_ranks = asset_ordering.running_sum(assets, {"asset_order": lit(1)}).select(
        "asset", "asset_order"
    )
    return join_in_lanes(
        snapshot,
        asset_ranks,
        ["asset"],
        find_skewed_keys(assets, ["asset"], "count"),
        snapshot.columns,
        "inner",
    )


def snapshot_as_of(
    positions: DataFrame, today: date, days_back: int = 0, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return the rows with the latest timestamp at or before the close `days_back` days before `today`."""
    close_ts = datetime.combine(
        today - timedelta(days=days_back), time(desk.close_hour)
    )
    latest = positions.filter(col("snapshot_ts") <= timestamp_literal(close_ts)).agg(
        F.max("snapshot_ts")
    )
    return filter_by_values(positions, "snapshot_ts", latest)


def get_daily_snapshots(positions: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Return the `snapshot_as_of` rows for every day in the table's date range, labelled with `as_of_date`."""
    snapshot_ts = col("snapshot_ts")
    latest_per_day = (
        positions.filter(snapshot_ts.isNotNull())
        .groupBy(
            day_of(close_at_or_after(snapshot_ts, desk.close_hour)).alias("first_day")
        )
        .agg(F.max(snapshot_ts).alias("snapshot_ts"))
    )
    superseded_on = coalesce(
        lead("first_day").over(calendar_window("first_day")),
        date_add(day_of(snapshot_ts), 1),
    )
    as_of_dates = pin(
        latest_per_day.withColumn("superseded_on", superseded_on)
        .filter(col("first_day") < col("superseded_on"))
        .select(
            "snapshot_ts",
            explode(date_range(col("first_day"), col("superseded_on"))).alias(
                "as_of_date"
            ),
        )
    )
    closing_positions = filter_by_values(
        positions, "snapshot_ts", as_of_dates.select("snapshot_ts")
    )
    return closing_positions.join(
        broadcast_if_small(as_of_dates), "snapshot_ts"
    ).select("as_of_date", *positions.columns)
