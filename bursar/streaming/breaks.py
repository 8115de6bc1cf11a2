"""Streaming job that raises reconciliation breaks and withdraws those resolved by late rows or corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from bursar.books import Books
from bursar.functions.assets import is_stable
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import null_to_zero
from bursar.operators.levels import add_level_changes
from bursar.session import materialize, run_concurrently
from bursar.streaming.base import StreamJob

REMEMBERED_EPOCHS = 32

_FIRST_EPOCH = -(2**63)
_KEY = {"asset": "string", "epoch": "bigint"}
_EVIDENCE = {
    "price": "double",
    "computed_gap": "double",
    "correction_id": "bigint",
    "corrected_gap": "double",
}
_BREAK = {
    "previous_epoch": "bigint",
    "delta_native": "double",
    "delta_nominal": "double",
}


class BreakAlerts(StreamJob):
    """Track the active breaks between consecutive snapshots of each crypto asset.

    `levels` merges positions and corrections by asset and epoch, regardless of arrival order. Each batch
    recomputes an asset from the level preceding its earliest updated epoch, and writes only new, revised or
    withdrawn breaks. `recent` indexes each asset's latest epochs so that the preceding level can be found
    without a scan. Input older than the indexed epochs falls back to a lookback scan. `levels` and `breaks`
    are partitioned by epoch, so a batch prunes partitions older than it needs.
    """

    name = "break_alerts"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        self.levels = self._table(
            "levels", {**_KEY, **_EVIDENCE}, _combine_evidence, partition_by=["epoch"]
        )
        self.recent = self._table(
            "recent", {"asset": "string", "epochs": "array<bigint>"}, _combine_epochs
        )
        value_schema = {**_BREAK, "withdrawn": "boolean", "batch_id": "bigint"}
        self.breaks = self._latest_table(
            "breaks", _KEY, value_schema, ["batch_id"], partition_by=["epoch"]
        )

    def updates(self) -> DataFrame:
        gap = null_to_zero("current_quantity") - null_to_zero("global_desired_quantity")
        positions = self._follow("positions").select(
            *_KEY, "price", gap.alias("computed_gap")
        )
        corrections = self._follow("corrections").select(
            *_KEY, "correction_id", col("difference_native").alias("corrected_gap")
        )
        level_updates = positions.dropna().unionByName(
            corrections.dropna(), allowMissingColumns=True
        )
        return level_updates.filter(~is_stable(self.books.desk))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        level_updates = self.levels.upsert(_combine_evidence(batch), batch_id)
        priced_epochs = level_updates.filter(all_not_null("price")).select(
            "asset", array("epoch").alias("epochs")
        )
        run_concurrently(
            self.books.spark,
            lambda: self.recent.upsert(_combine_epochs(priced_epochs), batch_id),
            lambda: self.breaks.upsert(
                self._changed_breaks(level_updates, batch_id), batch_id
            ),
        )

    def current(self) -> DataFrame:
        return self.breaks.read().filter(~col("withdrawn")).select(*_KEY, *_BREAK)

    def _changed_breaks(self, level_updates: DataFrame, batch_id: int) -> DataFrame:
        levels, previous_breaks = self._affected(level_updates, batch_id)
        gaps = levels.filter(all_not_null("price")).withColumn(
            "diff_native", coalesce("corrected_gap", "computed_gap")
        )
        detected_breaks = add_level_changes(gaps).filter(
            F.abs("delta_nominal") > self.books.desk.break_threshold
        )
        active_breaks = previous_breaks.filter(~col("withdrawn"))
        return (
            detected_breaks.select(*_KEY, struct(*_BREAK).alias("now"))
            .join(
                active_breaks.select(*_KEY, struct(*_BREAK).alias("before")),
                list(_KEY),
                "full",
            )
            .filter(~col("now").eqNullSafe(col("before")))
            .select(
                *_KEY,
                "now.*",
                col("now").isNull().alias("withdrawn"),
                lit(batch_id).alias("batch_id"),
            )
        )

    def _affected(
        self, level_updates: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the levels to recompute for `level_updates` and the breaks previously stored for them."""
        if not self.levels.exists(before=batch_id):
            return level_updates, self.breaks.read(before=batch_id)

        epoch = col("epoch")
        first_touched = col("first_touched")
        previous_epoch = array_max(
            F.filter("epochs", lambda indexed_epoch: indexed_epoch < first_touched)
        )
        needs_lookback = previous_epoch.isNull() & (size("epochs") >= REMEMBERED_EPOCHS)
        since = when(needs_lookback, None).otherwise(
            coalesce(previous_epoch, first_touched)
        )
        span = array_max("epochs") - array_min("epochs")
        scope = materialize(
            level_updates.groupBy("asset")
            .agg(F.min(epoch).alias("first_touched"))
            .join(self.recent.read(before=batch_id), "asset", "left")
            .select("asset", first_touched, since.alias("since"), span.alias("span"))
        )
        if not (unresolved := scope.filter("since IS NULL")).isEmpty():
            scope = materialize(
                scope.filter("since IS NOT NULL").unionByName(
                    self._look_back(unresolved)
                )
            )
        # Use a literal lower bound so that the scans can prune older epoch partitions.
        partition_filter = epoch >= lit(scope.agg(F.min("since")).first()[0])

        def filter_from(rows: DataFrame, start_col: str) -> DataFrame:
            return (
                rows.filter(partition_filter)
                .join(scope, "asset")
                .filter(epoch >= col(start_col))
                .select(*rows.columns)
            )

        levels = self.levels.read(only=lambda rows: filter_from(rows, "since"))
        return levels, self.breaks.read(
            before=batch_id, only=lambda rows: filter_from(rows, "first_touched")
        )

    def _look_back(self, scope: DataFrame) -> DataFrame:
        """Set `since` to each asset's last priced epoch within `span` before `first_touched`, or to `_FIRST_EPOCH`."""
        epoch = col("epoch")
        end = col("first_touched") - 1
        start = col("first_touched") - col("span")
        in_range = epoch.between(*scope.agg(F.min(start), F.max(end)).first())

        def filter_to_lookback(rows: DataFrame) -> DataFrame:
            return (
                rows.filter(in_range & all_not_null("price"))
                .join(scope, "asset")
                .filter(epoch.between(start, end))
            )

        previous_epochs = (
            self.levels.read(only=filter_to_lookback)
            .groupBy("asset")
            .agg(F.max(epoch).alias("since"))
        )
        since = coalesce("since", lit(_FIRST_EPOCH))
        return (
            scope.drop("since")
            .join(previous_epochs, "asset", "left")
            .withColumn("since", since)
        )


def _combine_evidence(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(
        F.max("price").alias("price"),
        F.sum("computed_gap").alias("computed_gap"),
        F.max("correction_id").alias("correction_id"),
        max_by("corrected_gap", "correction_id").alias("corrected_gap"),
    )


def _combine_epochs(rows: DataFrame) -> DataFrame:
    epochs_desc = sort_array(array_distinct(flatten(collect_list("epochs"))), asc=False)
    return rows.groupBy("asset").agg(
        F.slice(epochs_desc, 1, REMEMBERED_EPOCHS).alias("epochs")
    )
