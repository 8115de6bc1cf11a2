"""Jobs that maintain the reconciled holdings table and restate it when corrections arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bursar.books import Books
from bursar.jobs.output import write_report
from bursar.operators.corrections import (
    apply_corrections,
    correction_trail,
    unmatched_corrections,
)
from bursar.operators.holdings import reconcile_assets
from bursar.plans.small import collect_calendar_rows, filter_by_values
from bursar.session import materialize, run_concurrently
from bursar.sources.stored import EpochTable


def reconciled_table(spark: SparkSession, output: str) -> EpochTable:
    """Return the reconciled holdings table under `output`."""
    return EpochTable(spark, f"{output}/reconciled")


def store_reconciled(
    books: Books, output: str, epochs: Sequence[int] | None = None
) -> DataFrame:
    """Reconcile and correct the given epochs, by default all, into `<output>/reconciled`. Other epochs are unchanged.

    The table stores each `computed_gap` alongside the corrected gap. Returns the whole table.
    """
    positions = books.positions if epochs is None else books.positions_at(epochs)
    table = reconciled_table(books.spark, output)
    if epochs is None and table.exists():
        # An epoch with no remaining prices produces no holdings, but its stale rows must still be removed.
        epochs = [
            epoch
            for (epoch,) in collect_calendar_rows(positions.select("epoch").distinct())
        ]
    table.replace_epochs(
        apply_corrections(
            _reconcile_with_computed_gap(positions), books.corrections, books.desk
        ),
        epochs or (),
    )
    return table.read()


def restate(books: Books, output: str) -> DataFrame:
    """Apply the corrections to `<output>/reconciled`, building the table if it does not exist.

    Only epochs with corrections are rewritten. Also writes the `correction_trail` and `unmatched_corrections`
    reports, and returns the trail.
    """
    table = reconciled_table(books.spark, output)
    corrections = books.corrections
    if table.exists():
        affected_holdings = filter_by_values(
            table.read(), "epoch", corrections.select("epoch").distinct()
        )
        uncorrected = affected_holdings.withColumn(
            "diff_native", col("computed_gap")
        ).drop("comments")
    else:
        uncorrected = materialize(_reconcile_with_computed_gap(books.positions))
    audit_trail, *_ = run_concurrently(
        books.spark,
        lambda: write_report(
            correction_trail(uncorrected, corrections), output, "correction_trail"
        ),
        lambda: write_report(
            unmatched_corrections(corrections, uncorrected),
            output,
            "unmatched_corrections",
        ),
        lambda: table.replace_epochs(
            apply_corrections(uncorrected, corrections, books.desk)
        ),
    )
    return audit_trail


def _reconcile_with_computed_gap(positions: DataFrame) -> DataFrame:
    return reconcile_assets(positions).withColumn("computed_gap", col("diff_native"))
