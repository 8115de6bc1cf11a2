"""Queries over the manual corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.jobs.reconciled import restate
from bursar.operators import corrections
from bursar.operators.holdings import HOLDING_KEY, reconcile_assets
from bursar.operators.runs import filter_to_run_epochs
from bursar.queries.definitions import HOLDINGS, POSITIONS
from bursar.session import new_scratch_dir

_CORRECTION = """correction_id, epoch, asset,
       CASE WHEN isfinite(difference_native) THEN difference_native END AS diff_native, comments"""


def scan_corrections(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read all corrections with their declared schema, renaming the gap column to match the reconciliation."""
    return Books.at(spark, inputs).corrections.withColumnRenamed(
        "difference_native", "diff_native"
    )


SCAN_CORRECTIONS_SQL = f"SELECT {_CORRECTION} FROM corrections"


def corrections_for_epochs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the corrections for epochs compared by any run, without duplicating them across runs."""
    return filter_to_run_epochs(
        scan_corrections(spark, inputs), Books.at(spark, inputs).requests
    )


CORRECTIONS_FOR_EPOCHS_SQL = f"""{SCAN_CORRECTIONS_SQL}
WHERE epoch IN (SELECT epoch_t FROM recon_runs UNION SELECT epoch_t_1 FROM recon_runs)"""


def corrections_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each run, return all corrections to either of its snapshots."""
    books = Books.at(spark, inputs)
    return corrections.corrections_audit(books.corrections, books.requests)


CORRECTIONS_AUDIT_SQL = f"""
SELECT run_id, {_CORRECTION} FROM recon_runs JOIN corrections ON epoch IN (epoch_t, epoch_t_1)"""


def apply_corrections(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each holding's computed gap alongside its effective gap and comment after corrections."""
    books = Books.at(spark, inputs)
    gaps_df = reconcile_assets(books.positions).selectExpr(
        *HOLDING_KEY, "diff_native AS computed_gap", "diff_native"
    )
    return corrections.apply_corrections(gaps_df, books.corrections, books.desk)


APPLY_CORRECTIONS_SQL = f"""WITH {POSITIONS}, {HOLDINGS}
SELECT epoch, snapshot_ts, asset, price, computed_gap, gap AS diff_native, comments FROM holdings"""


def correction_restatements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Restate the stored reconciliation and return an audit trail of what each correction changed."""
    return restate(Books.at(spark, inputs), new_scratch_dir(spark))


CORRECTION_RESTATEMENTS_SQL = f"""WITH {POSITIONS}, {HOLDINGS},
trail AS (
    SELECT correction_id, epoch, snapshot_ts, asset, price,
           coalesce(lag(difference_native) OVER w, computed_gap) AS old_gap,
           difference_native AS new_gap, lead(correction_id) OVER w AS superseded_by
    FROM computed JOIN corrections USING (epoch, asset) WHERE isfinite(difference_native)
    WINDOW w AS (PARTITION BY epoch, snapshot_ts, asset, price ORDER BY correction_id))
SELECT * EXCLUDE (superseded_by), (new_gap - old_gap) * price AS restated_nominal, superseded_by FROM trail"""
