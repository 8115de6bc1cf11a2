"""Apply and audit manual overrides of reconciled gaps, and track their change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    max_by,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import normalize_negative_zero
from bursar.plans.joins import salted_full_join, join_lookup
from bursar.plans.ordered import Ordering
from bursar.plans.small import broadcast_if_small, filter_by_values

CORRECTION_KEY = ["epoch", "asset"]
# Target number of correction versions per salt bucket when joining an epoch and asset to its holdings.
LANE_SIZE = 64


def get_latest_overrides(corrections: DataFrame) -> DataFrame:
    """Return the latest non-null value of each column per epoch and asset, resolving each column independently."""
    renamed = corrections.filter(all_not_null(*CORRECTION_KEY)).withColumnRenamed(
        "difference_native", "diff_native"
    )
    value_cols = [
        name
        for name in renamed.columns
        if name not in ("correction_id", *CORRECTION_KEY)
    ]
    return renamed.groupBy(*CORRECTION_KEY).agg(
        *(
            max_by(name, when(col(name).isNotNull(), col("correction_id"))).alias(name)
            for name in value_cols
        )
    )


def apply_corrections(
    holdings: DataFrame, corrections: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Apply the latest overrides to `holdings`, adding any override columns that it does not already have.

    `difference_native` overrides `diff_native`, and all other columns are matched by name. A correction
    updates every row with its epoch and asset, and never inserts a row.
    """
    overrides = get_latest_overrides(corrections)
    aliases = {
        name: f"_corrected_{name}"
        for name in overrides.columns
        if name not in CORRECTION_KEY
    }
    updates = {
        name: coalesce(alias, name) if name in holdings.columns else col(alias)
        for name, alias in aliases.items()
    }
    joined = join_lookup(
        holdings, overrides.withColumnsRenamed(aliases), CORRECTION_KEY
    )
    corrected = joined.withColumns(updates).select(
        *dict.fromkeys([*holdings.columns, *aliases])
    )
    if desk.recompute_nominal:
        return corrected.withColumn(
            "diff_nominal", normalize_negative_zero(col("diff_native") * col("price"))
        )
    return corrected


def corrections_audit(corrections: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all corrections to either epoch of each requested run, including those that are not in effect."""
    endpoint_epoch = explode(array_distinct(array("epoch_t", "epoch_t_1")))
    run_epochs = broadcast_if_small(requests).select(
        "run_id", endpoint_epoch.alias("epoch")
    )
    relevant_corrections = filter_by_values(
        corrections, "epoch", requests.select("epoch_t", "epoch_t_1")
    )
    return relevant_corrections.join(run_epochs, "epoch").select(
        "run_id",
        "correction_id",
        "epoch",
        "asset",
        col("difference_native").alias("diff_native"),
        "comments",
    )


def unmatched_corrections(corrections: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the corrections that have no effect because no holding matches their epoch and asset."""
    return join_lookup(
        corrections,
        holdings.select(*CORRECTION_KEY).distinct(),
        CORRECTION_KEY,
        "left_anti",
    )


def correction_trail(holdings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the version history of each corrected gap, linking every version to the one that superseded it.

    `holdings` must not have the corrections applied yet.
    """
    version_order = Ordering(CORRECTION_KEY, ["correction_id"])
    versions = version_order.split(
        corrections.select(
            *CORRECTION_KEY, "correction_id", col("difference_native").alias("new_gap")
        ).dropna()
    )
    versions = version_order.previous(versions, {"earlier_gap": col("new_gap")})
    versions = version_order.reversed().previous(
        versions, {"superseded_by": col("correction_id")}
    )
    old_gap = coalesce("earlier_gap", "diff_native")
    salt_counts = (
        corrections.groupBy(*CORRECTION_KEY)
        .agg(ceil(count("*") / LANE_SIZE).alias("lanes"))
        .filter("lanes > 1")
    )
    joined = salted_full_join(
        versions, holdings, CORRECTION_KEY, salt_counts, spread_by=["correction_id"]
    )
    return joined.filter(all_not_null("correction_id", "price")).select(
        "correction_id",
        "epoch",
        "snapshot_ts",
        "asset",
        "price",
        old_gap.alias("old_gap"),
        "new_gap",
        normalize_negative_zero((col("new_gap") - old_gap) * col("price")).alias(
            "restated_nominal"
        ),
        "superseded_by",
    )
