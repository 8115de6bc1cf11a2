"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, sorting by `order` with nulls first.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of the number of
    versions. It also works on streaming DataFrames.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)
