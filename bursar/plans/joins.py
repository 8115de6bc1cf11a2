"""Skew-aware, time-range and as-of joins, each implemented as an equi-join or an ordered scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import fmean
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from bursar.functions.times import timestamp_literal, time_slot
from bursar.plans import small
from bursar.plans.ordered import Ordering

_SLOTS_PER_PERIOD = 4
_SALTS_PER_TASK = 4
_BUCKETS_PER_TASK = 8
_MAX_MEAN_REPLICATION = 1.5


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` with one row per key, using null-safe equality.

    Spark splits a skewed join only if both sides come directly from a shuffle. A lookup already aggregated by
    `keys` would reuse its partitioning, leaving the hot key in a single task. A null-safe comparison hashes
    the keys differently, which forces a shuffle of the lookup and allows Spark to split the skewed partition.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    return df.join(lookup.withColumnsRenamed(lookup_keys), join_conditions, how).drop(
        *lookup_keys.values()
    )


def find_skewed_keys(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one salt.

    Salts are allocated in proportion to `count_col` in the materialized `counts`. There are always fewer skewed
    keys than total salts, so the result is small regardless of table size.
    """
    total_salts = _SALTS_PER_TASK * int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = ceil(
        try_divide(col(count_col), counts.agg(F.sum(count_col)).scalar()) * total_salts
    )
    salt_counts = counts.select(
        xxhash64(*keys).alias("_crowd"), num_salts.alias("_lanes")
    )
    return small.pin(
        salt_counts.filter("_lanes > 1")
        .groupBy("_crowd")
        .agg(F.max("_lanes").alias("_lanes"))
    )


def in_skewed_bucket(df: DataFrame, keys: Sequence[str], once_per: str) -> Column:
    """Check whether a row's key hashes to a bucket that is skewed (see `find_skewed_keys`) or has many duplicates.

    Duplicates are rows with the same key and `once_per` value. Their count is approximate, so use this only to choose
    a plan, never to determine a result. Counting per bucket keeps the shuffle small regardless of key cardinality.
    """
    num_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    distinct_count = approx_count_distinct(xxhash64(*keys, once_per), rsd=0.1).alias(
        "_distinct"
    )
    bucket_stats = small.pin(
        df.groupBy(bucket.alias("_bucket")).agg(
            count("*").alias("_rows"), distinct_count
        )
    )
    skewed_buckets = find_skewed_keys(bucket_stats, ["_bucket"], "_rows").select(
        "_crowd"
    )
    duplicate_buckets = bucket_stats.filter(
        col("_rows") > _MAX_MEAN_REPLICATION * col("_distinct")
    ).select(xxhash64("_bucket"))
    return xxhash64(bucket).isin(
        [row["_crowd"] for row in skewed_buckets.union(duplicate_buckets).collect()]
    )


def join_in_lanes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform a null-safe inner or left join, salting the keys returned by `find_skewed_keys`.

    Each `left` row with a skewed key gets one salt from a hash of the `spread_by` columns. The `right` rows for that
    key are replicated across all of its salts.
    """
    num_salts = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            broadcast(skewed_keys), xxhash64(*keys) == col("_crowd"), "left"
        )
        return with_salt_counts.withColumn("_lane", salt).drop("_crowd", "_lanes")

    salted_left = add_salt(left, pmod(xxhash64(*spread_by), num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return join_lookup(salted_left, replicated_right, [*keys, "_lane"], how).drop(
        "_lane"
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run `join_in_lanes` against a materialized `lookup` with one row per key and its frequency in `count_col`."""
    return join_in_lanes(
        df, lookup, keys, find_skewed_keys(lookup, keys, count_col), spread_by, how
    )


def salted_full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform a full outer join, salting each of the `skewed_keys` with the salt count in its `lanes` column.

    Spark detects skew from a join's input size, so it misses keys where a few thousand rows per side produce
    millions. Each left row with a skewed key gets one salt, and each right row is replicated across all salts.
    Every skewed key must exist on the left. The salt is a hash of the `spread_by` columns, which must be
    deterministic across task retries and therefore cannot be sums of doubles.
    """
    num_salts = coalesce("lanes", lit(1))
    row_salt = pmod(xxhash64(*spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    left = (
        join_lookup(left, skewed_keys, keys)
        .withColumns({"_lane": row_salt, "_on_left": lit(True)})
        .drop("lanes")
    )
    right = join_lookup(right, skewed_keys, keys).withColumn("_lane", all_salts)
    # Drop replicated right rows whose salt has no left rows; their key matches under another salt.
    joined = left.join(right, [*keys, "_lane"], "full").filter(
        col("_on_left") | col("lanes").isNull()
    )
    return joined.drop("_lane", "_on_left", "lanes")


def join_periods(
    df: DataFrame,
    timestamp: Column,
    periods: DataFrame,
    start: Column,
    end: Column,
    inclusive: Literal["both", "neither", "end"] = "both",
) -> DataFrame:
    """Join each row to every period containing its `timestamp`. Periods may overlap, and nulls never match.

    A join with only inequality conditions runs as a nested loop. To avoid this, time is binned into slots a
    quarter of the average period length, and rows are compared only with periods that overlap their slot. This
    produces at most six entries per period on average, regardless of period length. If there are few periods,
    they are broadcast and their overall time range is pushed down to the scan.
    """
    df = df.withColumn("_moment", timestamp)
    periods = periods.withColumns({"_start": start, "_end": end}).filter(start <= end)
    timestamp = col("_moment")
    start = col("_start")
    end = col("_end")

    period_bounds = periods.select(start, end).take(small.MAX_ROWS + 1)
    mean_seconds = fmean(
        [(end_ts - start_ts).total_seconds() for start_ts, end_ts in period_bounds]
        or [0]
    )
    slot_seconds = math.ceil((mean_seconds + 1) / _SLOTS_PER_PERIOD)
    period_slots = periods.withColumn(
        "_slot",
        explode(sequence(time_slot(start, slot_seconds), time_slot(end, slot_seconds))),
    )
    if 0 < len(period_bounds) <= small.MAX_ROWS:
        starts, ends = zip(*period_bounds)
        df = df.filter(
            timestamp.between(
                timestamp_literal(min(starts)), timestamp_literal(max(ends))
            )
        )
        period_slots = broadcast(period_slots)
    return (
        df.withColumn("_slot", time_slot(timestamp, slot_seconds))
        .join(period_slots, "_slot")
        .filter(timestamp >= start if inclusive == "both" else timestamp > start)
        .filter(timestamp < end if inclusive == "neither" else timestamp <= end)
        .drop("_slot", "_moment", "_start", "_end")
    )


def join_as_of(
    df: DataFrame,
    as_of_col: str,
    versions: DataFrame,
    valid_from_col: str,
    keys: Sequence[str],
    tiebreak: str,
) -> DataFrame:
    """Join each row to its key's latest version with `valid_from_col` <= `as_of_col`, or nulls if there is none.

    Ties on `valid_from_col` are resolved by the highest `tiebreak`. Both sides are sorted together and versions
    are forward-filled, so a hot key costs a sort instead of a cross product of rows and versions.
    """
    version_cols = [name for name in versions.columns if name not in keys]
    version_rows = versions.filter(col(valid_from_col).isNotNull()).select(
        *keys,
        col(valid_from_col).alias("_at"),
        lit(False).alias("_asks"),
        col(tiebreak).alias("_tie"),
        struct(*version_cols).alias("_version"),
    )
    probe_rows = df.withColumns({"_at": col(as_of_col), "_asks": lit(True)})
    ordering = Ordering(keys, ["_at", "_asks", "_tie"])
    blocks = ordering.split(
        probe_rows.unionByName(version_rows, allowMissingColumns=True)
    )
    forward_filled = ordering.previous(blocks, {"_found": col("_version")})
    return forward_filled.filter("_asks").select(*df.columns, "_found.*")
