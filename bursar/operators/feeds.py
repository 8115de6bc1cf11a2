"""Merge late-arriving rows and change feeds into the stored positions and quotes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat_ws, lit, when

from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import parse_number
from bursar.functions.quotes import DELETE
from bursar.plans.joins import join_lookup
from bursar.plans.latest import latest_per_key
from bursar.session import materialize
from bursar.sources.schemas import POSITION_MEASURES, SCHEMAS

RECONCILED_MEASURES = tuple(
    name for name in POSITION_MEASURES if name != "nominal_pending"
)
VERSIONED_QUOTE_SCHEMA = {
    **SCHEMAS["rfqs"],
    "change_id": "bigint",
    "deleted": "boolean",
}

_POSITION_KEY = ["epoch", "account", "asset"]
_REQUIRED_COLUMNS = ("epoch", "snapshot_ts", "account", "asset")


def parse_feed(
    feed: DataFrame, measures: Sequence[str] = POSITION_MEASURES
) -> DataFrame:
    """Parse the feed's `measures` columns as numbers."""
    return feed.withColumns({name: parse_number(col(name)) for name in measures})


def normalize_positions(feed: DataFrame) -> DataFrame:
    """Parse and deduplicate feed rows, counting each row's unparseable measures in `unreadable`."""
    with_counts = feed.drop("nominal_pending").withColumn(
        "unreadable", _non_null_measure_count()
    )
    parsed = parse_feed(with_counts, RECONCILED_MEASURES)
    return parsed.withColumn(
        "unreadable", col("unreadable") - _non_null_measure_count()
    ).distinct()


def get_unparseable_rows(feed: DataFrame) -> DataFrame:
    """Return the distinct raw rows with unparseable measures, along with the names of those measures."""
    parse_failures = {
        name: all_not_null(name) & parse_number(col(name)).isNull()
        for name in RECONCILED_MEASURES
    }
    failed_measures = array_compact(
        array(*(when(failed, name) for name, failed in parse_failures.items()))
    )
    return (
        feed.filter(reduce(or_, parse_failures.values()))
        .distinct()
        .withColumn("unreadable_measures", failed_measures)
    )


def get_invalid_feed_rows(feed: DataFrame) -> DataFrame:
    """Return the distinct raw rows that cannot be merged, with the rejection `reason`."""
    errors = [when(col(name).isNull(), f"no {name}") for name in _REQUIRED_COLUMNS]
    errors.append(
        when(
            parse_number(col("current_quantity")).isNull(),
            "no readable current_quantity",
        )
    )
    return (
        feed.withColumn("reason", concat_ws(", ", *errors))
        .filter(col("reason") != "")
        .distinct()
    )


def to_stored_positions(positions: DataFrame) -> DataFrame:
    """Initialize the metadata columns that `merge_position_feed` maintains, for positions with no feed updates yet."""
    return positions.withColumns(
        {"origin": lit("kept"), "feed_id": lit(None).cast("bigint")}
    )


def merge_position_feed(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid feed row for each key, replacing all stored rows with that key.

    Stored rows record the `feed_id` that wrote them, so replayed or stale feed rows are ignored.
    """
    valid_rows = parse_feed(feed).filter(
        all_not_null(*_REQUIRED_COLUMNS, "current_quantity")
    )
    latest_rows = materialize(latest_per_key(valid_rows, _POSITION_KEY, ["feed_id"]))
    incoming_ids = latest_rows.select(
        *_POSITION_KEY, col("feed_id").alias("offered_id")
    )
    stored_ids = (
        join_lookup(stored, incoming_ids, _POSITION_KEY, "left_semi")
        .groupBy(*_POSITION_KEY)
        .agg(F.max("feed_id").alias("stored_id"), lit("replaced").alias("origin"))
    )
    upserts = (
        latest_rows.join(stored_ids, _POSITION_KEY, "left")
        .filter(col("stored_id").isNull() | (col("feed_id") > col("stored_id")))
        .fillna({"origin": "inserted"})
    )
    is_unchanged = col("offered_id").isNull() | (col("feed_id") >= col("offered_id"))
    unchanged_rows = join_lookup(stored, incoming_ids, _POSITION_KEY).filter(
        is_unchanged
    )
    return unchanged_rows.select(*stored.columns).union(upserts.select(*stored.columns))


def to_quote_versions(quotes: DataFrame) -> DataFrame:
    """Convert stored quotes to baseline versions that any change supersedes."""
    return quotes.withColumns(
        {"change_id": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert the change feed to quote versions. Deletes become tombstones, so older changes cannot restore a quote."""
    return changes.withColumn("deleted", col("op") == DELETE).select(
        *VERSIONED_QUOTE_SCHEMA
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each quote by `change_id`."""
    return latest_per_key(versions, ["rfq_id"], ["change_id"])


def drop_deleted_quotes(latest_versions: DataFrame) -> DataFrame:
    """Return the quotes whose latest version is not a tombstone."""
    return latest_versions.filter(~col("deleted")).select(*SCHEMAS["rfqs"])


def _non_null_measure_count() -> Column:
    return sum(all_not_null(name).cast("long") for name in RECONCILED_MEASURES)
