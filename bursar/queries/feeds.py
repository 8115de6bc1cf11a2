"""Queries that ingest the late-arriving position feed and the quote change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.jobs import feeds
from bursar.operators.feeds import RECONCILED_MEASURES
from bursar.queries.definitions import MERGED_QUOTES, POSITIONS, number
from bursar.session import new_scratch_dir
from bursar.sources.schemas import POSITION_MEASURES


def normalize_positions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the raw position feed into typed rows, counting numeric values that fail to parse."""
    return feeds.normalize_feed(Books.at(spark, inputs), new_scratch_dir(spark))


NORMALIZE_POSITIONS_SQL = f"""
SELECT feed_id, epoch, snapshot_ts, account, asset,
       {", ".join(f"{number(name)} AS {name}" for name in RECONCILED_MEASURES)},
       {" + ".join(f"(f.{name} IS NOT NULL AND {number(f'f.{name}')} IS NULL)::BIGINT" for name in RECONCILED_MEASURES)}
           AS unreadable
FROM (SELECT DISTINCT * FROM position_feed) f"""


def position_feed_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert the position feed into a stored copy of the positions and return the result with each row's origin."""
    return feeds.merge_positions(Books.at(spark, inputs), new_scratch_dir(spark)).drop(
        "feed_id"
    )


POSITION_FEED_MERGE_SQL = f"""WITH {POSITIONS},
typed AS (
    SELECT feed_id, epoch, snapshot_ts, account, asset,
           {", ".join(f"{number(name)} AS {name}" for name in POSITION_MEASURES)}
    FROM position_feed),
winners AS (
    SELECT * EXCLUDE (feed_id) FROM typed
    WHERE epoch IS NOT NULL AND snapshot_ts IS NOT NULL AND account IS NOT NULL AND asset IS NOT NULL
      AND current_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY epoch, account, asset ORDER BY feed_id DESC) = 1)
SELECT *, 'kept' AS origin FROM pos ANTI JOIN winners USING (epoch, account, asset)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN pos USING (epoch, account, asset)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN pos USING (epoch, account, asset)"""


def rfq_change_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply the CDC feed to a stored copy of the quotes and return the merged result."""
    return feeds.merge_quotes(Books.at(spark, inputs), new_scratch_dir(spark))


RFQ_CHANGE_MERGE_SQL = f"WITH {MERGED_QUOTES} SELECT * FROM quotes"
