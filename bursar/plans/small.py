"""Optimizations for tables that are usually small, such as the snapshot calendar and the list of runs.

Helpers check the row count first and fall back to a regular distributed plan above `MAX_ROWS`. They are intended
for narrow rows of IDs, timestamps and numbers, where the row count also bounds the size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bursar.functions.times import timestamp_literal
from bursar.session import materialize

MAX_ROWS = 100_000
MAX_LISTED_VALUES = 1_000
# About twenty years of snapshots taken every five minutes.
MAX_CALENDAR_ROWS = 2_000_000


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to avoid recomputation and inflated size estimates downstream."""
    head = rows.limit(MAX_ROWS + 1).toArrow()
    if head.num_rows > MAX_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema)


def collect_calendar_rows(rows: DataFrame) -> list[tuple]:
    """Collect a table with one row per run, snapshot or day. Raises `ValueError` above `MAX_CALENDAR_ROWS`."""
    head = rows.take(MAX_CALENDAR_ROWS + 1)
    if len(head) > MAX_CALENDAR_ROWS:
        raise ValueError(
            f"There are more than {MAX_CALENDAR_ROWS} values of {rows.columns[0]}"
        )
    return list(map(tuple, head))


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Using Arrow instead of a list avoids Python workers on read."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame materialized by `pin` if it has at most `MAX_ROWS` rows."""
    return (
        broadcast(rows)
        if len(rows.select(lit(True)).take(MAX_ROWS + 1)) <= MAX_ROWS
        else rows
    )


def is_in_ids(column: str, ids: Collection[int]) -> Column:
    """Check whether `column` is in `ids`. Parsing one SQL expression avoids the per-value JVM calls of `isin`."""
    return expr(
        f"`{column}` IN ({', '.join(f'{value:d}L' for value in sorted(ids))})"
        if ids
        else "false"
    )


def filter_by_values(
    rows: DataFrame, column: str, allowed_values: DataFrame
) -> DataFrame:
    """Keep the rows whose `column` equals a value in any column of `allowed_values`.

    Short lists use an IN filter, which prunes partitions and row groups. Long lists use a semi-join.
    """
    head = allowed_values.take(MAX_LISTED_VALUES + 1)
    if len(head) > MAX_LISTED_VALUES:
        exploded_values = allowed_values.select(
            explode(array(*allowed_values.columns)).alias("_wanted")
        )
        return rows.join(exploded_values, col(column) == col("_wanted"), "left_semi")
    distinct_values = sorted({value for row in head for value in row} - {None})
    return rows.where(
        col(column).isin(
            [
                timestamp_literal(v) if isinstance(v, datetime) else v
                for v in distinct_values
            ]
        )
    )
