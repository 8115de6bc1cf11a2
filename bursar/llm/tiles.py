"""Tiled cross join of queries with index blocks, in a single distributed stage."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.corpus import settle

TILE_BYTES = 32 << 20

TileFunction = Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]


class SizedRows(NamedTuple):
    """Materialized `rows` and their measured `size` in bytes. The `ticket` column is a row id stable across retries."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, df: DataFrame, row_bytes: Column) -> SizedRows:
        materialized = settle(df.withColumn("ticket", monotonically_increasing_id()))
        return cls(materialized, materialized.agg(F.sum(row_bytes)).first()[0] or 0)


def map_tiled_cross_join(
    blocks: SizedRows,
    queries: SizedRows,
    tile_func: TileFunction,
    schema: pa.Schema,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Call `tile_func(block_batches, query_table)` in tasks, covering each block-query pair exactly once.

    If the queries total at most `tile_bytes`, they are broadcast and the blocks are not shuffled. Otherwise, both
    sides are hash-partitioned into groups of about that size, and a task processes one group from each side.
    """
    if queries.size <= tile_bytes:
        broadcast_queries = blocks.rows.sparkSession.sparkContext.broadcast(
            queries.rows.toArrow()
        )
        return blocks.rows.mapInArrow(
            lambda batches: tile_func(batches, broadcast_queries.value),
            from_arrow_schema(schema),
        )

    def process_tile(block_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            tile_func(iter(block_table.to_batches()), query_table), schema
        )

    num_groups = {
        "across": math.ceil(blocks.size / tile_bytes) or 1,
        "down": math.ceil(queries.size / tile_bytes),
    }

    def group_by_tile(side: SizedRows, hash_axis: str, replication_axis: str):
        bucketed = side.rows.withColumn(
            hash_axis, pmod(xxhash64("ticket"), lit(num_groups[hash_axis])).cast("int")
        )
        return bucketed.withColumn(
            replication_axis,
            explode(sequence(lit(0), lit(num_groups[replication_axis] - 1))),
        ).groupBy(*num_groups)

    tiles = group_by_tile(blocks, "across", "down").cogroup(
        group_by_tile(queries, "down", "across")
    )
    return tiles.applyInArrow(process_tile, from_arrow_schema(schema))
