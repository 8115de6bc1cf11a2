"""Running totals, previous/next values and ranks over groups of any size.

A window function sorts each group in a single task, which fails when one account holds a third of a ledger or
the ordering is global. This module range-partitions rows into contiguous blocks of similar size, applies a
regular window to each block, and then merges in the carry-over from the group's preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DecimalType

from bursar.plans.small import pin
from bursar.session import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Ordering:
    """An ordering of rows grouped by `keys` and sorted by `order`. The order of ties is unspecified.

    Call `split` once, then run any number of scans on its result. Rows may be filtered and columns added
    between scans, as long as `BLOCK_COLUMN` is preserved.
    """

    keys: Sequence[str]
    order: Sequence[str]
    backwards: bool = False

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` into contiguous blocks and store the block ID in `BLOCK_COLUMN`.

        The source partition ID breaks ties, so even large runs of duplicates are split. Range boundaries are
        sampled, so the result is checkpointed: every consumer, and every retry after an executor failure,
        must see the same blocks.

        Only a block's first and last groups can span other blocks. Interior groups have their block ID offset by
        the block count, which keeps them in the same task and tells scans that they have no carry-over.
        """
        partitioned = df.withColumn(
            BLOCK_COLUMN, spark_partition_id()
        ).repartitionByRange(*self.keys, *self.order, BLOCK_COLUMN)
        blocks = materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))
        num_blocks = blocks.rdd.getNumPartitions()
        if self.keys and num_blocks > 1:
            group_key = struct(*self.keys)
            boundary_hashes = array(
                xxhash64(F.min(group_key)), xxhash64(F.max(group_key))
            )
            boundaries = pin(
                blocks.groupBy(BLOCK_COLUMN).agg(boundary_hashes.alias("_ends"))
            )
            block_id = col(BLOCK_COLUMN) + when(
                array_contains("_ends", xxhash64(group_key)), 0
            ).otherwise(num_blocks)
            blocks = (
                blocks.join(broadcast(boundaries), BLOCK_COLUMN)
                .withColumn(BLOCK_COLUMN, block_id)
                .select(*blocks.columns)
            )
        return blocks.withMetadata(BLOCK_COLUMN, {"count": num_blocks, "placed": False})

    def reversed(self) -> Ordering:
        """Return an ordering that scans the same blocks in the opposite direction."""
        return replace(self, backwards=not self.backwards)

    def running_sum(self, blocks: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a running sum of each value, including the current row. Nulls count as zero."""
        zero_filled = {name: coalesce(value, lit(0)) for name, value in values.items()}
        return self._scan(
            blocks,
            zero_filled,
            Window.currentRow,
            running=F.sum,
            per_block=F.sum,
            combine=_merge_sum,
        )

    def previous(self, blocks: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the last non-null value of each expression before the current row."""

        def get_last_in_block(value: Column) -> Column:
            last_by = min_by if self.backwards else max_by
            return last_by(value, when(value.isNotNull(), struct(*self.order)))

        return self._scan(
            blocks,
            values,
            -1,
            running=_last_non_null,
            per_block=get_last_in_block,
            combine=_merge_coalesce,
        )

    def _scan(
        self,
        blocks: DataFrame,
        values: Mapping[str, Column],
        frame_end: int,
        running: Callable[[Column], Column],
        per_block: Callable[[Column], Column],
        combine: Callable[[Column, Column, DataType], Column],
    ) -> DataFrame:
        """Compute a running aggregate per block and `combine` it with the group's carry-over from preceding blocks."""
        metadata = blocks.schema[BLOCK_COLUMN].metadata
        block_window = self._window([BLOCK_COLUMN, *self.keys], self.order).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        local = {
            name: running(value).over(block_window) for name, value in values.items()
        }
        if metadata["count"] <= 1:
            return blocks.withColumns(local)

        # Hash partitioning on block ID would put several blocks in one task. Later scans reuse this partitioning.
        partitioned = (
            blocks
            if metadata["placed"]
            else blocks.repartitionById(metadata["count"], BLOCK_COLUMN)
        )
        scanned = partitioned.withColumns(local).withMetadata(
            BLOCK_COLUMN, {**metadata, "placed": True}
        )

        cross_block_window = self._window(self.keys, [BLOCK_COLUMN])
        preceding_window = cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
        carried = (
            blocks.filter(col(BLOCK_COLUMN) < metadata["count"])
            .groupBy(BLOCK_COLUMN, *self.keys)
            .agg(*(per_block(value).alias(name) for name, value in values.items()))
            .select(
                *(
                    col(name).alias(_carry_column_name(name))
                    for name in (BLOCK_COLUMN, *self.keys)
                ),
                *(
                    running(col(name))
                    .over(preceding_window)
                    .alias(_carry_column_name(name))
                    for name in values
                ),
                row_number().over(cross_block_window).alias("_visit"),
            )
            .filter(col("_visit") > 1)
        )
        join_conditions = [
            col(name).eqNullSafe(col(_carry_column_name(name)))
            for name in (BLOCK_COLUMN, *self.keys)
        ]
        results = {
            name: combine(
                col(name), col(_carry_column_name(name)), scanned.schema[name].dataType
            )
            for name in values
        }
        # Only one group can cross a block boundary, so `carried` has fewer rows than there are blocks.
        return (
            scanned.join(broadcast(carried), join_conditions, "left")
            .withColumns(results)
            .drop(*carried.columns)
        )

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(desc if self.backwards else asc, order)
        )


def rank_descending(
    df: DataFrame, keys: Sequence[str], rank_by: Column, output_col: str
) -> DataFrame:
    """Rank rows within each group by `rank_by` descending. Ties share a rank and leave gaps, as in SQL `RANK`."""
    with_sort_keys = df.withColumns(
        {"_group": struct(lit(True), *keys), "_size": -rank_by}
    )
    blocks = Ordering([], ["_group", "_size"]).split(with_sort_keys)
    num_blocks = blocks.schema[BLOCK_COLUMN].metadata["count"]
    rank = (
        F.rank()
        .over(Window.partitionBy(BLOCK_COLUMN, "_group").orderBy("_size"))
        .cast("long")
    )
    if num_blocks > 1:
        blocks = blocks.repartitionById(num_blocks, BLOCK_COLUMN).join(
            broadcast(_compute_rank_offsets(blocks)), BLOCK_COLUMN, "left"
        )
        tie_count = when(
            col("_size").eqNullSafe(col("_last._size")), col("_ties")
        ).otherwise(0)
        rank += when(
            col("_group") == col("_last._group"), col("_rows") - tie_count
        ).otherwise(0)
    return blocks.select(*df.columns, rank.alias(output_col))


def _compute_rank_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's rank offsets from the preceding blocks.

    `_last` is the sort key of the last row before the block. `_rows` counts the preceding rows in that row's
    group, and `_ties` counts those with the same sort key.
    """
    last_keys = blocks.groupBy(BLOCK_COLUMN).agg(
        F.max(struct("_group", "_size")).alias("_last")
    )
    last_group_counts = (
        blocks.join(broadcast(last_keys), BLOCK_COLUMN)
        .filter(col("_group") == col("_last._group"))
        .groupBy(BLOCK_COLUMN, "_last")
        .agg(
            count("*").alias("_rows"),
            count_if(col("_size").eqNullSafe(col("_last._size"))).alias("_ties"),
        )
    )
    return last_group_counts.coalesce(1).select(
        lead(BLOCK_COLUMN).over(Window.orderBy(BLOCK_COLUMN)).alias(BLOCK_COLUMN),
        "_last",
        F.sum("_rows")
        .over(Window.partitionBy("_last._group").orderBy(BLOCK_COLUMN))
        .alias("_rows"),
        F.sum("_ties")
        .over(Window.partitionBy("_last").orderBy(BLOCK_COLUMN))
        .alias("_ties"),
    )


def calendar_window(*order: Column | str) -> WindowSpec:
    """Return an unpartitioned window for tables with one row per day or snapshot, regardless of data volume."""
    return Window.orderBy(*order)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _merge_coalesce(local: Column, carried: Column, kind: DataType) -> Column:
    return coalesce(local, carried)


def _merge_sum(local: Column, carried: Column, kind: DataType) -> Column:
    # Adding two maximum-precision decimals would lose one digit of scale to make room for the carry digit.
    operand_type = (
        DecimalType(37, kind.scale) if isinstance(kind, DecimalType) else kind
    )
    return local.cast(operand_type) + coalesce(carried, lit(0)).cast(operand_type)
