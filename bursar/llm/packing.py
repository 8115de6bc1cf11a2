"""Bin-pack document pieces into as few training sequences as possible, with lower bounds as optimality certificates.

Pieces are sorted by length and assigned round-robin, so every partition has the same length distribution, then packed
with best-fit decreasing. A partition that meets its lower bound is certified optimal and left as is. Partitions with
an optimality gap are paired, and each pair repacks the pieces of its underfilled sequences. These exchange rounds
repeat until one brings no improvement.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from bursar.llm.bins import best_fit_decreasing, lower_bound
from bursar.llm.corpus import settle, with_exclusive_prefix_sum
from bursar.plans.ordered import Ordering
from bursar.plans.small import broadcast_if_small, pin

_PLACEMENT_SCHEMA = "address long, item long, length long, part long, sequence_id long, offset long, lower_bound long"


class Packing(NamedTuple):
    """The `pieces` with their `sequence_id` and `offset`, and `certificates(part, sequences, lower_bound, tokens)`."""

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence, with its concatenated `ids` and the `doc_ids` and `lengths` of its pieces."""
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(sorted_pieces.alias("held"))
            .select(
                "sequence_id",
                col("held.doc_id").alias("doc_ids"),
                col("held.length").alias("lengths"),
                aggregate(
                    "held.ids", lit(b""), lambda acc, ids: concat(acc, ids)
                ).alias("ids"),
            )
        )


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 8192,
    exchanges: int | None = None,
    number_copies: bool = False,
) -> Packing:
    """Pack `pieces` from `tokenize_into_pieces` into sequences of at most `capacity`, contiguous from offset 0.

    Each row needs a `doc_id`, a `piece` and a `length` from 1 to `capacity`. Other columns are preserved, and
    `sequence_id` and `offset` are replaced. Every row is placed exactly once, including duplicates and rows with a
    null id. Ties are broken by id and piece, so results are deterministic regardless of partitioning. Empty input
    produces no sequences. With `number_copies`, a zero-based `copy` distinguishes rows with the same id and piece.

    Exchange rounds run until every partition is certified, a round neither saves a sequence nor certifies a
    partition, or the `exchanges` limit is reached. No task holds more than a few times `partition_size` pieces.
    """
    pieces = pieces.drop("sequence_id", "offset", *["copy"] * number_copies)
    rows = settle(
        pieces.select(
            monotonically_increasing_id().alias("address"), struct("*").alias("row")
        )
    )
    n_parts = max(math.ceil(rows.count() / partition_size), 1)
    metadata = rows.select(
        "address",
        col("row.length").cast("long").alias("length"),
        "row.doc_id",
        "row.piece",
    )
    items = with_exclusive_prefix_sum(
        metadata, ["length", "doc_id", "piece", "address"], lit(1), "item"
    )
    assigned = items.select(
        "address", "item", "length", (col("item") % n_parts).alias("part")
    )
    packed = _apply_per_task(
        assigned.withColumn("task", col("part")),
        n_parts,
        lambda pdf: _pack_partition(pdf, capacity),
    )
    packed = _repack_partitions(settle(packed), capacity, partition_size, exchanges)

    placements = packed.select("address", "sequence_id", "offset")
    if number_copies:
        ordering = Ordering(["doc_id", "piece"], ["length", "address"])
        copy_numbers = ordering.running_sum(ordering.split(metadata), {"copy": lit(1)})
        placements = placements.join(
            copy_numbers.select("address", (col("copy") - 1).alias("copy")), "address"
        )
    return Packing(
        rows.join(placements, "address").select("row.*", *placements.columns[1:]),
        _build_certificates(packed),
    )


def _repack_partitions(
    packed: DataFrame, capacity: int, partition_size: int, max_rounds: int | None
) -> DataFrame:
    """Repack partitions that have an optimality gap, forming new pairs in each round.

    If their number is odd, the last is paired with the certified partition that has the most unused capacity.

    Each round materializes only the participating partitions as a new version, so all gaps are in the latest version.
    Other partitions are not rewritten, and each certificate records the `version` that holds its partition.
    """
    has_gap = col("sequences") > col("lower_bound")
    slack = col("sequences") * capacity - col("tokens")
    versions = [packed]
    best_cost = (math.inf, math.inf)
    certificates = pin(_build_certificates(packed).withColumn("version", lit(0)))
    for round_id in islice(count(), max_rounds):
        n_sequences, n_gaps = certificates.agg(
            F.sum("sequences"), count_if(has_gap)
        ).first()
        if not n_gaps or (n_sequences, n_gaps) >= best_cost:
            break
        best_cost = (n_sequences, n_gaps)
        extra_parts = (
            certificates.where(~has_gap).orderBy(slack.desc(), "part").take(n_gaps % 2)
        )
        should_repack = has_gap | col("part").isin([row.part for row in extra_parts])
        older = [
            versions[row.version].where(col("part") == row.part)
            for row in extra_parts
            if row.version < round_id
        ]
        sort_keys = {"certified": ~has_gap, "lot": xxhash64(lit(round_id), "part")}
        candidates = certificates.where(should_repack).withColumns(sort_keys)
        ranked = with_exclusive_prefix_sum(
            candidates, [*sort_keys, "part"], lit(1), "seat"
        )
        pairs = broadcast_if_small(
            pin(ranked.select("part", expr("seat div 2").alias("task")))
        )
        paired_items = reduce(DataFrame.unionByName, older, versions[-1]).join(
            pairs, "part"
        )
        repack_pair = partial(
            _repack_partition_pair, capacity=capacity, most_pieces=2 * partition_size
        )
        versions.append(
            settle(_apply_per_task(paired_items, (n_gaps + 1) // 2, repack_pair))
        )
        new_certificates = _build_certificates(versions[-1]).withColumn(
            "version", lit(round_id + 1)
        )
        certificates = pin(
            certificates.where(~should_repack).unionByName(new_certificates)
        )

    versioned = (
        df.withColumn("version", lit(version)) for version, df in enumerate(versions)
    )
    current = broadcast_if_small(certificates.select("part", "version"))
    return (
        reduce(DataFrame.unionByName, versioned)
        .join(current, current.columns, "left_semi")
        .select(*packed.columns)
    )


def _apply_per_task(
    items: DataFrame, n_tasks: int, func: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    partitioned = items.withColumn("task", col("task").cast("int")).repartitionById(
        n_tasks, "task"
    )
    return partitioned.groupBy("task").applyInPandas(
        lambda pdf: func(pdf.drop(columns="task")), _PLACEMENT_SCHEMA
    )


def _build_certificates(packed: DataFrame) -> DataFrame:
    return packed.groupBy("part").agg(
        count_if(col("offset") == 0).alias("sequences"),
        F.max("lower_bound").alias("lower_bound"),
        F.sum("length").alias("tokens"),
    )


def _pack_partition(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    if not items["length"].between(1, capacity).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    return _with_lower_bound(_assign_sequences(items, capacity), capacity)


def _assign_sequences(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Assign items to sequences. Each sequence takes the id of its first item, which is unique across partitions."""
    items = items.sort_values("item")
    first_item_indices, offsets = best_fit_decreasing(
        items["length"].to_numpy(), capacity
    )
    return items.assign(
        sequence_id=items["item"].to_numpy()[first_item_indices], offset=offsets
    )


def _with_lower_bound(packed: pd.DataFrame, capacity: int) -> pd.DataFrame:
    bounds = {
        part: lower_bound(lengths.to_numpy(), capacity)
        for part, lengths in packed.groupby("part")["length"]
    }
    return packed.assign(lower_bound=packed["part"].map(bounds))


def _repack_partition_pair(
    pair: pd.DataFrame, capacity: int, most_pieces: int
) -> pd.DataFrame:
    """Repack the underfilled sequences of two partitions, or all of their sequences if that yields fewer.

    The full sequences go to one partition, which certifies it, and the rest go to the other for the next round.
    If either partition would exceed `most_pieces`, the pieces are split roughly in half instead.
    """

    def in_full_sequence(packed: pd.DataFrame) -> pd.Series:
        return packed.groupby("sequence_id")["length"].transform("sum") == capacity

    full = in_full_sequence(pair)
    candidates = [
        pair,
        pd.concat([pair[full], _assign_sequences(pair[~full], capacity)]),
        _assign_sequences(pair, capacity),
    ]
    best = min(candidates, key=lambda packed: packed["sequence_id"].nunique())
    in_first = in_full_sequence(best)
    if in_first.value_counts().max() > most_pieces:
        in_first = best["sequence_id"].rank(method="max") <= len(best) / 2
    return _with_lower_bound(
        best.assign(part=np.where(in_first, pair["part"].min(), pair["part"].max())),
        capacity,
    )
