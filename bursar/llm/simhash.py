"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002) and a range join on their bit counts.

Each fingerprint is split into segments, whose bit counts form the coordinates of a point. Flipping one bit moves the
point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. Candidate pairs are found by grid-based blocking, and only those are compared bit by bit.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from bursar.llm.corpus import (
    doc_id,
    document_key,
    settle,
    get_shuffle_partitions,
    text_bytes,
)
from bursar.plans.components import connected_components
from bursar.plans.joins import join_lookup
from bursar.plans.small import broadcast_if_small

HASH_SEED = 42
# Keep segments short: bit counts of long segments cluster around half their length and discriminate poorly.
SEGMENT_BITS = 2
NUM_SEGMENTS = 64 // SEGMENT_BITS

# Cost of comparing two points, relative to the cost of shuffling one.
_PAIR_COST = 0.05
# Grids are sized for at least this many points, so all corpora up to roughly a hundred million share one layout.
_PLANNED_POINTS = 10**7
_POINTS_PER_GROUP = 1 << 16
_SHINGLES_PER_BATCH = 1 << 16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked, and grouping is transitive. Texts without words,
    including nulls, have fingerprint 0 and are linked like any other. Duplicate rows are all returned. `component_id`
    is null only if every id in the component is null. Other columns are ignored. A task needs memory of roughly 10
    times the longest text.
    """
    fingerprints = settle(
        docs.select(doc_id(), simhash(text_bytes(), shingle_words).alias("fingerprint"))
    )
    component_ids = _min_rank_per_component(fingerprints, col("doc_id"), max_distance)
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the lowest id (nulls last) from each of the `near_duplicate_groups`. Columns are unchanged."""
    fingerprints = settle(
        docs.select(
            document_key(), simhash(text_bytes(), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key", "fingerprint")
    min_ranks = _min_rank_per_component(fingerprints, sort_key, max_distance)
    canonical_keys = min_ranks.filter(
        col("first.fingerprint") == col("fingerprint")
    ).select("first.key")
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    # Rows can share both id and text. The rank filter runs within each task first, so duplicates do not cause skew.
    row_number = expr(
        "row_number() OVER (PARTITION BY key ORDER BY xxhash64(CAST(`row` AS STRING)))"
    )
    return (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a binary `text`: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(text)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = 512
) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values, with the same connectivity as all close pairs.

    A cell with more than `max_cell_size` points is split into parts, and each pair of parts becomes its own tile, so
    no comparison is missed. Rather than emitting every pair, a task links each fingerprint to the lowest one in its
    local component.
    """
    if not 0 <= max_distance < NUM_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {NUM_SEGMENTS - 1}")
    num_points = fingerprints.count()
    grids = grid_masks(num_points, max_distance)
    points = fingerprints.select(
        "fingerprint", _to_grid_point(col("fingerprint")).alias("point")
    )
    cell_points = points.withColumn(
        "grid", explode(array(*(lit(mask).cast("long") for mask in grids)))
    ).select(
        "fingerprint",
        "point",
        xxhash64("grid", col("point").bitwiseAND(col("grid"))).alias("cell"),
    )
    skewed_cells = (
        cell_points.groupBy("cell")
        .agg(ceil(F.count("*") / max_cell_size).alias("parts"))
        .filter("parts > 1")
    )
    num_groups = max(
        num_points * len(grids) // _POINTS_PER_GROUP,
        4 * get_shuffle_partitions(fingerprints.sparkSession),
    )
    return (
        cell_points.join(broadcast_if_small(settle(skewed_cells)), "cell", "left")
        .fillna(1, "parts")
        .withColumn("own", pmod(xxhash64("fingerprint"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "tile", xxhash64("cell", least("own", "other"), greatest("own", "other"))
        )
        .select(
            "fingerprint", "point", "tile", pmod("tile", lit(num_groups)).alias("group")
        )
        .groupBy("group")
        .applyInArrow(
            lambda tiles: _build_spanning_edges(tiles, max_distance), "a long, b long"
        )
    )


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return a bitmask of each grid's axes. Two points within `max_distance` share a cell in at least one grid.

    The axes are divided into bands. Close points differ in at most `max_distance` bands, and each such combination is
    excluded by one grid. More bands give more grids with sparser cells, so the band count is chosen to minimize cost.
    """
    collision_prob = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS

    def estimate_cost(num_bands: int) -> float:
        points_per_cell = max(num_points, _PLANNED_POINTS) * collision_prob ** (
            NUM_SEGMENTS * (num_bands - max_distance) / num_bands
        )
        return math.comb(num_bands, max_distance) * (1 + _PAIR_COST * points_per_cell)

    num_bands = min(range(max_distance + 1, NUM_SEGMENTS + 1), key=estimate_cost)
    masks = [
        sum(
            1 << bit
            for bit in range(64)
            if bit // SEGMENT_BITS % num_bands not in excluded_bands
        )
        for excluded_bands in combinations(range(num_bands), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _to_grid_point(fingerprint: Column) -> Column:
    """Replace each segment with the unary encoding of its bit count.

    The Hamming distance between two encoded points then equals their Manhattan distance.
    """

    def encode_segment(shift: int) -> Column:
        count = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << SEGMENT_BITS) - 1)
        )
        return shiftleft(
            call_function("shiftleft", lit(1).cast("long"), count) - 1, shift
        )

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, 64, SEGMENT_BITS))
    )


def _build_spanning_edges(tiles: pa.Table, max_distance: int) -> pa.Table:
    tiles = tiles.sort_by("tile")
    tile, point, fingerprint = (
        tiles[name].to_numpy().view(np.uint64)
        for name in ("tile", "point", "fingerprint")
    )
    unique_fingerprints, node = np.unique(
        fingerprint.view(np.int64), return_inverse=True
    )
    roots = np.arange(len(unique_fingerprints))
    members = {}
    # Compare each point with the one `offset` rows ahead, for as long as both are in the same tile.
    left = np.flatnonzero(tile[1:] == tile[:-1])
    offset = 1
    while len(left):
        candidates = left[
            np.bitwise_count(point[left] ^ point[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprint[candidates] ^ fingerprint[candidates + offset])
            <= max_distance
        ]
        matches = matches[roots[node[matches]] != roots[node[matches + offset]]]
        for a, b in zip(node[matches], node[matches + offset]):
            if roots[a] != roots[b]:
                smaller, larger = sorted(
                    (members.pop(root, [root]) for root in (roots[a], roots[b])),
                    key=len,
                )
                roots[smaller] = larger[0]
                larger.extend(smaller)
                members[larger[0]] = larger
        offset += 1
        left = left[left + offset < len(tile)]
        left = left[tile[left] == tile[left + offset]]
    for component in members.values():
        roots[component] = min(component)
    is_non_root = roots != np.arange(len(unique_fingerprints))
    return pa.table(
        {
            "a": unique_fingerprints[roots[is_non_root]],
            "b": unique_fingerprints[is_non_root],
        }
    )


def _min_rank_per_component(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum `sort_key` in its component as `first`."""
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = settle(distinct.join(labels, "fingerprint", "left"))
    linked = labelled.filter("component IS NOT NULL")
    singletons = labelled.filter("component IS NULL")
    min_ranks = linked.groupBy("component").agg(F.min("first").alias("first"))
    return (
        join_lookup(linked.drop("first"), min_ranks, ["component"])
        .unionByName(singletons)
        .drop("component")
    )
