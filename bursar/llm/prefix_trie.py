"""Build a trie of conversation prefixes and measure how much text prefix sharing would save.

Each node is identified by a hash of its full prefix, so the trie is built in one aggregation rather than level by
level. Subtree totals are rolled up in depth bands. A node contributes only to its ancestors within one band, and each
band root propagates its final total to the band above. The band roots form a shallower tree that is aggregated
recursively. The band height therefore bounds how often a node is replicated, and the number of rounds is logarithmic
in the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    char_length,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    get,
    lit,
    max_by,
    md5,
    octet_length,
    struct,
    unhex,
    when,
    xxhash64,
)

from bursar.llm.corpus import settle, text_or_empty
from bursar.plans.joins import join_lookup, salted_lookup_join
from bursar.plans.ordered import BLOCK_COLUMN, Ordering
from bursar.plans.small import broadcast_if_small, pin

_IN_TURN = Ordering(["conv_id"], ["turn"])
_HASH_HALVES = ("high", "low")
_TOTALS = ("n_leaves", "saved_chars")
_DIGESTS_AT_ONCE = 1 << 13


class Trie(NamedTuple):
    """The distinct prefixes of a set of conversations.

    Attributes:
        nodes: One row per prefix, with its `node` and `parent` ids and its `depth` in turns. `n_convs` counts the
            conversations that start with the prefix, `conv_id` is their lowest id, and `parent_conv_id` is the
            parent's `conv_id`. `chars` is the length of the last turn's text in code points. `n_children` counts the
            node's children, `n_leaves` the leaves in its subtree, and `saved_chars` the code points saved by storing
            each turn in the subtree once. A subtree includes its root.
        endings: The terminal `node` of each `conv_id`. Conversations that end at the same node are duplicates.
    """

    nodes: DataFrame
    endings: DataFrame

    def ending_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the SHA-256 of the ascending, comma-separated ids ending at each node.

        The ids of a heavily duplicated conversation are sorted and serialized across many tasks. Only the hashing,
        which cannot be parallelized, runs in a single task, one chunk of ids at a time. Null ids are excluded.
        """
        valid_endings = self.endings.filter("conv_id IS NOT NULL").select(
            "node", "conv_id"
        )
        sorted_endings = valid_endings.repartitionByRange(
            "node", "conv_id"
        ).sortWithinPartitions("node", "conv_id")
        chunks = settle(
            sorted_endings.mapInArrow(
                _serialize_member_ids, "node binary, first long, ids string"
            )
        )
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "first")
        digests = sorted_chunks.mapInArrow(
            _hash_id_chunks, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            hashlib.sha256().hexdigest(), "ends_sha256"
        )


def build_prefix_trie(conversations: DataFrame, band_height: int = 16) -> Trie:
    """Build the trie of `conversations(conv_id, turn, role, text)`, with an empty root at depth 0.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is treated as empty, a
    duplicate row counts as another turn, and rows with a null id form one conversation. Other columns are ignored,
    and empty input produces no nodes. Texts are hashed map-side, and no conversation or node is collected into a
    single task, regardless of its size.
    """
    return build_trie_from_turns(_hash_turns(conversations), band_height)


def number_turns(conversations: DataFrame) -> DataFrame:
    """Number each `turn` from 1 in `build_prefix_trie` order, with a `digest` of its role and text and its `chars`.

    These narrow rows can be truncated, filtered or spliced without shuffling any text, then passed to
    `build_trie_from_turns`.
    """
    numbered = _IN_TURN.running_sum(
        _IN_TURN.split(_hash_turns(conversations)), {"place": lit(1)}
    )
    return numbered.select("conv_id", col("place").alias("turn"), "digest", "chars")


def build_trie_from_turns(turns: DataFrame, band_height: int = 16) -> Trie:
    """Build a trie from the output of `number_turns`.

    Turn numbers may have gaps. A row with a null digest registers its conversation without adding a turn.
    """
    if band_height < 2:
        raise ValueError("band_height must be at least 2")
    paths = settle(_build_prefix_paths(turns))
    prefixes = settle(
        paths.groupBy("node", "parent", "depth", "chars").agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
        )
    )
    child_counts = prefixes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    nodes = settle(prefixes.join(child_counts, "node", "left").fillna(0, "n_children"))

    node_values = nodes.select(
        "conv_id",
        "node",
        (col("n_children") == 0).cast("long").alias("n_leaves"),
        ((col("n_convs") - 1) * col("chars")).alias("saved_chars"),
    )
    totals = _subtree_totals(
        paths.drop("chars"),
        node_values,
        nodes.agg(F.max("depth")).first()[0] or 0,
        band_height,
    )
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children AS n"
    )
    enriched = salted_lookup_join(nodes, parents, ["parent"], "n", ["node"]).drop("n")
    return Trie(
        enriched.join(totals, "node"),
        paths.groupBy("conv_id").agg(max_by("node", "depth").alias("node")),
    )


def _hash_turns(conversations: DataFrame) -> DataFrame:
    """Hash each turn's role and text. Only turns with a duplicate number retain both values, as sort tie-breakers."""
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    turns = conversations.select(
        col("conv_id").cast("long"), "turn", role, text_or_empty()
    )
    ties = pin(
        turns.groupBy("conv_id", "turn")
        .agg((count("*") > 1).alias("tied"))
        .filter("tied")
    )
    return join_lookup(turns, broadcast_if_small(ties), ["conv_id", "turn"]).select(
        "conv_id",
        struct("turn", when(col("tied"), struct("role", "text")).alias("tie")).alias(
            "turn"
        ),
        unhex(md5(concat_ws(":", octet_length("role"), "role", "text"))).alias(
            "digest"
        ),
        char_length("text").cast("long").alias("chars"),
    )


def _build_prefix_paths(turns: DataFrame) -> DataFrame:
    """Return each conversation's `node` and `parent` at every `depth`, starting from the root.

    A prefix hash is the running sum of its turn hashes, each of which includes the turn's depth. Unlike a hash chain,
    a sum can be computed in blocks, and the parent's hash can be derived by subtraction.
    """
    blocks = _IN_TURN.split(turns.select("conv_id", "turn", "digest", "chars"))
    depth = col("depth")
    hash_terms = {
        half: xxhash64(lit(half), depth, "digest").cast("decimal(20,0)")
        for half in _HASH_HALVES
    }
    with_depth = _IN_TURN.running_sum(
        blocks.filter("digest IS NOT NULL"), {"depth": lit(1)}
    )
    prefix_sums = _IN_TURN.running_sum(with_depth, hash_terms).drop(BLOCK_COLUMN)
    non_root_nodes = prefix_sums.select(
        "conv_id",
        depth,
        _node_id(depth, *map(col, hash_terms)).alias("node"),
        _node_id(
            depth - 1, *(col(half) - term for half, term in hash_terms.items())
        ).alias("parent"),
        "chars",
    )
    zero = lit(0).cast("long")
    root = {
        "depth": zero,
        "node": _node_id(zero, zero, zero),
        "parent": lit(None),
        "chars": zero,
    }
    return non_root_nodes.unionByName(
        blocks.select("conv_id").distinct().withColumns(root)
    )


def _node_id(depth: Column, high: Column, low: Column) -> Column:
    return unhex(md5(concat_ws(":", depth, high, low)))


def _subtree_totals(
    paths: DataFrame, own: DataFrame, deepest: int, height: int
) -> DataFrame:
    """Sum the per-node values in `own` over each node's subtree.

    Each row of `own` carries the id of a conversation whose path contains the node.

    A node contributes to its ancestors in `above`, up to the nearest one whose depth is a multiple of `height`. Nodes
    at those depths are band roots and contribute their full subtree totals. Other nodes contribute their own values.
    """
    depth = col("depth")
    is_band_root = col("depth") % height == 0
    band_window = Window.partitionBy("conv_id", floor((depth - 1) / height)).orderBy(
        depth
    )
    with_ancestors = paths.withColumn("above", collect_list("parent").over(band_window))
    nodes = join_lookup(with_ancestors, own, ["conv_id", "node"], "inner")
    sums = [F.sum(name).alias(name) for name in _TOTALS]

    contribs = nodes.select(
        explode(array_append("above", col("node"))).alias("node"), *_TOTALS
    )
    if deepest > height:
        nodes, root_id = settle(nodes), get("above", 0)
        bands = nodes.groupBy(
            when(is_band_root, col("node")).otherwise(root_id).alias("node")
        )
        band_paths = with_ancestors.filter(is_band_root).withColumns(
            {"depth": floor(depth / height), "parent": root_id}
        )
        root_totals = _subtree_totals(
            settle(band_paths.drop("above")),
            settle(bands.agg(F.min("conv_id").alias("conv_id"), *sums)),
            deepest // height,
            height,
        )
        # A band root's total is already final, so its descendants must not contribute to it again.
        roots = nodes.filter(is_band_root).drop(*_TOTALS).join(root_totals, "node")
        targets = array_append(F.slice("above", 2, height), col("node"))
        contribs = (
            nodes.filter(~is_band_root)
            .unionByName(roots)
            .select(explode(targets).alias("node"), *_TOTALS)
        )
    return contribs.groupBy("node").agg(*sums)


def _serialize_member_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"node": pa.binary(), "first": pa.int64(), "ids": pa.utf8()})
    for batch in batches:
        by_node = groupby(batch.to_pylist(), itemgetter("node"))
        ids_by_node = (
            (node, [row["conv_id"] for row in rows]) for node, rows in by_node
        )
        chunks = [
            {"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}
            for node, ids in ids_by_node
        ]
        yield pa.RecordBatch.from_pylist(chunks, schema)


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for node, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("node")
        ):
            hasher = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                hasher.update(f",{chunk['ids']}".encode())
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), _DIGESTS_AT_ONCE)
    )
