"""Connected components by iterative graph contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from bursar.session import materialize

MAX_BROADCAST_BYTES = 8 << 20
_NAME_OVERHEAD = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `(a, b)` with its component. Returns `(node, component)`.

    Each iteration merges a node into its lowest-hash neighbour, using a different hash each time. The graph
    shrinks by a constant fraction regardless of its shape, so a chain of n nodes takes about log n iterations
    and the total work is linear. The neighbours of a high-degree node are only ever aggregated to their minimum.
    The first iteration compares node IDs directly, so a star centred on its lowest ID converges immediately.
    Once a merge mapping is guaranteed to fit in `MAX_BROADCAST_BYTES`, it is broadcast to avoid most of its shuffles.
    """
    edges = materialize(_normalize_edges(edges))
    empty_labels = edges.select(col("a").alias("node"), col("b").alias("component"))
    mappings = []
    while mapping_bytes := _max_merge_bytes(edges):
        mapping = materialize(_find_min_hash_neighbour(edges, step=len(mappings)))
        if mapping_bytes <= MAX_BROADCAST_BYTES:
            mapping = broadcast(mapping)
        mappings.append(mapping)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
    labels = mappings.pop() if mappings else empty_labels
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _max_merge_bytes(edges: DataFrame) -> int:
    """Return an upper bound on the size of an iteration's merge mapping, or 0 if there are no edges.

    Each edge has two endpoints, and each endpoint's mapping row holds two node IDs.
    """
    max_id_bytes = F.max(
        greatest(
            *(octet_length(col(endpoint).cast("string")) for endpoint in ("a", "b"))
        )
    )
    return edges.agg(4 * count("*") * (max_id_bytes + _NAME_OVERHEAD)).first()[0] or 0


def _find_min_hash_neighbour(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(step), endpoint) if step else lit(0)
        return struct(node_hash.alias("hash"), col(endpoint).alias("name"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["name"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
