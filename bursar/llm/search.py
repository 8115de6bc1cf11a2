"""Exact top-k BM25 search over a sharded inverted index.

Each shard is built within its input partition, so no text is shuffled. Document frequencies and the mean document
length are computed over the whole corpus. Scores are therefore independent of sharding, and merging the per-shard
top-k results gives the exact global top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    floor,
    log1p,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.batches import (
    compress_ints,
    decompress_ints,
    concat_ranges,
    rebatch,
    find_run_boundaries,
)
from bursar.llm.corpus import doc_id, settle, text_or_empty, with_exclusive_prefix_sum
from bursar.llm.wand import POSTINGS_TYPES, Postings, Shard, build_postings
from bursar.plans.joins import salted_lookup_join

_SHARDS = ", ".join(
    [
        "doc_ids array<long>, words long",
        *(f"{name} binary" for name in Postings._fields),
    ]
)
_QUERY_BLOCKS = "block int, queries binary"
_HITS = pa.schema({"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.float64()})
_SHARDS_PER_TASK = 24
_BATCH_BYTES = 4 << 20
_ROW_ID_BITS = 33


@dataclass(frozen=True)
class Index:
    """Inverted index with one row per shard, plus corpus-wide `frequencies(term, documents)`, size and mean length."""

    shards: DataFrame
    frequencies: DataFrame
    documents: int
    mean_length: float

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = 32 << 20) -> Index:
        """Index every row, including duplicates, tokenizing with `split_words`. Other columns are ignored.

        Null and empty texts count as documents of length 0 and never match. A task needs memory of about ten times
        `shard_bytes` or ten times the longest text, whichever is larger.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, shard_bytes):
                postings = build_postings(batch)
                arrays = {
                    name: [compress_ints(values)]
                    for name, values in postings._asdict().items()
                }
                doc_ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"])
                yield pa.record_batch(
                    {"doc_ids": doc_ids, "words": [postings.lengths.sum()], **arrays}
                )
            _release_unused_memory()

        shards = settle(
            docs.select(doc_id(), text_or_empty()).mapInArrow(build_shards, _SHARDS)
        )
        shard_frequencies = shards.select("terms", "sizes").mapInArrow(
            _posting_list_sizes, "term long, documents long"
        )
        frequencies = settle(
            shard_frequencies.groupBy("term").agg(F.sum("documents").alias("documents"))
        )
        num_docs, num_words = shards.agg(F.sum(size("doc_ids")), F.sum("words")).first()
        return cls(
            shards,
            frequencies,
            num_docs or 0,
            num_words / num_docs if num_words else 1.0,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 1 << 22,
    ) -> DataFrame:
        """Return the top `k` hits for each of `queries(query_id, text)` as `query_id`, `rank`, `doc_id` and `score`.

        Each distinct query term counts once, with the IDF weight ln(1 + (N - n + 0.5) / (n + 0.5)). Scores are
        rounded to six decimals, and ties are broken by ascending `doc_id`, nulls last. Only documents that share a term
        with the query are returned. Rows with the same `query_id`, including null, form one query.

        Queries are batched into blocks that exceed `block_terms` terms by less than one query. A single stage runs one
        task per block and group of shards. Each task reads both from shared storage, so neither is shuffled or passes
        through the driver. Cost is proportional to queries times documents, minus the shards pruned for each query.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        parallelism = self.shards.sparkSession.sparkContext.defaultParallelism
        shard_groups = self.shards.coalesce(
            max(parallelism, math.ceil(self.shards.count() / _SHARDS_PER_TASK))
        )
        shard_block_pairs = shard_groups.join(
            _in_blocks(self._weigh(queries), block_terms).hint("shuffle_replicate_nl")
        )
        # Each task handles a single block, so only its first row needs to send the queries to the Python worker.
        is_first_row = monotonically_increasing_id() == shiftleft(
            spark_partition_id().cast("long"), _ROW_ID_BITS
        )
        shard_block_pairs = shard_block_pairs.withColumn(
            "queries", when(is_first_row, col("queries"))
        )
        hits = shard_block_pairs.mapInArrow(
            partial(_search_shards, k, self.mean_length, k1, b),
            from_arrow_schema(_HITS),
        )
        rank_window = Window.partitionBy("query_id").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked = hits.select(
            "query_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        return ranked.where(col("rank") <= k)

    def _weigh(self, queries: DataFrame) -> DataFrame:
        """Return each query's `terms` that occur in the corpus, with their IDF weights, in ascending weight order."""
        texts = queries.select(col("query_id").cast("long"), text_or_empty())
        idf = log1p(
            (self.documents - col("documents") + 0.5) / (col("documents") + 0.5)
        )
        query_terms = texts.mapInArrow(_extract_query_terms, "query_id long, term long")
        return settle(
            salted_lookup_join(
                query_terms,
                self.frequencies,
                ["term"],
                "documents",
                ["query_id"],
                "inner",
            )
            .groupBy("query_id")
            .agg(
                sort_array(collect_set(struct(idf.alias("weight"), "term"))).alias(
                    "terms"
                )
            )
        )


def _posting_list_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            terms = decompress_ints(shard["terms"], POSTINGS_TYPES.terms)
            sizes = decompress_ints(shard["sizes"], POSTINGS_TYPES.sizes)
            yield pa.record_batch({"term": terms, "documents": sizes})


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES):
        postings = build_postings(batch)
        yield pa.record_batch(
            {
                "query_id": batch["query_id"].take(postings.docs),
                "term": postings.terms.repeat(postings.sizes),
            }
        )
    _release_unused_memory()


def _in_blocks(weighted: DataFrame, block_terms: int) -> DataFrame:
    """Batch queries into one row and one partition per `block`, storing its `queries` as a compressed Arrow table."""
    with_offsets = with_exclusive_prefix_sum(
        weighted, ["query_id"], size("terms"), "before"
    )
    with_block_ids = with_offsets.select(
        "query_id",
        "terms",
        floor(col("before") / block_terms).cast("int").alias("block"),
    )
    num_blocks = (weighted.agg(F.sum(size("terms"))).first()[0] or 0) // block_terms + 1
    return settle(
        with_block_ids.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(_pack_queries, _QUERY_BLOCKS)
    )


def _pack_queries(queries: pa.Table) -> pa.Table:
    """Serialize a query block, deduplicating weighted terms and queries because it is replicated to every shard.

    Queries that share their most frequent terms are sorted together, since they tend to read the same posting lists.
    """
    terms = pc.list_flatten(queries["terms"])
    vocabulary = pc.unique(pc.struct_field(terms, "term")).sort()
    codes = pc.index_in(pc.struct_field(terms, "term"), vocabulary).to_numpy()
    weights = np.zeros(len(vocabulary))
    weights[codes] = pc.struct_field(terms, "weight").to_numpy()

    ends = pc.list_value_length(queries["terms"]).to_numpy().cumsum()
    encoded_queries = [
        codes[start:stop].tobytes() for start, stop in pairwise([0, *ends])
    ]
    query_to_index = {
        query: index for index, query in enumerate(sorted(set(encoded_queries)))
    }
    columns = {
        "vocabulary": vocabulary,
        "weights": pa.array(weights),
        "codes": pa.array(list(query_to_index), pa.binary()),
        "query_id": queries["query_id"].combine_chunks(),
        "query": pa.array(
            [query_to_index[query] for query in encoded_queries], pa.int64()
        ),
    }
    stream = pa.BufferOutputStream()
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    feather.write_feather(pa.table(row), stream, compression="zstd")
    return pa.table(
        {"block": queries["block"][:1], "queries": [stream.getvalue().to_pybytes()]}
    )


def _search_shards(
    k: int, mean_length: float, k1: float, b: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, shards in groupby(rows, itemgetter("block")):
        collector = None
        for shard in shards:
            collector = collector or _TopKCollector(
                _unpack_queries(shard["queries"]), k, mean_length, k1, b
            )
            _release_unused_memory()
            arrays = (
                decompress_ints(shard[name].as_buffer(), dtype)
                for name, dtype in POSTINGS_TYPES._asdict().items()
            )
            collector.visit(Postings(*arrays), shard["doc_ids"].values)
        yield from collector.hits().to_batches()
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers alternate between Arrow and NumPy, which cannot reuse Arrow's pool."""
    pa.default_memory_pool().release_unused()


def _unpack_queries(queries: pa.BinaryScalar) -> dict[str, pa.Array]:
    row = feather.read_table(pa.BufferReader(queries.as_buffer()), use_threads=False)
    return {name: row[name][0].values for name in row.column_names}


class _TopKCollector:
    """Collects the top-k hits for a query block within one task. Each query's k-th score prunes later shards."""

    def __init__(
        self,
        block: dict[str, pa.Array],
        k: int,
        mean_length: float,
        k1: float,
        b: float,
    ):
        self._k, self._scoring = k, (mean_length, k1, b)
        self._vocabulary = block["vocabulary"].to_numpy()
        self._weights = block["weights"].to_numpy()
        self._queries = [
            np.frombuffer(codes.as_buffer(), np.int32) for codes in block["codes"]
        ]
        self._askers = pa.table(
            {"query_id": block["query_id"], "query": block["query"]}
        )
        self._thresholds = np.zeros(len(self._queries))
        self._best = _HITS.empty_table().rename_columns({"query_id": "query"})

    def visit(self, postings: Postings, doc_ids: pa.Array) -> None:
        list_indices = postings.lists_of(self._vocabulary)
        weights = np.zeros(len(postings.terms))
        weights[list_indices[list_indices >= 0]] = self._weights[list_indices >= 0]
        shard = Shard(postings, weights, *self._scoring)
        shard_hits = list(
            shard.top(map(list_indices.take, self._queries), self._k, self._thresholds)
        )
        if shard_hits:
            doc_indices, scores = map(np.concatenate, zip(*shard_hits))
            query_indices = np.repeat(
                np.arange(len(shard_hits)), [len(hits.docs) for hits in shard_hits]
            )
            self._merge(
                pa.table(
                    {
                        "query": query_indices,
                        "doc_id": doc_ids.take(doc_indices),
                        "score": scores,
                    }
                )
            )

    def hits(self) -> pa.Table:
        return self._askers.join(
            self._best, "query", join_type="inner", use_threads=False
        ).select(_HITS.names)

    def _merge(self, hits: pa.Table) -> None:
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        merged = pa.concat_tables([self._best, hits]).sort_by(sort_keys)
        query_indices = merged["query"].to_numpy()
        ranks = concat_ranges(1, np.diff(find_run_boundaries(query_indices)))
        self._thresholds[query_indices[ranks == self._k]] = merged["score"].to_numpy()[
            ranks == self._k
        ]
        self._best = merged.filter(ranks <= self._k)
