"""Ranked lexical search on bit-sliced Bloom signatures, with exact results.

Signatures have false positives but no false negatives, so weighted sums of slices give an upper bound on every score.
A document is pruned only if its bound is below the current top-k threshold. All other documents are scored exactly.
The index is built without a shuffle, and only each task's top matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    log,
    octet_length,
    row_number,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.batches import rebatch
from bursar.llm.corpus import doc_id, settle, text_or_empty
from bursar.llm.signature_blocks import (
    BLOCKS_SCHEMA,
    Block,
    BM25Scoring,
    build_block,
    get_document_frequencies,
    split_terms,
)
from bursar.llm.tiles import TILE_BYTES, SizedRows, map_tiled_cross_join
from bursar.plans.joins import salted_lookup_join

BLOCK_BYTES = 4 << 20

_TERMS_SCHEMA = pa.schema({"query_id": pa.int64(), "term": pa.int64()})
_DOCUMENT_FREQUENCY_SCHEMA = pa.schema(
    {"term": pa.int64(), "askers": pa.int64(), "holders": pa.int64()}
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
_NUMBER_BYTES = 8


@dataclass(frozen=True)
class SignatureIndex:
    """Index `blocks`, materialized in the shared directory for reuse across searches, and the corpus's `scoring`."""

    blocks: SizedRows
    scoring: BM25Scoring

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        k1_tenths: int = 8,
        b_percent: int = 90,
        block_bytes: int = BLOCK_BYTES,
    ) -> SignatureIndex:
        """Index the full text of each document. Terms come from `split_terms` and are identified by a 64-bit hash.

        Texts without terms, including null and empty ones, are skipped. Every other row is a document, including
        duplicates and rows with a null id. Extra columns are ignored. A task needs memory of roughly 30 times
        `block_bytes` or 30 times the longest text, whichever is larger.
        """
        if k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in filter(None, map(build_block, rebatch(batches, block_bytes))):
                yield pa.RecordBatch.from_pylist([row], BLOCKS_SCHEMA)

        blocks_df = docs.select(doc_id(), text_or_empty()).mapInArrow(
            build_blocks, from_arrow_schema(BLOCKS_SCHEMA)
        )
        blocks = SizedRows.store(
            blocks_df,
            sum(
                octet_length(name)
                for name, dtype in blocks_df.dtypes
                if dtype == "binary"
            ),
        )
        num_docs, num_terms = blocks.rows.agg(
            F.sum(size("doc_ids")), F.sum("n_terms")
        ).first()
        return cls(
            blocks, BM25Scoring(num_docs or 0, num_terms or 0, k1_tenths, b_percent)
        )

    def search(
        self, queries: DataFrame, top: int = 10, tile_bytes: int = TILE_BYTES
    ) -> DataFrame:
        """Return the `top` positive-score matches `(query_id, rank, doc_id, score)` for `queries(query_id, text)`.

        A term's IDF weight is `floor(1000 * ln((2 * documents + 2) / (2 * holders + 1)))`, where `holders` is its
        document frequency. A score is the sum of weight times `tf_saturation` over the query's distinct terms. Ties
        are broken by `doc_id`, nulls last. Rows with the same `query_id`, including null, form one query. A query
        with no indexed terms has no matches.
        """
        if top < 1:
            raise ValueError("top must be at least 1")
        weighted_queries = SizedRows.store(
            self._weighted(queries, tile_bytes), 2 * _NUMBER_BYTES * (size("terms") + 1)
        )
        matches = map_tiled_cross_join(
            self.blocks,
            weighted_queries,
            partial(_find_top_matches, self.scoring, top),
            _MATCHES_SCHEMA,
            tile_bytes,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(
                desc("score"), asc_nulls_last("doc_id")
            )
        )
        return matches.select("query_id", rank.alias("rank"), "doc_id", "score").where(
            col("rank") <= top
        )

    def _weighted(self, queries: DataFrame, tile_bytes: int) -> DataFrame:
        """Return each query's `terms` that can contribute to a score, with their corpus-wide IDF `weights`."""
        texts = queries.select(col("query_id").cast("long"), text_or_empty())
        query_terms = settle(
            texts.mapInArrow(
                _extract_query_terms, from_arrow_schema(_TERMS_SCHEMA)
            ).distinct()
        )
        distinct_terms = SizedRows.store(
            query_terms.groupBy("term").agg(count("*").alias("askers")),
            lit(3 * _NUMBER_BYTES),
        )
        idf = floor(
            1000 * log((2.0 * self.scoring.documents + 2) / (2 * F.sum("holders") + 1))
        )
        doc_freqs = map_tiled_cross_join(
            self.blocks,
            distinct_terms,
            _count_document_frequencies,
            _DOCUMENT_FREQUENCY_SCHEMA,
            tile_bytes,
        )
        weights = settle(
            doc_freqs.groupBy("term", "askers")
            .agg(idf.alias("weight"))
            .where("weight > 0")
        )
        return (
            salted_lookup_join(
                query_terms, weights, ["term"], "askers", ["query_id"], "inner"
            )
            .groupBy("query_id")
            .agg(collect_list(struct("term", "weight")).alias("pairs"))
            .selectExpr("query_id", "pairs.term AS terms", "pairs.weight AS weights")
        )


class TopKCollector:
    """Tracks one query's current top `matches` as `(score, doc_id)` and the number of documents `rescored`."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, top: int):
        self._terms = terms.view(np.uint64)
        self._weights = weights
        self._top = top
        self.matches: list[tuple[int, int | None]] = []
        self.rescored = 0

    def challenge(self, block: Block) -> None:
        """Score documents by descending upper bound, in doubling batches, until none can reach the top-k threshold."""
        bounds = block.bounds(self._terms, self._weights)
        candidates = np.flatnonzero(bounds >= self._least())
        candidates = candidates[np.argsort(-bounds[candidates])]
        batch_size = 2 * self._top
        while len(candidates):
            self._rescore(block, candidates[:batch_size])
            remaining = candidates[batch_size:]
            candidates = remaining[bounds[remaining] >= self._least()]
            batch_size = 2 * batch_size

    def _least(self) -> int:
        return self.matches[-1][0] if len(self.matches) == self._top else 1

    def _rescore(self, block: Block, doc_indices: np.ndarray) -> None:
        scores = block.scores(doc_indices, self._terms, self._weights)
        is_competitive = scores >= self._least()
        new_matches = zip(
            scores[is_competitive].tolist(),
            block.doc_ids.take(doc_indices[is_competitive]).to_pylist(),
        )
        ranked = sorted(
            [*self.matches, *new_matches],
            key=lambda match: (-match[0], match[1] is None, match[1]),
        )
        self.matches, self.rescored = ranked[: self._top], self.rescored + len(
            doc_indices
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, BLOCK_BYTES):
        words = split_terms(batch["text"])
        terms = words.vocabulary.view(np.int64)[words.codes]
        yield pa.record_batch(
            [batch["query_id"].take(words.owners()), terms], _TERMS_SCHEMA
        )


def _count_document_frequencies(
    blocks: Iterator[pa.RecordBatch], wanted: pa.Table
) -> Iterator[pa.RecordBatch]:
    terms = wanted["term"].to_numpy().view(np.uint64)
    doc_freqs = np.zeros(wanted.num_rows, np.int64)
    for row in _iter_rows(blocks):
        doc_freqs += get_document_frequencies(row, terms)
    term_stats = pa.table(
        [wanted["term"], wanted["askers"], doc_freqs], schema=_DOCUMENT_FREQUENCY_SCHEMA
    )
    yield from term_stats.filter(pc.field("holders") > 0).to_batches()


def _find_top_matches(
    scoring: BM25Scoring, top: int, blocks: Iterator[pa.RecordBatch], queries: pa.Table
) -> Iterator[pa.RecordBatch]:
    weighted_terms = zip(queries["terms"], queries["weights"])
    collectors = [
        TopKCollector(terms.values.to_numpy(), weights.values.to_numpy(), top)
        for terms, weights in weighted_terms
    ]
    for row in _iter_rows(blocks):
        block = Block(row, scoring)
        for collector in collectors:
            collector.challenge(block)
    query_collectors = zip(queries["query_id"].to_pylist(), collectors)
    matches = [
        (query_id, document_id, score)
        for query_id, collector in query_collectors
        for score, document_id in collector.matches
    ]
    if matches:
        yield pa.record_batch(list(zip(*matches)), _MATCHES_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
