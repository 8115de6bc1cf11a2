"""Stupid backoff count tables as a DataFrame that can be computed once, stored, and joined to any other corpus.

The suffix of a known n-gram is always known too. A word's log score is therefore a fixed baseline plus, for each known
n-gram ending at that word, the n-gram's gain over backing off to its suffix. The table stores these gains, so scoring
a document takes one join on its n-grams and one sum, regardless of the model order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    try_divide,
    when,
)

from bursar.llm.backoff import UNSEEN_COUNT, hash_ngrams, with_perplexity
from bursar.llm.batches import rebatch, split_words
from bursar.llm.corpus import doc_id, settle, text_or_empty
from bursar.plans.joins import salted_lookup_join

_BATCH_BYTES = 4 << 20
_COUNTS_SCHEMA = "order long, gram long, context long, suffix long, count long"
_STORED_SCHEMA = "order long, gram long, count long, gain double"
_NGRAM_KEY = ["order", "gram"]


@dataclass(frozen=True)
class NgramTables:
    """N-gram statistics. `rows` holds each n-gram's `order`, hash (`gram`), `count` and log10 `gain`.

    The empty n-gram (order 0) holds the total word count. An order with no n-grams in the corpus has a row of count 0.
    """

    rows: DataFrame

    @classmethod
    def count(cls, corpus: DataFrame, order: int = 3) -> NgramTables:
        """Count n-grams over each full text. Null and empty texts add nothing, and duplicate rows are each counted."""
        if order < 1:
            raise ValueError("order must be at least 1")
        partial_counts = corpus.select(text_or_empty()).mapInArrow(
            partial(_count_batches, order), _COUNTS_SCHEMA
        )
        placeholders = corpus.sparkSession.range(order + 1).selectExpr(
            "id", "0L", "0L", "0L", "0L"
        )
        aggregates = (
            F.min("context").alias("context"),
            F.min("suffix").alias("suffix"),
            F.sum("count").alias("count"),
        )
        counts = settle(
            partial_counts.union(placeholders).groupBy(*_NGRAM_KEY).agg(*aggregates)
        )

        def join_lower_order(ngrams: DataFrame, key: str, value: str) -> DataFrame:
            lookup = ngrams.selectExpr(
                "order + 1 AS order",
                f"gram AS {key}",
                "count AS uses",
                f"{value} AS shorter",
            )
            return salted_lookup_join(
                ngrams,
                lookup.filter(col("order") <= order),
                ["order", key],
                "uses",
                ["gram"],
            )

        log_prob = log10(try_divide("count", "shorter")).alias("share")
        log_probs = settle(
            join_lower_order(counts, "context", "count").select(
                *_NGRAM_KEY, "suffix", "count", log_prob
            )
        )
        unigram_gain = log10(col("count") / UNSEEN_COUNT)
        gain_over_suffix = col("share") - col("shorter")
        gain = (
            when(col("order") == 1, unigram_gain)
            .otherwise(gain_over_suffix)
            .alias("gain")
        )
        return cls(
            settle(
                join_lower_order(log_probs, "suffix", "share").select(
                    *_NGRAM_KEY, "count", gain
                )
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> NgramTables:
        return cls(spark.read.schema(_STORED_SCHEMA).parquet(path))

    def write(self, path: str) -> None:
        """Write the tables as Parquet to a new directory, partitioned by order and hash-distributed across files."""
        self.rows.repartition(*_NGRAM_KEY).write.partitionBy("order").parquet(path)

    def score(self, docs: DataFrame, alpha: float = 0.4) -> DataFrame:
        """Score `docs` against the counted corpus. The result matches `score_documents`, including edge cases."""
        if not 0 < alpha <= 1:
            raise ValueError("alpha must be above 0 and at most 1")
        n = col("order")
        occurrences = col("times")
        n_words = col("n_words")
        order, corpus_words = self.rows.agg(
            F.max(n), F.sum(when(n == 0, col("count")))
        ).first()
        indexed_docs = docs.select(
            monotonically_increasing_id().alias("row"), doc_id(), text_or_empty()
        )
        schema = "row long, doc_id long, order long, gram long, times long"
        doc_ngrams = settle(
            indexed_docs.mapInArrow(partial(_explode_batches, order), schema)
        )
        totals = (
            salted_lookup_join(doc_ngrams, self.rows, _NGRAM_KEY, "count", ["row"])
            .groupBy("row", "doc_id")
            .agg(
                F.sum(when(n == 0, occurrences)).alias("n_words"),
                F.sum(when((n == 1) & isnull("gain"), occurrences).otherwise(0)).alias(
                    "n_unseen"
                ),
                F.sum(when((n > 1) & isnull("gain"), occurrences).otherwise(0)).alias(
                    "n_backoffs"
                ),
                F.sum(occurrences * coalesce("gain", lit(0.0))).alias("gains"),
            )
        )
        baseline = n_words * math.log10(UNSEEN_COUNT / max(corpus_words, 1)) + col(
            "n_backoffs"
        ) * math.log10(alpha)
        return with_perplexity(
            totals.withColumn("log10_score", baseline + col("gains")).drop(
                "row", "gains"
            )
        )


def _count_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts within each batch, so even the most frequent n-gram is shuffled only once per batch."""
    for batch in rebatch(batches, _BATCH_BYTES):
        words = split_words(batch["text"])
        yield pa.record_batch(
            {
                "order": [0],
                "gram": [0],
                "context": [0],
                "suffix": [0],
                "count": [len(words.codes)],
            }
        )
        hash_by_end = np.zeros(len(words.codes), np.int64)
        for n in range(1, order + 1):
            ends, hashes = hash_ngrams(words, n)
            grams, first_indices, counts = np.unique(
                hashes.view(np.int64), return_index=True, return_counts=True
            )
            lower_order = {
                "context": hash_by_end[ends[first_indices] - 1],
                "suffix": hash_by_end[ends[first_indices]],
            }
            yield pa.record_batch(
                {
                    "order": np.full(len(grams), n),
                    "gram": grams,
                    **lower_order,
                    "count": counts,
                }
            )
            hash_by_end[ends] = hashes.view(np.int64)


def _explode_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's n-grams with their counts in `times`. The empty n-gram is counted once per word."""
    for batch in rebatch(batches, _BATCH_BYTES):
        words, doc_keys = split_words(batch["text"]), batch.select(["row", "doc_id"])
        counts_by_order = [
            (np.arange(len(doc_keys)), np.zeros(len(doc_keys), np.int64), words.lengths)
        ]
        for n in range(1, order + 1):
            ends, hashes = hash_ngrams(words, n)
            grams, codes = np.unique(hashes.view(np.int64), return_inverse=True)
            pairs, counts = np.unique(
                words.owners()[ends] << 32 | codes, return_counts=True
            )
            counts_by_order.append((pairs >> 32, grams[pairs & 0xFFFFFFFF], counts))
        for n, (doc_indices, grams, counts) in enumerate(counts_by_order):
            keys = {
                name: doc_keys[name].take(doc_indices) for name in doc_keys.column_names
            }
            yield pa.record_batch(
                {
                    **keys,
                    "order": np.full(len(doc_indices), n),
                    "gram": grams,
                    "times": counts,
                }
            )
