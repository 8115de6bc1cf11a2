"""Language-model scoring with stupid backoff (Brants et al., EMNLP 2007), implemented as a distributed join.

The n-grams of each order are exploded, hashed to 64 bits and partitioned by hash. Each partition aggregates its shard
of the count table and joins it to the n-grams it received. The counts are then shuffled back and scores are summed
per document. The model is never collected on one node or pruned.

One row per n-gram would make the shuffles dozens of times larger than the corpus. Each row is instead a cell: the
distinct n-grams for one (document block, partition) pair, stored as compressed arrays. This also pre-aggregates them,
so even the most frequent n-gram costs one entry per block. To reuse a reference corpus, persist its counts as plain
rows with `ngram_tables` instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.batches import (
    EncodedWords,
    compress_ints,
    decompress_ints,
    concat_ranges,
    rebatch,
    find_run_boundaries,
    split_words,
)
from bursar.llm.corpus import (
    doc_id,
    settle,
    get_shuffle_partitions,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from bursar.plans.small import broadcast_if_small, pin

UNSEEN_COUNT = 0.5

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, words long, vocabulary binary, codes binary, lengths binary"
)
_CELLS_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "partition": pa.int64(),
        "grams": pa.binary(),
        "counts": pa.binary(),
    }
)
_LOOKUP_RESULTS_SCHEMA = "sender long, partition long, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backoffs long, log10_score double"
)
# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartitionConfig:
    """Block and partition sizing. These settings do not affect the scores.

    Attributes:
        block_bytes: Target bytes of text per document block.
        partition_grams: Target number of n-grams per count table partition.
        fan_out_bits: Each sender writes to at most `2**fan_out_bits` partitions. Beyond that, relay stages merge the
            cells of many senders and repartition them, which keeps cells large at any corpus size.
    """

    block_bytes: int = 8 << 20
    partition_grams: int = 1 << 20
    fan_out_bits: int = 10


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Score each row against the n-gram counts of `corpus`, or of all other rows (leave-one-out) if it is omitted.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's context, multiplied
    by `alpha` for each backoff. A unigram's score is its relative frequency, using `UNSEEN_COUNT` for
    out-of-vocabulary words. Text is tokenized with `split_words`, and n-grams never cross document boundaries.

    Returns `doc_id`, `n_words`, `n_unseen`, `n_backoffs`, the summed `log10_score`, and the per-word `perplexity`.
    Null and empty texts get a score of 0 and a null perplexity. Duplicate rows are scored separately and contribute
    to each other's counts. Other columns are ignored. Each task needs memory of about 20x the block size or the
    longest text, whichever is larger.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("order must be at least 1, and alpha above 0 and at most 1")
    blocks = _encode_blocks(docs, layout).withColumns(
        {"scored": lit(True), "counted": lit(corpus is None)}
    )
    if corpus is not None:
        blocks = blocks.union(
            _encode_blocks(corpus, layout).withColumns(
                {"scored": lit(False), "counted": lit(True)}
            )
        )
    blocks = _assign_block_ids(blocks)
    totals = blocks.agg(
        count("*"), F.sum("words"), F.sum(when(col("counted"), col("words")))
    ).first()
    num_blocks, total_words, corpus_words = (total or 0 for total in totals)
    bits = math.ceil(
        math.log2(
            max(
                total_words / layout.partition_grams,
                get_shuffle_partitions(docs.sparkSession),
                2,
            )
        )
    )

    def lookup_counts(n: int) -> DataFrame:
        first_bits = min(bits, layout.fan_out_bits)
        lookup_results = _join_counts(
            _explode_ngram_cells(blocks, n, first_bits), first_bits, bits, layout
        )
        return settle(lookup_results).withColumn("order", lit(n))

    leave_one_out = corpus is None
    lookup_results = reduce(DataFrame.union, map(lookup_counts, range(order, 0, -1)))
    grouped_blocks = _group_by_partition_id(blocks.where("scored"), "block", num_blocks)
    grouped_results = _group_by_partition_id(lookup_results, "sender", num_blocks)
    scores = grouped_blocks.cogroup(grouped_results).applyInArrow(
        lambda block, results: _score_block(
            block, results, order, alpha, corpus_words, leave_one_out
        ),
        _SCORES_SCHEMA,
    )
    return with_perplexity(scores)


def with_perplexity(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Checkpoint the blocks and assign consecutive `block` IDs starting at 0."""
    checkpointed = settle(blocks.withColumn("ticket", monotonically_increasing_id()))
    block_ids = pin(
        with_exclusive_prefix_sum(
            pin(checkpointed.select("ticket")), ["ticket"], lit(1), "block"
        )
    )
    return checkpointed.join(broadcast_if_small(block_ids), "ticket").drop("ticket")


def _group_by_partition_id(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Partition and group by the zero-based `id_col`. Hash partitioning a few large groups would cause skew."""
    return (
        df.withColumn("task", col(id_col).cast("int"))
        .repartitionById(max(num_groups, 1), "task")
        .groupBy("task")
    )


def _encode_blocks(docs: DataFrame, layout: PartitionConfig) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, layout.block_bytes):
            words = split_words(batch["text"])
            arrays = {
                name: [compress_ints(values)]
                for name, values in words._asdict().items()
            }
            doc_ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"])
            yield pa.record_batch(
                {"doc_ids": doc_ids, "words": [len(words.codes)], **arrays}
            )
        # The worker is reused for NumPy tasks, which cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return docs.select(doc_id(), text_or_empty()).mapInArrow(encode, _BLOCKS_SCHEMA)


def _decode_block_words(blocks: pa.Table | pa.RecordBatch, row: int) -> EncodedWords:
    dtypes = (np.uint64, np.int32, np.int64)
    return EncodedWords(
        *(
            decompress_ints(blocks[name][row].as_py(), dtype)
            for name, dtype in zip(EncodedWords._fields, dtypes)
        )
    )


def hash_ngrams(words: EncodedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and hash of each n-gram."""
    ends = concat_ranges(
        np.cumsum(words.lengths) - words.lengths + n - 1,
        np.maximum(words.lengths - n + 1, 0),
    )
    hashes = np.zeros(len(ends), np.uint64)
    for lag in reversed(range(n)):
        hashes = (
            hashes ^ hashes >> np.uint64(32)
        ) * _HASH_MULTIPLIER + words.vocabulary[words.codes[ends - lag]]
    return ends, hashes


def _explode_ngram_cells(blocks: DataFrame, n: int, bits: int) -> DataFrame:
    """Explode each block into cells. Score-only blocks look up their n-grams without adding to the counts."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (block_id, is_counted) in enumerate(
                zip(batch["block"].to_pylist(), batch["counted"].to_pylist())
            ):
                ngrams, counts = np.unique(
                    hash_ngrams(_decode_block_words(batch, row), n)[1],
                    return_counts=True,
                )
                yield from _cells(
                    block_id, ngrams, counts * is_counted, bits
                ).to_batches()

    return blocks.drop("doc_ids").mapInArrow(explode, from_arrow_schema(_CELLS_SCHEMA))


def _cells(sender: int, ngrams: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    """Split sorted n-gram hashes into cells, using their leading `bits` as the partition ID."""
    partitions = ngrams >> np.uint64(64 - bits)
    spans = pairwise(find_run_boundaries(partitions))
    rows = (
        (
            sender,
            int(partitions[a]),
            compress_ints(ngrams[a:b]),
            compress_ints(counts[a:b]),
        )
        for a, b in spans
    )
    return pa.Table.from_pylist(
        [dict(zip(_CELLS_SCHEMA.names, row)) for row in rows], _CELLS_SCHEMA
    )


class _CountTable:
    """N-gram counts aggregated over a set of cells, with an index from each cell's n-grams to the table's rows."""

    def __init__(self, cells: pa.Table):
        ngrams_by_cell = [
            decompress_ints(data, np.uint64) for data in cells["grams"].to_pylist()
        ]
        self.grams, rows = np.unique(
            np.concatenate(ngrams_by_cell), return_inverse=True
        )
        self.counts = np.zeros(len(self.grams), np.int64)
        np.add.at(self.counts, rows, _decode_counts(cells))
        self._addresses = cells.select(["sender", "partition"])
        self._rows_by_cell = np.split(
            rows, np.cumsum([len(ngrams) for ngrams in ngrams_by_cell])[:-1]
        )

    def answers(self, counts: np.ndarray | None = None) -> pa.Table:
        """Return the n-gram counts for each cell, taken from `counts` if given and from this table otherwise."""
        counts = self.counts if counts is None else counts
        return self._addresses.append_column(
            "counts",
            pa.array([compress_ints(counts[rows]) for rows in self._rows_by_cell]),
        )


def _decode_counts(cells: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *(decompress_ints(data, np.int64) for data in cells["counts"].to_pylist()),
        ]
    )


def _join_counts(
    cells: DataFrame, bits: int, final_bits: int, layout: PartitionConfig
) -> DataFrame:
    """Look up counts for cells partitioned by `bits` hash bits in a count table partitioned by `final_bits`."""
    if bits == final_bits:
        partitions = _group_by_partition_id(cells, "partition", 1 << bits)
        return partitions.applyInArrow(
            lambda group: _CountTable(group).answers(), _LOOKUP_RESULTS_SCHEMA
        )
    next_bits = min(final_bits, bits + layout.fan_out_bits)
    num_salts = 1 << (final_bits - bits)

    def forward_cells(group: pa.Table) -> pa.Table:
        partial = _CountTable(group)
        return _cells(
            group["relay"][0].as_py(), partial.grams, partial.counts, next_bits
        )

    def route_results_to_senders(group: pa.Table, results: pa.Table) -> pa.Table:
        return _CountTable(group).answers(_decode_counts(results.sort_by("partition")))

    relay_id = col("partition") * num_salts + pmod(xxhash64("sender"), lit(num_salts))
    relays = settle(cells.withColumn("relay", relay_id)).groupBy("relay")
    lookup_results = settle(
        _join_counts(
            relays.applyInArrow(forward_cells, from_arrow_schema(_CELLS_SCHEMA)),
            next_bits,
            final_bits,
            layout,
        )
    )
    return relays.cogroup(lookup_results.groupBy("sender")).applyInArrow(
        route_results_to_senders, _LOOKUP_RESULTS_SCHEMA
    )


def _counts_by_position(
    words: EncodedWords, n: int, lookup_results: pa.Table, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 where there is none."""
    ends, hashes = hash_ngrams(words, n)
    rows = np.unique(hashes, return_inverse=True)[1]
    counts = np.zeros(len(words.codes), np.int64)
    counts[ends] = _decode_counts(
        lookup_results.filter(pc.equal(lookup_results["order"], n)).sort_by("partition")
    )[rows]
    if leave_one_out:
        _, inverse, in_doc_counts = np.unique(
            words.owners()[ends] << 32 | rows, return_inverse=True, return_counts=True
        )
        counts[ends] -= in_doc_counts[inverse]
    return counts


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    order: int,
    alpha: float,
    corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    words = (
        _decode_block_words(block, 0)
        if block.num_rows
        else split_words(pa.array([], pa.utf8()))
    )
    doc_indices = words.owners()
    lower_order_counts = _counts_by_position(words, 1, lookup_results, leave_one_out)
    unseen = lower_order_counts == 0
    frequencies = (
        np.maximum(lower_order_counts, UNSEEN_COUNT)
        / np.maximum(corpus_words - words.lengths * leave_one_out, 1)[doc_indices]
    )
    backoffs = np.minimum(concat_ranges(0, words.lengths), order - 1)
    for n in range(2, order + 1):
        counts = _counts_by_position(words, n, lookup_results, leave_one_out)
        known = np.flatnonzero((counts > 0) & (np.roll(lower_order_counts, 1) > 0))
        frequencies[known] = counts[known] / lower_order_counts[known - 1]
        backoffs[known] -= 1
        lower_order_counts = counts

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(words.lengths)).astype(dtype)

    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": words.lengths,
            "n_unseen": sum_by_document(unseen, np.int64),
            "n_backoffs": sum_by_document(backoffs, np.int64),
            "log10_score": sum_by_document(
                np.log10(frequencies) + backoffs * math.log10(alpha), np.float64
            ),
        }
    )
