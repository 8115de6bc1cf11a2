from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import lit

from bursar.llm.queries import shard_manifest
from bursar.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
)


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def collect_ordered_doc_ids(sharded_df) -> list[int]:
    return [
        row.doc_id
        for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    documents = make_edge_case_documents() + make_documents(["same"] * 200)
    sharded_df = shuffle_into_shards(
        make_documents_df(spark, documents).withColumn("slot", lit("x")),
        8,
        bucket_bytes=50_000,
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(sharded_df))
    rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert Counter(row[:3] for row in rows) == Counter(documents)
    assert_balanced_and_contiguous(rows, 8)
    assert_extra_columns_preserved(rows)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_is_random_and_depends_only_on_seed(spark):
    docs_df = make_documents_df(spark, make_documents(["text"] * 2000))
    base_order, repartitioned_order, reseeded_order = (
        collect_ordered_doc_ids(shuffle_into_shards(df, 4, seed, bucket_bytes=40_000))
        for df, seed in ((docs_df, 1), (docs_df.repartition(7), 1), (docs_df, 2))
    )
    assert base_order == repartitioned_order
    correlations = np.corrcoef(
        [base_order, reseeded_order, range(2000), np.roll(base_order, 1)]
    )[0, 1:]
    assert np.abs(correlations).max() < 0.08


def test_rows_are_ordered_by_hash_bucket_across_shards(spark):
    def get_bucket(doc_id: int) -> int:
        key = xxhash.xxh64_intdigest(f"{{{doc_id}, text}}".encode(), 42)
        parts = (struct.pack("<i", 7), struct.pack("<Q", key), struct.pack("<q", 0))
        return (
            reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)
            % 16
        )

    doc_ids = range(1000, 1800)
    docs_df = spark.createDataFrame(
        [(doc_id, "text") for doc_id in doc_ids], "doc_id long, text string"
    )
    shuffled_ids = collect_ordered_doc_ids(
        shuffle_into_shards(
            docs_df, 3, seed=7, bucket_bytes=len("{1000, text}") * len(doc_ids) // 16
        )
    )
    assert sorted(shuffled_ids) == list(doc_ids)
    assert list(map(get_bucket, shuffled_ids)) == sorted(map(get_bucket, doc_ids))


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs_df = make_documents_df(
        spark, make_documents(["text"] * 3000) + [(-1, "copy", "a")] * 3000
    )
    rows = shuffle_into_shards(docs_df, 6, bucket_bytes=60_000).collect()
    assert_balanced_and_contiguous(rows, 6)
    duplicates_per_shard = Counter(row.shard for row in rows if row.doc_id == -1)
    assert all(420 < duplicates_per_shard[shard] < 580 for shard in range(6))


def test_recomputing_lost_shuffle_output_preserves_order(spark):
    sharded_df = shuffle_into_shards(
        make_documents_df(spark, make_documents(["text"] * 500)), 4, bucket_bytes=10_000
    )
    original_order = collect_ordered_doc_ids(sharded_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_ordered_doc_ids(sharded_df) == original_order


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(
            make_documents_df(spark, make_documents(["a", "b", "c"])), 8
        ).collect(),
        8,
    )
    assert (
        write_shards(
            shuffle_into_shards(make_documents_df(spark, []), 8), str(tmp_path / "none")
        ).collect()
        == []
    )


def test_manifest_has_size_and_checksum_of_every_document(spark, data_dir):
    rows = shard_manifest(spark, str(data_dir / "sf0.001")).collect()
    source_rows = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: (len(row["text"].encode()) + 1, zlib.crc32(row["text"].encode()))
        for row in source_rows
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert_balanced_and_contiguous(rows, 8)
