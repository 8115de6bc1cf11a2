"""Two-pass shuffle of a corpus into shards (Rao 1961, Sandelius 1962), using only built-in Spark functions.

The first pass uses a seeded hash to partition the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation, which is split into
equal-sized shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shuffle,
    struct,
    xxhash64,
)

from bursar.llm.corpus import settle, get_shuffle_partitions, with_exclusive_prefix_sum
from bursar.plans.small import broadcast_if_small

_COPIES_PER_ROW = 1024


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Add or replace each row's zero-based `shard` and `slot`, its contiguous position within that shard.

    Records are shuffled only once, and shard row counts differ by at most one. The order depends on the rows, `seed`
    and `bucket_bytes`, but not on partitioning. Each bucket is one task, so increase `bucket_bytes` as the corpus
    grows, up to about a tenth of task memory. A record larger than `bucket_bytes` enlarges its bucket accordingly.

    Columns may contain any values, including nulls. Duplicate rows are all kept and placed independently, and empty
    input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    record_str = col("record").cast("string")
    records = (
        docs.drop("shard", "slot")
        .select(struct("*").alias("record"))
        .withColumn("key", xxhash64(record_str))
    )
    agg_exprs = count("*").alias("rows"), F.sum(octet_length(record_str)).alias("size")
    key_stats = settle(records.groupBy("key").agg(*agg_exprs))
    total_rows, total_bytes = (
        total or 1 for total in key_stats.agg(F.sum("rows"), F.sum("size")).first()
    )
    num_buckets = math.ceil(total_bytes / bucket_bytes)

    duplicate_keys = broadcast_if_small(key_stats.filter("rows > 1").select("key"))
    duplicates = _number_copies(records.join(duplicate_keys, "key", "left_semi"))

    def assign_buckets(unique_df: DataFrame) -> DataFrame:
        numbered = unique_df.withColumn("copy", lit(0).cast("long")).union(
            duplicates.select(*unique_df.columns, "copy")
        )
        hashed = numbered.withColumn("draw", xxhash64(lit(seed), "key", "copy"))
        return hashed.withColumn("bucket", pmod("draw", lit(num_buckets)).cast("int"))

    bucket_counts = settle(
        assign_buckets(key_stats.filter("rows = 1").select("key"))
        .groupBy("bucket")
        .count()
    )
    bucket_offsets = with_exclusive_prefix_sum(
        bucket_counts, ["bucket"], col("count"), "start"
    ).select("bucket", "start")
    shuffled = (
        assign_buckets(records.join(duplicate_keys, "key", "left_anti"))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("draw", "record")).alias("held"))
        .select("bucket", _shuffle_bucket(col("held"), seed).alias("held"))
        .select("bucket", posexplode("held").alias("place", "drawn"))
    )
    return (
        shuffled.join(broadcast_if_small(bucket_offsets), "bucket")
        .withColumn("shard", expr(f"(start + place) * {num_shards} div {total_rows}"))
        .withColumn(
            "slot",
            expr(
                f"start + place - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
        .select("drawn.record.*", col("shard").cast("int"), "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset to `path`, partitioned by `shard` with files sorted by `slot`, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _number_copies(records: DataFrame) -> DataFrame:
    """Number identical records from 0. They are counted, repartitioned and re-expanded to avoid skew on hot keys."""
    counts = settle(
        records.groupBy("key", "record").agg((count("*") - 1).alias("last"))
    )
    chunks = counts.withColumn(
        "first", explode(sequence(lit(0), "last", lit(_COPIES_PER_ROW)))
    )
    copy_indices = sequence("first", least(col("first") + _COPIES_PER_ROW - 1, "last"))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(records.sparkSession), "key", "first"
    )
    return repartitioned.withColumn("copy", explode(copy_indices))


def _shuffle_bucket(records: Column, seed: int) -> Column:
    """Apply Spark's Fisher-Yates `shuffle`, which is seeded by `seed` and the partition id (here, the bucket).

    Records arrive in nondeterministic order, so they are sorted first to make task retries give the same result.
    """
    sorted_records = array_sort(
        records,
        lambda a, b: (a["draw"] > b["draw"]).cast("int")
        - (a["draw"] < b["draw"]).cast("int"),
    )
    return shuffle(sorted_records, seed)
