"""Spark DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from bursar.plans.ordered import BLOCK_COLUMN, Ordering
from bursar.session import materialize

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = Lock()
_INTERMEDIATE: ContextVar[list[DataFrame]] = ContextVar("intermediate")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> Column:
    """Return a compact, non-null join key that distinguishes rows with missing or duplicate IDs."""
    return struct(doc_id(), xxhash64("text").alias("digest")).alias("key")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and clean up the upstream shuffle files immediately.

    These files are as large as the corpus and would otherwise stay on disk until garbage collection.
    """
    checkpointed = materialize(_with_shuffle_cleanup(rows))
    _INTERMEDIATE.get([]).append(checkpointed)
    return checkpointed


def _with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return `rows` with shuffle file cleanup enabled.

    A DataFrame captures the setting at creation, so the session config is restored before any job starts.
    """
    conf = rows.sparkSession.conf
    with _SETTING_LOCK:
        original_value = conf.get(_RELEASE_SHUFFLES)
        conf.set(_RELEASE_SHUFFLES, "true")
        try:
            return rows.select("*")
        finally:
            conf.set(_RELEASE_SHUFFLES, original_value)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of `compute`, then immediately clean up its intermediate `settle` checkpoints."""
    token = _INTERMEDIATE.set(checkpoints := [])
    try:
        result = settle(compute())
    finally:
        _INTERMEDIATE.reset(token)
    cleaner = result.sparkSession._jsc.sc().cleaner()
    for checkpoint in checkpoints[:-1] if cleaner.isDefined() else ():
        cleaner.get().doCleanCheckpoint(
            checkpoint._jdf.queryExecution().analyzed().rdd().id()
        )
    return result


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add column `name` with the sum of `amount` over preceding rows in `order`, avoiding a single-partition sort."""
    ordering = Ordering([], order)
    running_totals = ordering.running_sum(ordering.split(rows), {name: amount})
    return running_totals.withColumn(name, col(name) - amount).drop(BLOCK_COLUMN)
