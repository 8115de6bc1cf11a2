"""Resolve a micro-batch's input files from the streaming checkpoint."""

from __future__ import annotations

import json
from itertools import zip_longest

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from bursar.sources.files import HadoopDirectory


def get_batch_files(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> list[list[str]]:
    """Return a batch's input file URIs for each file source, in the order the sources appear in the query plan.

    Spark records the files in the checkpoint before running the batch, so a replay sees the same files.
    """
    checkpoint_dir = HadoopDirectory(spark, checkpoint_path)
    offset_ranges = zip_longest(
        _read_offsets(checkpoint_dir, batch_id - 1),
        _read_offsets(checkpoint_dir, batch_id),
        fillvalue=-1,
    )
    return [
        _read_source_log(spark, checkpoint_dir, source_id, range(start + 1, end + 1))
        for source_id, (start, end) in enumerate(offset_ranges)
    ]


def _read_offsets(checkpoint_dir: HadoopDirectory, batch_id: int) -> list[int]:
    """Return each source's log offset as of `batch_id`, skipping the offset file's two header lines."""
    lines = (
        checkpoint_dir.read_text(f"offsets/{batch_id}").splitlines()[2:]
        if batch_id >= 0
        else []
    )
    return [-1 if line == "-" else json.loads(line)["logOffset"] for line in lines]


def _read_source_log(
    spark: SparkSession, checkpoint_dir: HadoopDirectory, source_id: int, offsets: range
) -> list[str]:
    if not offsets:
        return []
    # Every tenth log file is compacted and also contains all earlier entries.
    log_paths = [
        checkpoint_dir / f"sources/{source_id}/{{{offset},{offset}.compact}}"
        for offset in offsets
    ]
    entries_df = spark.read.schema("path string, batchId long").json(log_paths)
    return [
        row.path for row in entries_df.filter(col("batchId") >= offsets.start).collect()
    ]
