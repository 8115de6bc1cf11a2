"""Validate that Parquet files contain the declared columns, using only their footers.

Spark infers a table's schema from one file and fills columns absent from other files with nulls, which look like
missing values. This check reads no rows and covers only the files that a job is about to read.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

# Up to this many footers are read concurrently on the driver, which is faster than launching a Spark job.
FOOTERS_AT_ONCE = 32
_FOOTERS_PER_TASK = 256


def find_file_missing_columns(
    spark: SparkSession, files: Sequence[str], columns: Collection[str]
) -> tuple[str, list[str]] | None:
    """Return the URI and missing column names of one Parquet file that lacks any of `columns`, or None.

    `files` are URIs. Partition columns that appear in a file's path are not required in the file itself.
    """
    candidate_files = (
        files
        if len(files) <= FOOTERS_AT_ONCE
        else _suspects(spark, files, list(columns))
    )
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = apache.hadoop.fs.Path
    read_footer = apache.parquet.hadoop.ParquetFileReader.readFooter
    skip_row_groups = (
        apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def get_missing_columns(file: str) -> list[str]:
        schema = (
            read_footer(hadoop_conf, hadoop_path(unquote(file)), skip_row_groups)
            .getFileMetaData()
            .getSchema()
        )
        return [
            name
            for name in columns
            if f"/{name}=" not in file and not schema.containsField(name)
        ]

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        results = (
            pair
            for batch in batched(candidate_files, FOOTERS_AT_ONCE)
            for pair in zip(batch, pool.map(get_missing_columns, batch))
        )
        return next(
            (
                (file, missing_columns)
                for file, missing_columns in results
                if missing_columns
            ),
            None,
        )


def _suspects(
    spark: SparkSession, files: Sequence[str], columns: list[str]
) -> list[str]:
    """Check footers on the executors and return the files that lack a column or could not be checked with PyArrow."""

    def filter_unverified_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, file in enumerate(batch["file"].to_pylist()):
                try:
                    file_columns = pq.read_schema(
                        file.replace("s3a://", "s3://", 1)
                    ).names
                except (OSError, pa.ArrowException):
                    yield batch.slice(index)
                    break
                if any(
                    f"/{name}=" not in file and name not in file_columns
                    for name in columns
                ):
                    yield batch.slice(index, 1)

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        math.ceil(len(files) / _FOOTERS_PER_TASK)
    )
    return sorted(
        files_df.mapInArrow(filter_unverified_files, files_df.schema)
        .toArrow()["file"]
        .to_pylist()
    )
