"""An incremental index of per-file summaries, so each input file is summarized only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from bursar.sources.stored import SnapshotTable
from bursar.sources.tables import Source

FILE_METADATA_COLUMNS = ["file", "stamp"]


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source `file` and a `stamp` fingerprint that changes whenever the file is replaced.

    Both columns are null unless `df` comes from a single file scan.
    """
    plan = df._jdf.queryExecution().analyzed()
    if (
        plan.collectLeaves().size() != 1
        or "_metadata#" not in plan.metadataOutput().toString()
    ):
        return df.withColumns(
            {"file": lit(None).cast("string"), "stamp": lit(None).cast("long")}
        )
    fingerprint = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    return df.select(
        "*", col("_metadata.file_path").alias("file"), fingerprint.alias("stamp")
    )


class FileIndex:
    """Per-file summaries stored at `location`.

    `summarize` must apply `with_file_metadata` to a source's rows and aggregate them by `FILE_METADATA_COLUMNS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        summarize: Callable[[Source], DataFrame],
    ):
        self._spark = spark
        self._table = SnapshotTable(spark, location)
        self._summarize = summarize

    def refresh(self, source: Source, is_whole: bool = True) -> DataFrame:
        """Update the index and return summaries of the source's current files, reading only new or replaced ones.

        If `is_whole` is false, entries for files outside `source` are retained. Nothing is written unless a file is
        new or replaced. Sources without files, such as databases, are summarized in full on every call.
        """
        if not source.has_files:
            return self._summarize(source)
        # The binaryFile reader lists files without opening them as long as `content` is not selected.
        files_df = with_file_metadata(
            replace(source, format="binaryFile").load(self._spark)
        ).select(*FILE_METADATA_COLUMNS)
        if not self._table.exists():
            return (
                self._table.replace(self._entries(files_df, source))
                .filter("has_rows")
                .drop("has_rows")
            )

        index_df = self._table.read()
        unindexed_df = files_df.join(index_df, FILE_METADATA_COLUMNS, "left_anti")
        # Collecting is safe because the driver already holds every file path of a scan.
        if files := unindexed_df.select("file").toArrow()["file"].to_pylist():
            retained_df = (
                index_df.join(files_df, FILE_METADATA_COLUMNS, "left_semi")
                if is_whole
                else index_df.join(unindexed_df, "file", "left_anti")
            )
            new_entries_df = self._entries(
                unindexed_df, source.only_files(self._spark, files)
            )
            index_df = self._table.replace(retained_df.unionByName(new_entries_df))
        return (
            index_df.join(files_df, FILE_METADATA_COLUMNS, "left_semi")
            .filter("has_rows")
            .drop("has_rows")
        )

    def _entries(self, files_df: DataFrame, source: Source) -> DataFrame:
        """Build index entries. Empty files get one too, so they are not treated as new on every refresh."""
        summaries_df = (
            self._summarize(source).drop("stamp").withColumn("has_rows", lit(True))
        )
        return files_df.join(summaries_df, "file", "left")
