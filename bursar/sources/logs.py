"""Logs that are appended to once per run, such as the inventory and alert logs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bursar.functions.times import day_of, timestamp_literal
from bursar.sources.files import HadoopDirectory
from bursar.sources.schemas import Schema, to_ddl, create_empty_df
from bursar.sources.tables import Source


class RunLog:
    """A Parquet log partitioned by `log_date` and `pass_id`, so each run writes to its own partitions.

    Writes are idempotent: a retried run overwrites only its own rows and creates no duplicates.
    """

    def __init__(self, spark: SparkSession, location: str, schema: Schema):
        """`schema` defines the log's columns and must include the `logged_at` timestamp."""
        self.spark = spark
        self._folder = HadoopDirectory(spark, location)
        self._schema = schema

    def write(self, df: DataFrame, pass_id: str) -> None:
        """Write `df` to the log, overwriting this run's partitions for the dates it contains."""
        log_df = df.select(
            *self._schema,
            day_of("logged_at").alias("log_date"),
            lit(pass_id).alias("pass_id"),
        )
        writer = log_df.hint("rebalance", "log_date").write.partitionBy(
            "log_date", "pass_id"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._folder.location
        )

    def dates(self, pass_id: str) -> list[date]:
        """Return the dates for which a run has a partition."""
        partition_dirs = self._folder.names(f"log_date=*/pass_id={pass_id}")
        return [
            date.fromisoformat(path.split("/")[0].removeprefix("log_date="))
            for path in partition_dirs
        ]

    def write_nothing(self, log_date: date, pass_id: str) -> None:
        """Write an empty partition to record that a run has no rows on `log_date`."""
        partition_path = self._folder / f"log_date={log_date}/pass_id={pass_id}"
        create_empty_df(self.spark, self._schema).write.mode("overwrite").parquet(
            partition_path
        )

    def read(self, pass_id: str | None = None) -> DataFrame:
        """Read the log, optionally filtered to a single run."""
        if not self._folder.matches("log_date=*"):
            return create_empty_df(self.spark, self._schema)
        schema_ddl = to_ddl({**self._schema, "log_date": "date", "pass_id": "string"})
        df = self.spark.read.schema(schema_ddl).parquet(self._folder.location)
        return (df if pass_id is None else df.filter(col("pass_id") == pass_id)).select(
            *self._schema
        )


def append_missing_rows(
    df: DataFrame, target: Source, run_time: datetime, key: str
) -> None:
    """Append one run's rows to an existing external table, such as a database table.

    Only columns present in the target are written. Rows whose `key` already exists for `run_time` are
    skipped, so a retry completes a partial write without creating duplicates.
    """
    existing_df = target.load(df.sparkSession).withColumnsRenamed(dict(target.renames))
    logged_df = existing_df.filter(col("logged_at") == timestamp_literal(run_time))
    missing_df = df.join(logged_df, key, "left_anti").select(
        *(name for name in existing_df.columns if name in df.columns)
    )
    reverse_renames = {
        declared: original for original, declared in target.renames.items()
    }
    writer = (
        missing_df.withColumnsRenamed(reverse_renames)
        .write.format(target.format)
        .options(**target.options)
    )
    writer.mode("append").save(target.path)
