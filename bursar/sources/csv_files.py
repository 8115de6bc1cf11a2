"""Read and write CSV with headers, preserving whitespace, quotes, newlines, empty strings, nulls and microseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.sources.schemas import Schema, to_ddl

_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Empty fields are always null. Using a Unicode noncharacter as the null marker keeps a quoted "" non-null.
    "nullValue": "\uffff",
}


def write_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite `<output_dir>/<name>` with one CSV file per task, each with a header, and return the data read back."""
    path = f"{output_dir}/{name}"
    df.write.options(**_DIALECT_OPTIONS, **_WRITE_OPTIONS).mode("overwrite").csv(path)
    return read_csv(df.sparkSession, path, dict(df.dtypes))


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read a CSV export, failing if a header does not match `schema`. Without a schema, all columns are strings."""
    reader = spark.read.options(**READ_OPTIONS, **_WRITE_OPTIONS)
    return (reader.schema(to_ddl(schema)) if schema else reader).csv(path)
