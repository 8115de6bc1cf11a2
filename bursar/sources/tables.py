"""Input source definitions and readers, with partition pruning by epoch or date."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from bursar.sources import csv_files
from bursar.sources.columns import find_file_missing_columns
from bursar.sources.files import HadoopDirectory, input_files
from bursar.sources.schemas import (
    DATE_COLUMNS,
    SCHEMAS,
    MissingColumnsError,
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)

_FORMAT_OPTIONS = {
    "csv": csv_files.READ_OPTIONS,
    "jdbc": {"preferTimestampNTZ": "true"},
}
# Plain file formats, for which any subset of a table's files can be read independently.
_FILE_FORMATS = ("parquet", "orc", "csv", "json")
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Source:
    """An external table in any format that Spark can read.

    Attributes:
        path: A file, directory or glob. Omit for JDBC and other sources fully described by `options`.
        format: The name of the Spark data source.
        options: Reader options. Excluded from `repr` because they may contain a password.
        renames: Mapping from source column names to declared column names.
        extra: Additional columns to keep, with their types.
        date_column: The partition column holding a movement's booking date or a quote's execution date, if it
            differs from the default in `DATE_COLUMNS`.
        parts: The files or partition directories under `path` to read, or None to read all of them.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    renames: Mapping[str, str] = field(default_factory=dict)
    extra: Schema = field(default_factory=dict)
    date_column: str | None = None
    parts: Sequence[str] | None = field(default=None, repr=False)

    @property
    def reader_options(self) -> dict[str, str]:
        return {**_FORMAT_OPTIONS.get(self.format, {}), **self.options}

    @property
    def has_files(self) -> bool:
        return (
            self.format in _FILE_FORMATS and self.path is not None and not self.is_empty
        )

    @property
    def is_empty(self) -> bool:
        return self.parts is not None and not self.parts

    def own_name(self, declared_name: str) -> str:
        """Return the source column name for a declared column."""
        return next(
            (
                source_name
                for source_name, name in self.renames.items()
                if name == declared_name
            ),
            declared_name,
        )

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the raw data with its original column names."""
        reader = spark.read.format(self.format)
        if self.parts is None:
            return reader.options(**self.reader_options).load(self.path)
        base_path_option = (
            {} if _GLOB_CHARACTER.search(self.path) else {"basePath": self.path}
        )
        return reader.options(**base_path_option | self.reader_options).load(
            list(self.parts)
        )

    def only_files(self, spark: SparkSession, files: Iterable[str]) -> Source:
        """Return this source restricted to the given file URIs."""
        paths = [_escape_glob(unquote(file)) for file in files]
        return (
            self
            if paths and HadoopDirectory(spark, self.path).is_file()
            else replace(self, parts=paths)
        )

    def only_partitions(
        self, spark: SparkSession, column: str, predicate: Callable[[str], bool]
    ) -> Source | None:
        """Return this source pruned to the `column=value` partitions whose value satisfies `predicate`.

        Returns None if no partition directories are found for `column`. Unlike Spark's own pruning, this avoids
        listing the files of excluded partitions.
        """
        if not self.has_files or _GLOB_CHARACTER.search(self.path):
            return None
        paths = self.parts or map(
            _escape_glob, HadoopDirectory(spark, self.path).partitions(column)
        )
        partition_pattern = re.compile(f".*/{re.escape(column)}=([^/]*)")
        values_by_path = {
            path: match[1] for path in paths if (match := partition_pattern.match(path))
        }
        selected_paths = [
            path
            for path, value in values_by_path.items()
            if value != _NULL_PARTITION and predicate(value)
        ]
        return replace(self, parts=selected_paths) if values_by_path else None


@dataclass(frozen=True)
class Tables:
    """A catalog of input tables, each read from `<root>/<name>.parquet` unless overridden in `sources`."""

    spark: SparkSession
    root: str
    sources: Mapping[str, Source] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_tables = sorted(set(self.sources) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"No input is called {', '.join(unknown_tables)}")

    def source(self, name: str) -> Source:
        return self.sources.get(name) or Source(
            f"{str(self.root).rstrip('/')}/{name}.parquet"
        )

    def source_at(self, name: str, epochs: Collection[int]) -> Source:
        """Return the source pruned to `epochs`, or the full source if it is not partitioned by epoch."""
        source = self.source(name)
        requested_epochs = set(epochs)
        return (
            source.only_partitions(
                self.spark,
                source.own_name("epoch"),
                lambda value: int(value) in requested_epochs,
            )
            or source
        )

    def exists(self, name: str) -> bool:
        """Return whether an optional input exists. Sources without a path are assumed to exist."""
        path = self.source(name).path
        return path is None or HadoopDirectory(self.spark, path).matches()

    def read(
        self, name: str, subset: Source | None = None, as_delivered: bool = False
    ) -> DataFrame:
        """Read an input, or a `subset` of it, with its declared schema. Fails if any file is missing a column.

        Validation reads no rows. With `as_delivered`, NaN and infinity are preserved instead of converted to null.
        """
        return self._open(name, subset or self.source(name), as_delivered=as_delivered)

    def read_days(self, name: str, days: Collection[date]) -> DataFrame:
        """Read the ledger or quote partitions for `days`, or all rows if the source has no date column.

        Parquet statistics do not prune on `timestamp_ntz` columns, so a timestamp filter alone causes a full scan.
        """
        source = self.source(name)
        date_column = source.date_column or DATE_COLUMNS[name]
        pruned_source = source.only_partitions(
            self.spark, date_column, lambda value: date.fromisoformat(value) in days
        )
        if pruned_source or not source.date_column:
            return self._open(name, pruned_source or source)
        return self._open(
            name,
            source,
            col(date_column).between(min(days, default=None), max(days, default=None)),
        )

    def require_columns(self, name: str, files: Sequence[str]) -> None:
        """Raise `MissingColumnsError` if any of the Parquet `files` lacks a declared column. Reads only footers."""
        source = self.source(name)
        if source.format == "parquet" and files:
            if mismatch := find_file_missing_columns(
                self.spark,
                files,
                list(map(source.own_name, _get_declared_schema(name, source))),
            ):
                raise MissingColumnsError(
                    f"{name} lacks the columns {', '.join(mismatch[1])} in {mismatch[0]}"
                )

    def stream(self, name: str) -> DataFrame:
        """Read an input's existing and newly arriving files as a stream with its declared schema."""
        source = self.source(name)
        if source.path is None or source.parts is not None:
            raise ValueError(
                f"{name} is not a growing folder, so it cannot be followed as a stream of files"
            )
        source_dir = HadoopDirectory(self.spark, source.path)
        path = source.path
        if source_dir.is_file():
            # File streams require a directory or glob, so wrap a single file in a glob that matches only that file.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        reader = self.spark.readStream.format(source.format).options(
            **source.reader_options
        )
        return _conform_source(
            reader.schema(self._stream_schema(name, source, source_dir)).load(path),
            name,
            source,
        )

    def _open(
        self,
        name: str,
        source: Source,
        condition: Column | None = None,
        as_delivered: bool = False,
    ) -> DataFrame:
        if source.is_empty:
            return create_empty_df(self.spark, _get_declared_schema(name, source))
        raw_df = source.load(self.spark)
        conformed_df = _conform_source(
            raw_df if condition is None else raw_df.filter(condition),
            name,
            source,
            as_delivered,
        )
        # For a single file, the schema check above is sufficient.
        if source.has_files and len(files := input_files(raw_df)) > 1:
            self.require_columns(name, files)
        return conformed_df

    def _stream_schema(
        self, name: str, source: Source, source_dir: HadoopDirectory
    ) -> str:
        """Infer the schema from any existing files, so a missing column fails the stream instead of reading as null."""
        is_empty_dir = (
            source_dir.exists()
            and not source_dir.is_file()
            and not source_dir.matches("[^._]*")
        )
        if not is_empty_dir:
            return to_ddl(dict(source.load(self.spark).dtypes))
        return to_ddl(
            {
                source.own_name(column): dtype
                for column, dtype in _get_declared_schema(name, source).items()
            }
        )


def _get_declared_schema(name: str, source: Source) -> Schema:
    return {**SCHEMAS[name], **source.extra}


def _conform_source(
    df: DataFrame, name: str, source: Source, as_delivered: bool = False
) -> DataFrame:
    renamed_df = df.withColumnsRenamed(dict(source.renames)) if source.renames else df
    return conform_to_schema(renamed_df, name, source.extra, as_delivered)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)
