"""Versioned Parquet tables with atomic commits, which stay readable if a job fails mid-write.

Plain Parquet has no transactions, and overwriting a table while reading from it can lose data. Data is
therefore always written to new directories, and a write becomes visible once a small, numbered commit file
listing the active directories is published. Nothing is deleted. Each table supports one writer at a time.

A commit can carry a label, such as a streaming batch ID. Reusing the latest label reapplies that write on top
of the preceding state, which makes job retries and batch replays idempotent.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bursar.plans.joins import join_lookup
from bursar.sources.csv_files import read_csv, write_csv
from bursar.sources.files import HadoopDirectory
from bursar.sources.schemas import Schema, to_ddl, create_empty_df

Label = int | str | None
CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    base: int = 0
    label: Label = None
    schema: Schema = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    changes: int = 0
    notes: dict = field(default_factory=dict)


class _StoredTable:
    def __init__(
        self, spark: SparkSession, location: str, schema: Schema | None = None
    ):
        """`schema` is the table's schema before its first commit."""
        self.spark = spark
        self._folder = HadoopDirectory(spark, location)
        self._empty = _Commit(schema=schema or {})

    def exists(self, before: Label = None) -> bool:
        """Return whether the table has any commits, ignoring the latest if it is labelled `before`."""
        return self._state(before).number > 0

    def read(self, before: Label = None) -> DataFrame:
        """Read the latest version, or its base version if the latest commit is labelled `before`."""
        commit = self._state(before)
        return self._scan(commit.folders, commit.schema)

    def unused_folders(self) -> list[str]:
        """List data directories no longer needed for reads or retries. They can be deleted while no job is running."""
        latest_commit = self._state()
        referenced_dirs = {
            "/".join(path.split("/")[:2])
            for path in latest_commit.folders + self._load(latest_commit.base).folders
        }
        return [
            self._folder / path
            for path in self._folder.names("data/write=*")
            if path not in referenced_dirs
        ]

    def _newest(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._folder.exists(_commit_path(upper_bound)):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._folder.exists(_commit_path(n)),
        )

    def _load(self, number: int) -> _Commit:
        return (
            _Commit(**json.loads(self._folder.read_text(_commit_path(number))))
            if number
            else self._empty
        )

    def _state(self, before: Label = None) -> _Commit:
        return self._begin(before)[0]

    def _begin(self, label: Label) -> tuple[_Commit, int]:
        """Return the base commit for a write and the commit number it must use."""
        latest_commit = self._load(self._newest())
        is_retry = label is not None and latest_commit.label == label
        return (
            self._load(latest_commit.base) if is_retry else latest_commit
        ), latest_commit.number + 1

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        data_dir = _new_data_dir()
        # Rebalance so small partitions produce one file and large ones are split across tasks.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(self._folder / data_dir)
        return data_dir

    def _commit(
        self,
        base_commit: _Commit,
        number: int,
        label: Label,
        df: DataFrame,
        data_dirs: list[str],
        **metadata,
    ) -> None:
        commit = _Commit(
            number,
            base_commit.number,
            label,
            dict(df.dtypes),
            data_dirs,
            base_commit.changes + 1,
            metadata,
        )
        self._folder.publish_text(_commit_path(number), json.dumps(asdict(commit)))

    def _scan(self, data_dirs: list[str], schema: Schema) -> DataFrame:
        if not data_dirs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self._folder / "data"
        )
        return reader.parquet(*(self._folder / path for path in data_dirs)).select(
            *schema
        )


class SnapshotTable(_StoredTable):
    """A table that is fully replaced on each commit."""

    def replace(self, df: DataFrame, label: Label = None) -> DataFrame:
        """Replace the table with `df`, which may be derived from the table itself, and return the stored rows."""
        base_commit, number = self._begin(label)
        data_dirs = [self._write(df)]
        self._commit(base_commit, number, label, df, data_dirs)
        return self._scan(data_dirs, dict(df.dtypes))


class CsvTable(SnapshotTable):
    """A `SnapshotTable` stored as CSV files with headers."""

    def _write(self, df: DataFrame) -> str:
        data_dir = _new_data_dir()
        write_csv(df, self._folder.location, data_dir)
        return data_dir

    def _scan(self, data_dirs: list[str], schema: Schema) -> DataFrame:
        return (
            read_csv(self.spark, self._folder / data_dirs[0], schema)
            if data_dirs
            else create_empty_df(self.spark, schema)
        )


class PartitionedTable(_StoredTable):
    """A table in which each commit rewrites only the affected partitions."""

    def notes(self, before: Label = None) -> dict:
        """Return the commit metadata of the version that `read` returns."""
        return self._state(before).notes

    def read_partitions(
        self, column: str, values: Iterable, before: Label = None
    ) -> DataFrame:
        """Read the given partitions without listing any other directories."""
        commit = self._state(before)
        requested_partitions = {_partition_dir_name(column, value) for value in values}
        return self._scan(
            [
                path
                for path in commit.folders
                if _basename(path) in requested_partitions
            ],
            commit.schema,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values_to_clear: Iterable = (),
        label: Label = None,
        **metadata,
    ) -> None:
        """Overwrite the partitions present in `df` and clear any others listed in `values_to_clear`."""
        base_commit, number = self._begin(label)
        new_dirs = self._folder.names(f"{self._write(df, column)}/{column}=*")
        replaced_partitions = {_basename(path) for path in new_dirs} | {
            _partition_dir_name(column, value) for value in values_to_clear
        }
        retained_dirs = [
            path
            for path in base_commit.folders
            if _basename(path) not in replaced_partitions
        ]
        self._commit(
            base_commit, number, label, df, retained_dirs + new_dirs, **metadata
        )


class EpochTable(PartitionedTable):
    """A table partitioned by `epoch`."""

    def replace_epochs(self, df: DataFrame, epochs: Iterable[int] = ()) -> None:
        self.replace_partitions(df, "epoch", epochs)


class UpsertTable(_StoredTable):
    """A merge-on-read table that stores each upsert as a delta.

    `combine` reduces rows to one per key, for example by keeping the latest or by summing, and must be
    associative. The cost of an upsert scales with the delta rather than the table. Whenever `FAN_IN`
    directories hold the same number of deltas, they are compacted into one so that reads open few directories.
    """

    FAN_IN = 8

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        combine: CombineFn,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema)
        self._combine = combine
        self._keys = keys
        self._partition_by = partition_by

    def read(
        self, before: Label = None, only: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the merged rows. `only` filters keys before the merge, so excluded keys are never shuffled.

        If `keys` is set, rows in the oldest directory with no later updates bypass the merge, and filters on the
        result are pushed down to their files.
        """
        commit = self._state(before)

        def scan(data_dirs: list[str]) -> DataFrame:
            df = self._scan(data_dirs, commit.schema)
            return (only(df) if only else df).select(*commit.schema)

        if len(commit.folders) <= 1:
            return scan(commit.folders)
        if not self._keys:
            return self._combine(scan(commit.folders)).select(*commit.schema)
        base_df = scan(commit.folders[:1])
        deltas_df = scan(commit.folders[1:])
        unchanged_df, changed_df = (
            join_lookup(base_df, deltas_df.select(*self._keys), self._keys, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged_df.union(
            self._combine(changed_df.union(deltas_df)).select(*commit.schema)
        )

    def upsert(self, df: DataFrame, label: Label = None) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the stored delta."""
        base_commit, number = self._begin(label)
        schema = self._empty.schema
        df = df.select(*(col(name).cast(dtype) for name, dtype in schema.items()))
        delta_dir = self._write(df, *self._partition_by)
        data_dirs = [*base_commit.folders, delta_dir]
        delta_count = base_commit.changes + 1
        while delta_count % self.FAN_IN == 0:
            compacted_df = self._combine(self._scan(data_dirs[-self.FAN_IN :], schema))
            data_dirs[-self.FAN_IN :] = [
                self._write(compacted_df.select(*schema), *self._partition_by)
            ]
            delta_count //= self.FAN_IN
        self._commit(base_commit, number, label, df, data_dirs)
        return self._scan([delta_dir], schema)


def _new_data_dir() -> str:
    return f"data/write=w{uuid.uuid4().hex}"


def _commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


def _partition_dir_name(column: str, value: object) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
