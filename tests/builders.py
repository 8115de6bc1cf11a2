"""Builders for small test inputs. Rows are dicts, and omitted columns default to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books
from bursar.config import DEFAULT_DESK, Desk
from bursar.sources.schemas import HISTORY_TABLE, SCHEMAS, conform_to_schema

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,12)": pa.decimal128(28, 12),
}
_REQUIRED_TABLES = [name for name in SCHEMAS if name != "risk_limits"]


def at(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute) + timedelta(seconds=second)


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    schema = dict(SCHEMAS[name])
    if name == "prices":
        schema["price"] = "string"
    if name == HISTORY_TABLE:
        diff_columns = [
            column for row in rows for column in row if column != "asset"
        ] or ["diff_native_20250101"]
        schema.update(dict.fromkeys(diff_columns, "double"))
    if name in ("ledger_mutations", "incoming_movements"):
        rows = [
            {
                **row,
                "quantity": (
                    None if row.get("quantity") is None else Decimal(row["quantity"])
                ),
            }
            for row in rows
        ]
    assert {column for row in rows for column in row} <= set(schema)
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from `rows` with the schema of the input table `name`."""
    return conform_to_schema(
        spark.createDataFrame(
            make_arrow_table(name, rows), _to_ddl(make_arrow_table(name, rows))
        ),
        name,
    )


def append_input_file(input_dir: Path, name: str, rows: Rows) -> None:
    """Append `rows` to an input table as a new Parquet part file."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(input_dir: Path, **tables: Rows) -> Path:
    """Write the given input tables, plus an empty table for each required input that is omitted."""
    for name in {*_REQUIRED_TABLES, *tables}:
        append_input_file(input_dir, name, tables.get(name, []))
    return input_dir


def make_books(
    spark: SparkSession, input_dir: Path, desk: Desk = DEFAULT_DESK, **tables: Rows
) -> Books:
    return Books.at(spark, str(write_tables(input_dir, **tables)), desk)


def with_sequential_ids(id_column: str, rows: Rows) -> list[dict]:
    """Return the rows with sequential ids in `id_column`, starting at 1."""
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_records(columns: str, *rows: Sequence[object]) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _to_ddl(table: pa.Table) -> str:
    spark_types = {
        arrow_type: spark_type for spark_type, arrow_type in _ARROW_TYPES.items()
    }
    return ", ".join(
        f"{field.name} {spark_types[field.type]}" for field in table.schema
    )
