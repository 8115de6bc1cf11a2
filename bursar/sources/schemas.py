"""Declared schemas for all inputs, and helpers to enforce them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bursar.functions.numbers import finite, parse_number

Schema = Mapping[str, str]

POSITION_MEASURES = (
    "price",
    "current_quantity",
    "desired_quantity",
    "global_desired_quantity",
    "expected_quantity",
    "native_difference",
    "nominal_difference",
    "nominal_quantity",
    "nominal_pending",
)
REWARD_AMOUNTS = ("earn_in", "stake_in", "earn_out", "stake_out")
HISTORY_TABLE = "diff_history"
# Default partition columns, assumed to hold the dates of `booked_at` and `executed_at`.
DATE_COLUMNS = {"ledger_mutations": "booked_date", "rfqs": "executed_date"}

_POSITION_KEY_SCHEMA = {
    "epoch": "bigint",
    "snapshot_ts": "timestamp_ntz",
    "account": "string",
    "asset": "string",
}
_MOVEMENT_SCHEMA = {
    "mutation_id": "bigint",
    "booked_at": "timestamp_ntz",
    "account": "string",
    "asset": "string",
    "sub_type": "string",
    "quantity": "decimal(28,12)",
}
_QUOTE_SCHEMA = {
    "rfq_id": "bigint",
    "trader_id": "bigint",
    "base_asset": "string",
    "side": "string",
    "quantity": "double",
    "quote_quantity": "double",
    "requested_at": "timestamp_ntz",
    "accepted_at": "timestamp_ntz",
    "executed_at": "timestamp_ntz",
}

SCHEMAS: Mapping[str, Schema] = {
    "positions": {**_POSITION_KEY_SCHEMA, **dict.fromkeys(POSITION_MEASURES, "double")},
    "position_feed": {
        "feed_id": "bigint",
        **_POSITION_KEY_SCHEMA,
        **dict.fromkeys(POSITION_MEASURES, "string"),
    },
    "recon_runs": {"run_id": "bigint", "epoch_t": "bigint", "epoch_t_1": "bigint"},
    "corrections": {
        "correction_id": "bigint",
        "epoch": "bigint",
        "asset": "string",
        "difference_native": "double",
        "comments": "string",
    },
    "ledger_mutations": {
        **_MOVEMENT_SCHEMA,
        "rfq_id": "bigint",
        "counter_account": "string",
    },
    "incoming_movements": _MOVEMENT_SCHEMA,
    "break_cases": {
        "case_id": "bigint",
        "asset": "string",
        "period_start": "timestamp_ntz",
        "period_end": "timestamp_ntz",
        "break_native": "double",
    },
    "rfqs": _QUOTE_SCHEMA,
    "rfq_changes": {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        **_QUOTE_SCHEMA,
    },
    "reward_flows": {
        "flow_date": "date",
        "asset": "string",
        **dict.fromkeys(REWARD_AMOUNTS, "double"),
        **{f"{amount}_fiat": "double" for amount in REWARD_AMOUNTS},
    },
    "prices": {"pair": "string", "price": "double"},
    "price_ticks": {
        "tick_id": "bigint",
        "pair": "string",
        "price": "double",
        "tick_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "risk_limits": {
        "ticker": "string",
        "threshold_pnl": "double",
        "threshold_delta": "double",
    },
    "usdt_movements": {"seq": "bigint", "date_text": "string", "usdt": "string"},
    HISTORY_TABLE: {"asset": "string"},
}

# The wide history table has one column per day, such as diff_native_20250301.
_HISTORY_COLUMN_PATTERN = re.compile(r"diff_native_([0-9]{8})")
_HISTORY_DATE_FORMAT = "%Y%m%d"


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


def history_column(day: date) -> str:
    """Return the column name for `day` in the wide history table."""
    return f"diff_native_{day.strftime(_HISTORY_DATE_FORMAT)}"


def parse_history_dates(columns: Iterable[str]) -> list[date]:
    """Parse the dates from the wide history table's column names, in ascending order."""
    matches = filter(None, map(_HISTORY_COLUMN_PATTERN.fullmatch, columns))
    return sorted(
        datetime.strptime(match[1], _HISTORY_DATE_FORMAT).date() for match in matches
    )


def to_ddl(schema: Schema) -> str:
    """Convert `schema` to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in schema.items()))
        .limit(0)
    )


def conform_to_schema(
    df: DataFrame,
    table_name: str,
    extra_columns: Schema | None = None,
    as_delivered: bool = False,
) -> DataFrame:
    """Select and cast the declared columns of `table_name`, raising `MissingColumnsError` if any are missing.

    Double columns are normalized to finite values or null, including those cast from decimals or strings. Downstream
    operators rely on this, so use `as_delivered`, which preserves NaN and infinity, only for copying data.
    """
    actual_types = dict(df.dtypes)
    schema = {**SCHEMAS[table_name], **(extra_columns or {})}
    if table_name == HISTORY_TABLE:
        schema.update(
            dict.fromkeys(
                map(history_column, parse_history_dates(actual_types)), "double"
            )
        )
    missing_columns = [name for name in schema if name not in actual_types]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )

    columns = []
    for name, dtype in schema.items():
        if dtype == "double" and (actual_types[name] == "string" or not as_delivered):
            numeric_col = (
                parse_number(col(name))
                if actual_types[name] == "string"
                else finite(col(name).cast(dtype))
            )
            columns.append(numeric_col.alias(name))
        else:
            columns.append(
                name if actual_types[name] == dtype else col(name).cast(dtype)
            )
    return df.select(*columns)
