"""The snapshot calendar and the reconciliation runs that compare pairs of snapshots.

A request is a row `(run_id, epoch_t, epoch_t_1)`. A run is a request enriched with the timestamps and FX rates of
its two endpoints. Runs are DataFrame rows, so the same query plan handles one comparison or a multi-year backfill.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, desc, inline, lag, lit, struct, when

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import total
from bursar.plans.joins import join_periods
from bursar.plans.ordered import calendar_window
from bursar.plans.small import broadcast_if_small, pin, filter_by_values
from bursar.sources.schemas import SCHEMAS

RUN_ENDPOINTS = ("t", "t_1")


def build_snapshot_calendar(
    positions: DataFrame, desk: Desk = DEFAULT_DESK, also: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per epoch with its earliest timestamp, `has_holdings` flag, FX rate and FX status.

    The rate is the price of the reporting currency, provided it has exactly one non-zero price at one timestamp.
    Additional aggregates in `also` are computed in the same scan.
    """
    price = F.col("price")
    snapshot_ts = F.col("snapshot_ts")
    is_fx_row = (
        (F.col("asset") == desk.fx_asset) & snapshot_ts.isNotNull() & price.isNotNull()
    )
    rate = when(is_fx_row, price)
    rate_ts = when(is_fx_row, snapshot_ts)
    status = (
        when(F.max(rate).isNull(), "missing")
        .when(
            (F.min(rate) != F.max(rate)) | (F.min(rate_ts) != F.max(rate_ts)),
            "ambiguous",
        )
        .when(F.max(rate) == 0, "zero")
        .otherwise("ok")
    )
    return positions.groupBy("epoch").agg(
        F.min(snapshot_ts).alias("snapshot_ts"),
        bool_or(all_not_null("snapshot_ts", "asset", "price")).alias("has_holdings"),
        when(status == "ok", F.max(rate)).alias("fx"),
        status.alias("fx_status"),
        *also,
    )


def with_previous_epoch(calendar: DataFrame) -> DataFrame:
    """Add `previous_epoch` to a DataFrame with one row per epoch."""
    return calendar.withColumn(
        "previous_epoch", lag("epoch").over(calendar_window("epoch"))
    )


def build_pair_requests(
    spark: SparkSession, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build requests for the given `(epoch_t, epoch_t_1)` pairs, with run IDs starting at 1."""
    schema = pa.schema(dict.fromkeys(SCHEMAS["recon_runs"], pa.int64()))
    rows = [
        dict(zip(schema.names, (run_id, *pair))) for run_id, pair in enumerate(pairs, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def build_consecutive_requests(positions: DataFrame) -> DataFrame:
    """Build requests comparing each snapshot with the previous one, using the later epoch as the run ID."""
    epochs = with_previous_epoch(positions.select("epoch").distinct()).dropna()
    return pin(
        epochs.selectExpr(
            "epoch AS run_id", "epoch AS epoch_t", "previous_epoch AS epoch_t_1"
        )
    )


def get_latest_request(requests: DataFrame) -> DataFrame:
    """Return the request with the highest run ID."""
    return requests.orderBy(desc("run_id")).limit(1)


def resolve_runs(
    requests: DataFrame, calendar: DataFrame, require_earlier: bool = True
) -> DataFrame:
    """Add each endpoint's `time`, `fx` and `has_holdings` to the requests whose epochs are both in `calendar`.

    If `require_earlier` is False, only `epoch_t` is required and `has_earlier` flags whether `epoch_t_1` was found.
    """
    endpoints = requests.select("*", _explode_endpoints()).join(calendar, "epoch")
    endpoint_cols = {
        "time": F.col("snapshot_ts"),
        "fx": F.col("fx"),
        "has_holdings": F.col("has_holdings"),
    }
    runs = endpoints.groupBy("run_id", "epoch_t", "epoch_t_1").agg(
        *(
            F.max(_value_at_endpoint(endpoint, col)).alias(f"{name}_{endpoint}")
            for name, col in endpoint_cols.items()
            for endpoint in RUN_ENDPOINTS
        )
    )
    resolved = runs.filter(all_not_null("has_holdings_t")).withColumn(
        "has_earlier", all_not_null("has_holdings_t_1")
    )
    return pin(resolved.filter("has_earlier") if require_earlier else resolved)


def filter_to_run_epochs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter to the epochs that are an endpoint of any run, pruning all other partitions."""
    return filter_by_values(df, "epoch", runs.select("epoch_t", "epoch_t_1"))


def run_ends(runs: DataFrame) -> DataFrame:
    """Explode each run into two `(run_id, end, epoch)` rows, one per endpoint."""
    return runs.select("run_id", _explode_endpoints())


def join_run_endpoint(df: DataFrame, runs: DataFrame, endpoint: str) -> DataFrame:
    """Join each row to every run whose epoch at `endpoint` matches the row's epoch."""
    return df.join(
        broadcast_if_small(runs).select(
            "run_id", F.col(f"epoch_{endpoint}").alias("epoch")
        ),
        "epoch",
    )


def compare_endpoints(
    df: DataFrame, runs: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum each amount into `<name>_t` and `<name>_t_1` for every run and key present at either endpoint."""
    endpoint_rows = filter_to_run_epochs(df, runs).join(
        run_ends(broadcast_if_small(runs)), "epoch"
    )
    return endpoint_rows.groupBy("run_id", *keys).agg(*endpoint_totals(amounts))


def endpoint_totals(amounts: Mapping[str, Column]) -> list[Column]:
    """Build the `<name>_t` and `<name>_t_1` sum expressions. The aggregated rows must have an `end` column."""
    return [
        total(_value_at_endpoint(endpoint, value)).alias(f"{name}_{endpoint}")
        for name, value in amounts.items()
        for endpoint in RUN_ENDPOINTS
    ]


def endpoint_delta(name: str) -> Column:
    """Return `<name>_t` minus `<name>_t_1`."""
    return F.col(f"{name}_t") - F.col(f"{name}_t_1")


def join_run_periods(
    df: DataFrame,
    event_time: Column,
    runs: DataFrame,
    inclusive: Literal["both", "neither"] = "both",
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Range join each row to every run whose period, extended by `before` and `after`, contains `event_time`."""
    periods = runs.select("run_id", "time_t_1", "time_t")
    return join_periods(
        df,
        event_time,
        periods,
        F.col("time_t_1") - before,
        F.col("time_t") + after,
        inclusive,
    )


def _explode_endpoints() -> Column:
    structs = (
        struct(lit(endpoint).alias("end"), F.col(f"epoch_{endpoint}").alias("epoch"))
        for endpoint in RUN_ENDPOINTS
    )
    return inline(array(*structs))


def _value_at_endpoint(endpoint: str, value: Column) -> Column:
    return when(F.col("end") == endpoint, value)
