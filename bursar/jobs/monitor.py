"""Inventory monitor jobs: check the open quotes against limits and backfill the inventory log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bursar.books import Books
from bursar.functions.times import MARK_MINUTES, day_of, start_of_day, timestamp_literal
from bursar.jobs.output import write_report
from bursar.operators import inventory
from bursar.operators.exposure import compute_inventory_at_marks
from bursar.plans.small import collect_calendar_rows
from bursar.session import materialize, run_concurrently
from bursar.sources.csv_files import write_csv
from bursar.sources.logs import RunLog, append_missing_rows
from bursar.sources.tables import Source

Mirrors = Mapping[str, Source] | None

BACKFILL = "backfill"

_LOG_SCHEMA = {
    "ticker": "string",
    "logged_at": "timestamp_ntz",
    "open_quotes": "bigint",
    **dict.fromkeys(
        (
            "current_delta",
            "vwap",
            "price",
            "current_pnl",
            "threshold_pnl",
            "threshold_delta",
        ),
        "double",
    ),
}
_ALERTS_SCHEMA = {
    "ticker": "string",
    "logged_at": "timestamp_ntz",
    **dict.fromkeys(("kind", "title", "message"), "string"),
    "priority": "int",
}


class MonitorLogs:
    """The `inventory_log` and `alerts` tables under an output folder, shared by all monitor modes.

    `mirrors` optionally maps either table name to an existing external table that also receives each live run.
    """

    def __init__(self, spark: SparkSession, output: str, mirrors: Mirrors = None):
        self.inventory = RunLog(spark, f"{output}/inventory_log", _LOG_SCHEMA)
        self.alerts = RunLog(spark, f"{output}/alerts", _ALERTS_SCHEMA)
        logs = {"inventory_log": self.inventory, "alerts": self.alerts}
        self._mirrors = {logs[name]: target for name, target in (mirrors or {}).items()}

    def log_risk(self, risk: DataFrame, run_time: datetime) -> None:
        """Append every risk row, whether or not it triggers an alert. Idempotent per `run_time`."""
        self._append(self.inventory, risk, run_time)

    def log_alerts(self, risk: DataFrame, run_time: datetime) -> None:
        """Append alerts for the risk rows that breach a limit. Idempotent per `run_time`."""
        self._append(self.alerts, inventory.build_alert_messages(risk), run_time)

    def _append(self, log: RunLog, df: DataFrame, run_time: datetime) -> None:
        timestamped_df = df.withColumn("logged_at", timestamp_literal(run_time))
        log.write(timestamped_df, pass_id=f"T{run_time:%H%M%S.%f}")
        if log in self._mirrors:
            append_missing_rows(timestamped_df, self._mirrors[log], run_time, "ticker")


def run_monitor(
    books: Books, output: str, run_time: datetime, mirrors: Mirrors = None
) -> DataFrame:
    """Check the open inventory against the limits of `books.desk`, and return the risk rows.

    Runs `export_quotes` and `export_basket`, appends to the `MonitorLogs`, and writes baskets with no PnL
    to the `rejected_baskets` report.
    """
    desk = books.desk
    logs = MonitorLogs(books.spark, output, mirrors)
    # Read the quotes once so that all outputs reflect the same point in time.
    open_quotes = materialize(books.open_quotes)
    baskets = inventory.build_asset_baskets(open_quotes)
    risk = materialize(
        inventory.compute_inventory_risk(
            baskets, books.prices, books.limit_overrides, desk
        )
    )
    run_concurrently(
        books.spark,
        lambda: logs.log_risk(risk, run_time),
        lambda: logs.log_alerts(risk, run_time),
        lambda: export_quotes(open_quotes, output),
        lambda: export_basket(open_quotes, output, desk.settlement_asset),
        lambda: write_report(
            inventory.rejected_baskets(baskets), output, "rejected_baskets"
        ),
    )
    return risk


def export_quotes(open_quotes: DataFrame, output: str) -> DataFrame:
    """Replace `<output>/open_quotes_csv` with the open quotes. Returns them as read back."""
    return write_csv(open_quotes, output, "open_quotes_csv")


def export_basket(open_quotes: DataFrame, output: str, asset: str) -> DataFrame:
    """Overwrite `<output>/basket_csv` with one asset's open quotes. Skip the write if it has none."""
    basket = open_quotes.filter(col("base_asset") == asset)
    return basket if basket.isEmpty() else write_csv(basket, output, "basket_csv")


def backfill_log(
    books: Books, output: str, period: tuple[date, date] | None = None
) -> DataFrame:
    """Backfill the inventory log for an inclusive date range, by default all dates, and return those rows.

    Overwrites any earlier backfill of the same dates. Rows logged by live runs are preserved.
    """
    log = MonitorLogs(books.spark, output).inventory
    quotes = books.quotes
    ticks = books.ticks
    backfilled_dates, in_period = set(log.dates(BACKFILL)), lit(True)
    if period:
        first_day, last_day = period
        backfilled_dates = {
            day for day in backfilled_dates if first_day <= day <= last_day
        }
        in_period = day_of("logged_at").between(first_day, last_day)
        previous_mark = start_of_day(lit(first_day)) - timedelta(minutes=MARK_MINUTES)
        still_open = col("executed_at").isNull() | (col("executed_at") > previous_mark)
        quotes = quotes.filter(still_open & (day_of("accepted_at") <= last_day))
        ticks = ticks.filter(day_of("tick_at") <= last_day)
    inventory_at_marks = compute_inventory_at_marks(quotes, ticks, books.desk).filter(
        in_period
    )
    backfill_df = inventory.attach_limits(
        inventory_at_marks, books.limit_overrides, books.desk
    )
    if backfilled_dates:
        backfill_df = materialize(backfill_df)
        for day in backfilled_dates - {
            row[0]
            for row in collect_calendar_rows(
                backfill_df.select(day_of("logged_at")).distinct()
            )
        }:
            log.write_nothing(day, BACKFILL)
    log.write(backfill_df, BACKFILL)
    return log.read(BACKFILL).filter(in_period)
