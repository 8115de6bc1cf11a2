"""Streaming jobs for running totals: reconciled holdings, ledger balances, funding income and traded volume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bursar.books import Books
from bursar.functions.quotes import is_executed
from bursar.operators.holdings import sum_holdings, value_holdings
from bursar.operators.income import filter_funding_fees, aggregate_funding_by_period
from bursar.operators.ledger import compute_booked_balances
from bursar.operators.trading import compute_hourly_volume
from bursar.streaming.base import StreamJob

_DECIMAL_TYPE = "decimal(38,12)"


class ReconciledAssets(StreamJob):
    """Maintain each holding's reconciliation gap, before corrections, as account snapshot rows arrive."""

    name = "reconciled_assets"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        self.table = self._summed_table(
            "holdings",
            {
                "epoch": "bigint",
                "snapshot_ts": "timestamp_ntz",
                "asset": "string",
                "price": "double",
            },
            {
                "source_rows": "bigint",
                "current_quantity": "double",
                "target_quantity": "double",
            },
        )

    def updates(self) -> DataFrame:
        return self._follow("positions").select(
            "epoch",
            "snapshot_ts",
            "asset",
            "price",
            "current_quantity",
            "global_desired_quantity",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(sum_holdings(batch), batch_id)

    def current(self) -> DataFrame:
        return value_holdings(self.table.read())


class LedgerBalances(StreamJob):
    """Maintain the booked balance per account and asset."""

    name = "ledger_balances"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        amount_schema = dict.fromkeys(("inflow", "outflow", "balance"), _DECIMAL_TYPE)
        self.table = self._latest_table(
            "balances",
            {"account": "string", "asset": "string"},
            {"mutations": "bigint", **amount_schema, "last_booked_at": "timestamp_ntz"},
            order=["mutations"],
        )

    def updates(self) -> DataFrame:
        return compute_booked_balances(self._follow("ledger_mutations"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def current(self) -> DataFrame:
        return self.table.read()


class FundingIncome(StreamJob):
    """Aggregate funding income per account and daily close-to-close period."""

    name = "funding_income"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        self.table = self._summed_table(
            "income",
            {"period_start": "timestamp_ntz", "account": "string"},
            {"fees": "bigint", "income": _DECIMAL_TYPE, "on_boundary": _DECIMAL_TYPE},
        )

    def updates(self) -> DataFrame:
        fees = filter_funding_fees(self._follow("ledger_mutations"), self.books.desk)
        return fees.select("booked_at", "account", "quantity")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(aggregate_funding_by_period(batch, self.books.desk), batch_id)

    def current(self) -> DataFrame:
        return self.table.read()


class TradedVolume(StreamJob):
    """Aggregate executed volume and net value per asset over one-hour windows that slide every five minutes."""

    name = "traded_volume"

    def __init__(self, books: Books, output: str):
        super().__init__(books, output)
        self.table = self._summed_table(
            "volume",
            {"window_start": "timestamp_ntz", "base_asset": "string"},
            {"quotes": "bigint", "volume": "double", "net_value": "double"},
        )

    def updates(self) -> DataFrame:
        executed = self._follow("rfqs").filter(is_executed())
        return executed.select(
            "base_asset", "side", "quote_quantity", "accepted_at", "executed_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(compute_hourly_volume(batch), batch_id)

    def current(self) -> DataFrame:
        return self.table.read()
