"""The desk's input tables and the intermediate results shared across jobs and reports."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.times import timestamp_literal
from bursar.operators import (
    breaks,
    comparison,
    flows,
    holdings,
    income,
    inventory,
    levels,
    runs,
    trading,
)
from bursar.operators.pairs import Pairs
from bursar.operators.snapshots import DailyClose, DailyCloseIndex, snapshot_times
from bursar.plans.small import collect_calendar_rows, is_in_ids, pin
from bursar.sources.file_index import FileIndex
from bursar.sources.schemas import HISTORY_TABLE, SCHEMAS, create_empty_df
from bursar.sources.tables import Tables

_SOURCES = (
    "positions",
    "corrections",
    "ledger",
    "quotes",
    "rewards",
    "prices",
    "ticks",
    "statement_lines",
    "limit_overrides",
    "history",
    "requests",
)


class Books:
    """Lazily initialized inputs and derived results. Assign to an attribute before first use to override it.

    Source attributes such as `positions` and `ledger` are full tables. To read specific epochs or days, use
    methods such as `positions_at` and `ledger_during`, which prune other partitions without listing or opening them.

    `index` is the path where `snapshot_times` are cached, so each positions file is scanned for them only once.
    """

    def __init__(
        self, tables: Tables, desk: Desk = DEFAULT_DESK, index: str | None = None
    ):
        self._substituted: set[str] = set()
        self.spark = tables.spark
        self.tables = tables
        self.desk = desk
        self.index = index

    def __setattr__(self, name: str, value: object) -> None:
        super().__setattr__(name, value)
        if name in _SOURCES:
            self._substituted.add(name)

    @classmethod
    def at(cls, spark: SparkSession, inputs: Inputs, desk: Desk | None = None) -> Books:
        """Create an instance from a directory of Parquet tables, or from another instance's inputs."""
        if not isinstance(inputs, Books):
            return cls(Tables(spark, inputs), desk or DEFAULT_DESK)
        books = cls(inputs.tables, desk or inputs.desk, inputs.index)
        books._substituted.update(inputs._substituted)
        vars(books).update(
            {name: df for name, df in vars(inputs).items() if name in _SOURCES}
        )
        return books

    @cached_property
    def positions(self) -> DataFrame:
        return self.tables.read("positions")

    @cached_property
    def corrections(self) -> DataFrame:
        return self.tables.read("corrections")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.tables.read("ledger_mutations")

    @cached_property
    def quotes(self) -> DataFrame:
        return self.tables.read("rfqs")

    @cached_property
    def rewards(self) -> DataFrame:
        return self.tables.read("reward_flows")

    @cached_property
    def prices(self) -> DataFrame:
        return self.tables.read("prices")

    @cached_property
    def ticks(self) -> DataFrame:
        return self.tables.read("price_ticks")

    @cached_property
    def statement_lines(self) -> DataFrame:
        return self.tables.read("usdt_movements")

    @cached_property
    def limit_overrides(self) -> DataFrame | None:
        """Per-ticker risk limits, or None if the table does not exist."""
        return (
            self.tables.read("risk_limits")
            if self.tables.exists("risk_limits")
            else None
        )

    @cached_property
    def history(self) -> DataFrame:
        """The gap history in wide format, or an empty DataFrame if it does not exist yet."""
        return (
            self.tables.read(HISTORY_TABLE)
            if self.tables.exists(HISTORY_TABLE)
            else create_empty_df(self.spark, SCHEMAS[HISTORY_TABLE])
        )

    @cached_property
    def requests(self) -> DataFrame:
        """The pairs of epochs to compare."""
        return pin(self.tables.read("recon_runs"))

    def positions_at(self, epochs: Collection[int]) -> DataFrame:
        return self._at_epochs("positions", epochs)

    def corrections_at(self, epochs: Collection[int]) -> DataFrame:
        return self._at_epochs("corrections", epochs)

    def ledger_during(self, periods: DataFrame) -> DataFrame:
        """Return a superset of the movements booked on the days from `time_t_1` through `time_t` of any period."""
        return (
            self.ledger
            if "ledger" in self._substituted
            else self._during("ledger_mutations", periods)
        )

    def quotes_during(self, periods: DataFrame) -> DataFrame:
        """Return a superset of the quotes executed on the days from `time_t_1` through `time_t` of any period."""
        return (
            self.quotes
            if "quotes" in self._substituted
            else self._during("rfqs", periods)
        )

    def snapshot_times(self, epochs: Collection[int] | None = None) -> DataFrame:
        """Return snapshot times for at least the given `epochs` (default: all), using `index` if configured."""
        if self.index is None or "positions" in self._substituted:
            return pin(
                snapshot_times(
                    self.positions if epochs is None else self.positions_at(epochs)
                )
            )
        file_index = FileIndex(
            self.spark,
            self.index,
            lambda source: snapshot_times(self.tables.read("positions", source)),
        )
        full_source = self.tables.source("positions")
        selected_source = (
            full_source
            if epochs is None
            else self.tables.source_at("positions", epochs)
        )
        return file_index.refresh(
            selected_source, is_whole=selected_source == full_source
        )

    @cached_property
    def closes(self) -> DailyCloseIndex:
        return DailyCloseIndex(self.snapshot_times(), self.desk)

    def positions_at_closes(self, *closes: DailyClose) -> DataFrame:
        """Return positions whose snapshot timestamp matches one of the `closes`, reading only their epochs."""
        positions_df = self.positions_at(
            [epoch for close in closes for epoch in close.epochs]
        )
        return positions_df.filter(
            col("snapshot_ts").isin([timestamp_literal(close.time) for close in closes])
        )

    @cached_property
    def compared_epochs(self) -> set[int]:
        """The distinct earlier and later epochs across all requests."""
        pairs = collect_calendar_rows(self.requests.select("epoch_t", "epoch_t_1"))
        return {epoch for pair in pairs for epoch in pair} - {None}

    @cached_property
    def compared_positions(self) -> DataFrame:
        return self.positions_at(self.compared_epochs)

    @cached_property
    def compared_corrections(self) -> DataFrame:
        return self.corrections_at(self.compared_epochs)

    @cached_property
    def calendar(self) -> DataFrame:
        """The timestamps and FX rates of the requested epochs."""
        return runs.build_snapshot_calendar(self.compared_positions, self.desk)

    @cached_property
    def account_totals(self) -> DataFrame:
        """House account totals at the requested epochs. Includes the calendar data, so it can replace `calendar`."""
        return pin(income.account_totals(self.compared_positions, self.desk))

    @cached_property
    def dated_requests(self) -> DataFrame:
        """The requests whose later snapshot exists. The history does not need the earlier one."""
        return runs.resolve_runs(self.requests, self.calendar, require_earlier=False)

    @cached_property
    def runs(self) -> DataFrame:
        """The requests for which both snapshots exist, with their timestamps and FX rates."""
        return self.dated_requests.filter("has_earlier")

    @cached_property
    def run_ledger(self) -> DataFrame:
        return self.ledger_during(self.runs)

    @cached_property
    def run_quotes(self) -> DataFrame:
        return self.quotes_during(self.runs)

    @cached_property
    def holdings(self) -> DataFrame:
        return holdings.build_corrected_holdings(
            self.positions, self.corrections, self.desk
        )

    @cached_property
    def compared_holdings(self) -> DataFrame:
        """The `holdings` at `compared_epochs`. Positions and corrections for other epochs are not read."""
        if "holdings" in vars(self):
            return self.holdings.filter(is_in_ids("epoch", self.compared_epochs))
        return holdings.build_corrected_holdings(
            self.compared_positions, self.compared_corrections, self.desk
        )

    @cached_property
    def levels(self) -> DataFrame:
        return levels.build_asset_levels(self.positions, self.corrections)

    @cached_property
    def pairs(self) -> Pairs:
        return Pairs(self.compared_holdings, self.runs, self.desk)

    @cached_property
    def pair_totals(self) -> DataFrame:
        return comparison.pair_totals(self.compared_holdings, self.runs, self.desk)

    @cached_property
    def flows(self) -> DataFrame:
        return flows.expected_flows(self.rewards, self.runs, self.desk)

    @cached_property
    def moves(self) -> Pairs:
        return breaks.compute_crypto_moves(
            self.compared_holdings, self.runs, self.flows, self.desk
        )

    @cached_property
    def break_candidates(self) -> DataFrame:
        return breaks.break_candidates(self.moves, self.desk)

    @cached_property
    def open_quotes(self) -> DataFrame:
        return inventory.open_quotes(self.quotes, self.desk)

    @cached_property
    def baskets(self) -> DataFrame:
        return inventory.build_asset_baskets(self.open_quotes)

    @cached_property
    def risk(self) -> DataFrame:
        return inventory.compute_inventory_risk(
            self.baskets, self.prices, self.limit_overrides, self.desk
        )

    @cached_property
    def trades(self) -> DataFrame:
        return trading.filter_valid_trades(self.quotes)

    def _at_epochs(self, name: str, epochs: Collection[int]) -> DataFrame:
        if name in self._substituted:
            return getattr(self, name).filter(is_in_ids("epoch", epochs))
        return self.tables.read(name, self.tables.source_at(name, epochs)).filter(
            is_in_ids("epoch", epochs)
        )

    def _during(self, name: str, periods: DataFrame) -> DataFrame:
        date_ranges = set(
            collect_calendar_rows(
                periods.selectExpr("date(time_t_1)", "date(time_t)").dropna()
            )
        )
        days = {
            start + timedelta(offset)
            for start, end in date_ranges
            for offset in range((end - start).days + 1)
        }
        return self.tables.read_days(name, days)


Inputs = str | Books
