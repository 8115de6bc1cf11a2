"""Ledger balances and reconciliation of the ledger against snapshots and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, when

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import decimal_sum, null_to_zero, total
from bursar.functions.quotes import is_executed, signed_amount
from bursar.operators.runs import build_snapshot_calendar
from bursar.plans.components import connected_components
from bursar.plans.joins import in_skewed_bucket, join_lookup, join_periods
from bursar.plans.ordered import Ordering, calendar_window
from bursar.plans.small import broadcast_if_small, pin, filter_by_values
from bursar.session import materialize

TOLERANCE = 0.000001

_BALANCE_KEY = ["account", "asset"]


def compute_booked_balances(ledger: DataFrame) -> DataFrame:
    """Compute the exact inflow, outflow and balance per account and asset. Supports batch and streaming input."""
    quantity = col("quantity")
    return (
        ledger.filter(all_not_null(*_BALANCE_KEY))
        .groupBy(*_BALANCE_KEY)
        .agg(
            count("*").alias("mutations"),
            decimal_sum(when(quantity > 0, quantity)).alias("inflow"),
            decimal_sum(when(quantity < 0, quantity)).alias("outflow"),
            decimal_sum(quantity).alias("balance"),
            F.max("booked_at").alias("last_booked_at"),
        )
    )


def compute_running_balances(ledger: DataFrame) -> DataFrame:
    """Compute the exact running balance per account and asset. Entries with a null quantity get a null balance."""
    entries = ledger.filter(all_not_null(*_BALANCE_KEY, "booked_at")).select(
        "mutation_id", *_BALANCE_KEY, "booked_at", "quantity"
    )
    booking_order = Ordering(_BALANCE_KEY, ["booked_at", "mutation_id"])
    running_balances = booking_order.running_sum(
        booking_order.split(entries), {"balance": col("quantity")}
    )
    return running_balances.select(
        *entries.columns,
        when(all_not_null("quantity"), col("balance")).alias("balance"),
    )


def reconcile_positions_to_ledger(positions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the changes between an account's consecutive balances that do not match the ledger for that interval.

    The ledger is pre-aggregated per snapshot interval, so high-volume accounts do not skew the window partitions.
    Positions are shuffled only for that window, whose sort order is also used to deduplicate them.
    """
    cutoffs = pin(
        build_snapshot_calendar(positions)
        .select("epoch", col("snapshot_ts").alias("cutoff"))
        .dropna()
    )
    cutoff_window = calendar_window("cutoff", "epoch")
    previous_cutoff = lag("cutoff").over(cutoff_window)
    out_of_order = col("epoch") < lag("epoch").over(cutoff_window)
    intervals = pin(
        cutoffs.select(
            "cutoff", previous_cutoff.alias("since"), out_of_order.alias("out_of_order")
        )
    )
    valid_entries = ledger.filter(all_not_null(*_BALANCE_KEY))
    bookings = (
        join_periods(
            valid_entries,
            col("booked_at"),
            intervals,
            col("since"),
            col("cutoff"),
            "end",
        )
        .groupBy(*_BALANCE_KEY, "cutoff")
        .agg(F.sum("quantity").alias("quantity"))
        .repartition(*_BALANCE_KEY)
    )
    # The union preserves the partitioning both sides share, so neither is shuffled with the other's columns.
    balances = (
        _get_reported_balances(positions)
        .repartition(*_BALANCE_KEY)
        .join(broadcast_if_small(cutoffs), "epoch")
    )
    key_window = Window.partitionBy(*_BALANCE_KEY)
    bookings_first_window = key_window.orderBy("cutoff", "epoch", "balance")
    # If timestamps increase with the epoch, both windows can share one sort.
    epoch_window = (
        bookings_first_window
        if intervals.filter("out_of_order").isEmpty()
        else key_window.orderBy("epoch")
    )
    is_largest = ~col("epoch").eqNullSafe(lead("epoch").over(bookings_first_window))
    cumulative_window = bookings_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Reserve one digit of precision so that subtracting two running totals preserves the full scale.
    booked_to_date = F.sum("quantity").over(cumulative_window).cast("decimal(37,12)")
    cutoff_advanced = col("cutoff") > lag("cutoff").over(epoch_window)
    booked_before = coalesce(lag("to_date").over(epoch_window), lit(0))
    booked = when(cutoff_advanced, col("to_date") - booked_before).cast("double")
    return (
        balances.unionByName(bookings, allowMissingColumns=True)
        .withColumns({"to_date": booked_to_date, "is_largest": is_largest})
        .filter(all_not_null("epoch") & col("is_largest"))
        .select(
            *_BALANCE_KEY,
            "epoch",
            lag("epoch").over(epoch_window).alias("previous_epoch"),
            (col("balance") - lag("balance").over(epoch_window)).alias(
                "balance_change"
            ),
            null_to_zero(booked).alias("booked"),
        )
        .withColumn("residual", col("balance_change") - col("booked"))
        .filter(F.abs("residual") > TOLERANCE)
    )


def match_quotes(quotes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Full outer join executed quotes to booked trades, with the first failed check (or `matched`) as `status`."""
    has_single_asset = (count("asset") == count("*")) & (
        F.min("asset") == F.max("asset")
    )
    bookings = (
        ledger.filter((col("sub_type") == "TRADE") & all_not_null("rfq_id"))
        .groupBy("rfq_id")
        .agg(
            count("*").alias("bookings"),
            F.sum("quantity").cast("double").alias("booked"),
            when(has_single_asset, F.min("asset")).alias("sole_asset"),
        )
    )
    executed = quotes.filter(is_executed()).select(
        "rfq_id",
        "executed_at",
        "base_asset",
        signed_amount("quantity").alias("expected"),
    )
    status = (
        when(col("executed_at").isNull(), "not_executed")
        .when(col("bookings").isNull(), "not_booked")
        .when(col("expected").isNull() | col("base_asset").isNull(), "unreadable")
        .when(~col("sole_asset").eqNullSafe(col("base_asset")), "wrong_asset")
        .when(
            F.abs(null_to_zero("booked") - col("expected")) > TOLERANCE, "wrong_amount"
        )
        .otherwise("matched")
    )
    return executed.join(bookings, "rfq_id", "full").select(
        "rfq_id",
        coalesce("bookings", lit(0)).alias("bookings"),
        "expected",
        null_to_zero("booked").alias("booked"),
        status.alias("status"),
    )


def transfer_groups(
    ledger: DataFrame, positions: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Group accounts into connected components of transfers and net each group's latest settlement asset gap."""
    edges = ledger.filter(col("sub_type") == "TRANSFER").selectExpr(
        "account AS a", "counter_account AS b"
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "account")
    )
    gaps = (
        filter_by_values(positions, "epoch", positions.agg(F.max("epoch")))
        .filter(col("asset") == desk.settlement_asset)
        .groupBy("account")
        .agg(
            (total("current_quantity") - total("global_desired_quantity")).alias("gap")
        )
    )
    groups = (
        members.join(gaps, "account", "left")
        .groupBy("component")
        .agg(
            F.min("account").alias("group_name"),
            count("*").alias("group_size"),
            total("gap").alias("group_gap"),
        )
    )
    return join_lookup(members, groups, ["component"]).drop("component")


def _get_reported_balances(positions: DataFrame) -> DataFrame:
    """Return non-null balances. Only skewed buckets are deduplicated, keeping each key's maximum per epoch."""
    valid_positions = positions.filter(all_not_null(*_BALANCE_KEY, "current_quantity"))
    balances = valid_positions.select(
        *_BALANCE_KEY, "epoch", col("current_quantity").alias("balance")
    )
    is_skewed = in_skewed_bucket(balances, _BALANCE_KEY, once_per="epoch")
    max_balances = (
        balances.filter(is_skewed)
        .groupBy(*_BALANCE_KEY, "epoch")
        .agg(F.max("balance").alias("balance"))
    )
    return balances.filter(~is_skewed).unionByName(max_balances)
