"""House account income and balances. Calculations use raw positions, so corrections do not apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import is_stable
from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import decimal_sum, null_to_zero, total
from bursar.functions.quotes import is_executed
from bursar.functions.times import close_at_or_before, day_of, date_range
from bursar.operators.runs import (
    RUN_ENDPOINTS,
    endpoint_delta,
    compare_endpoints,
    join_run_periods,
    filter_to_run_epochs,
    build_snapshot_calendar,
)

BALANCE_COLUMNS = ("bank_surplus", "si_balance", "yield_farm_balance")
FUNDING_FEE = "FUNDING_FEE"


def filter_funding_fees(ledger: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Filter the ledger to funding fees in the settlement asset."""
    return ledger.filter(
        (col("asset") == desk.settlement_asset) & (col("sub_type") == FUNDING_FEE)
    )


def funding_fees_in_window(
    ledger: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Return the funding fees booked strictly between each run's start and end snapshots."""
    fees = join_run_periods(
        filter_funding_fees(ledger, desk), col("booked_at"), runs, inclusive="neither"
    )
    return fees.select("run_id", "mutation_id", "booked_at", "account", "quantity")


def funding_income(
    ledger: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Sum the funding fees for each run."""
    fees = _pad_with_empty_run_rows(funding_fees_in_window(ledger, runs, desk), runs)
    return fees.groupBy("run_id").agg(
        decimal_sum("quantity").cast("double").alias("funding_income")
    )


def get_executed_quotes_in_window(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the accepted quotes executed between each run's start and end snapshots, inclusive."""
    return join_run_periods(
        quotes.filter(is_executed()), col("executed_at"), runs
    ).select("run_id", *quotes.columns)


def traded_volume(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum the executed volume for each run, regardless of side."""
    executed_quotes = _pad_with_empty_run_rows(
        get_executed_quotes_in_window(quotes, runs), runs
    )
    return executed_quotes.groupBy("run_id").agg(
        total("quote_quantity").alias("traded_volume")
    )


def estimate_trading_income(
    quotes: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Compute the executed volume per run and asset, and estimate an income range from the desk's margin band."""
    low_margin, high_margin = desk.margin_band
    return (
        get_executed_quotes_in_window(quotes, runs)
        .groupBy("run_id", "base_asset")
        .agg(count("*").alias("quotes"), total("quote_quantity").alias("volume"))
        .withColumns(
            {
                "income_low": col("volume") * low_margin,
                "income_high": col("volume") * high_margin,
            }
        )
    )


def account_totals(positions: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Build the snapshot calendar with house account surpluses and `BALANCE_COLUMNS` in a single scan.

    `bank_surplus` is the bank balance in the reporting currency minus client liabilities. Liabilities fall back to
    the custody account only if the client account has no rows in that currency. The other two balances are the
    trading and farming accounts' surpluses in stable assets. A balance is null if its account is missing.
    """

    def matches_account(account: str, asset_filter: Column | bool = True) -> Column:
        return (col("account") == account) & asset_filter

    def max_cash(account: str, measure: str) -> Column:
        return F.max(when(matches_account(account, is_cash), col(measure)))

    def sum_where(condition: Column, measure: str = "nominal_difference") -> Column:
        return F.sum(when(condition, null_to_zero(measure)))

    is_cash = col("asset") == desk.fx_asset
    is_settlement = col("asset") == desk.settlement_asset
    has_client_cash = bool_or(matches_account(desk.client_account, is_cash))
    client_target, custody_target = (
        max_cash(name, "desired_quantity")
        for name in (desk.client_account, desk.custody_account)
    )
    client_liabilities = when(has_client_cash, client_target).otherwise(custody_target)
    totals = {
        "bank_surplus": max_cash(desk.bank_account, "current_quantity")
        - client_liabilities,
        "si_balance": sum_where(matches_account(desk.trading_account, is_stable(desk))),
        "yield_farm_balance": sum_where(
            matches_account(desk.farming_account, is_stable(desk))
        ),
        "trading": sum_where(matches_account(desk.trading_account)),
        "settled": sum_where(matches_account(desk.trading_account, is_settlement)),
        "pending": sum_where(
            matches_account(desk.trading_account, is_settlement), "nominal_pending"
        ),
        "farming": sum_where(matches_account(desk.farming_account)),
    }
    return build_snapshot_calendar(
        positions, desk, also=[value.alias(name) for name, value in totals.items()]
    )


def compute_account_moves(
    totals: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Compute each run's change in the trading and farming account surpluses from the `account_totals` output.

    `si_usdt_move` is the trading account's change in the settlement asset only, including pending amounts.
    """
    amounts = {name: col(name) for name in ("trading", "settled", "pending", "farming")}
    pending = endpoint_delta("pending") if desk.symmetric_pending else col("pending_t")
    return compare_endpoints(totals, runs, [], amounts).select(
        "run_id",
        endpoint_delta("trading").alias("si_profit"),
        (endpoint_delta("settled") + pending).alias("si_usdt_move"),
        endpoint_delta("farming").alias("yield_farm_move"),
    )


def income_summary(
    totals: DataFrame,
    quotes: DataFrame,
    ledger: DataFrame,
    runs: DataFrame,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Join the `compute_account_moves` output with each run's traded volume and funding income."""
    moves = compute_account_moves(totals, runs, desk)
    return moves.join(traded_volume(quotes, runs), "run_id").join(
        funding_income(ledger, runs, desk), "run_id"
    )


def convert_balances(totals: DataFrame) -> DataFrame:
    """Return the `BALANCE_COLUMNS` from `account_totals` alongside their values converted at each epoch's FX rate."""
    converted = (
        try_divide(col(name), col("fx")).alias(f"{name}_converted")
        for name in BALANCE_COLUMNS
    )
    return totals.select("epoch", "fx", *BALANCE_COLUMNS, *converted)


def account_income_rollup(
    positions: DataFrame, runs: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Roll up income by run, account and asset class. Rows with class `all` or a null account are totals."""
    is_stable_asset = coalesce(is_stable(desk), lit(False))
    surplus = col("nominal_difference")
    amounts = {
        "stable": when(is_stable_asset, surplus),
        "crypto": when(~is_stable_asset, surplus),
        "stable_rows": is_stable_asset.cast("double"),
        "crypto_rows": (~is_stable_asset).cast("double"),
    }
    account_balances = (
        filter_to_run_epochs(positions, runs)
        .filter(all_not_null("account"))
        .groupBy("epoch", "account")
        .agg(*(F.sum(value).alias(name) for name, value in amounts.items()))
    )
    desk_totals = account_balances.groupBy("epoch").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    # Repartition by account while each account has only one row per epoch, before the rows fan out per run.
    epoch_balances = account_balances.unionByName(
        desk_totals, allowMissingColumns=True
    ).repartition("account")

    # Keep asset classes as columns through the shuffles and unpivot them only at the end.
    def build_class_struct(name: str, *asset_classes: str) -> Column:
        balances = (
            sum(
                col(f"{asset_class}_{endpoint}") for asset_class in asset_classes
            ).alias(f"balance_{endpoint}")
            for endpoint in RUN_ENDPOINTS
        )
        row_count = sum(
            col(f"{asset_class}_rows_{endpoint}")
            for asset_class in asset_classes
            for endpoint in RUN_ENDPOINTS
        )
        return struct(
            lit(name).alias("asset_class"), *balances, row_count.alias("rows")
        )

    class_structs = array(
        build_class_struct("stable", "stable"),
        build_class_struct("crypto", "crypto"),
        build_class_struct("all", "stable", "crypto"),
    )
    return (
        compare_endpoints(
            epoch_balances, runs, ["account"], {name: col(name) for name in amounts}
        )
        .select("run_id", "account", inline(class_structs))
        .filter(col("rows") > 0)
        .withColumn("income", endpoint_delta("balance"))
        .drop("rows")
    )


def funding_income_trend(ledger: DataFrame, desk: Desk = DEFAULT_DESK) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative income for every day from each account's first fee to its last."""
    fees = filter_funding_fees(ledger, desk).filter(
        all_not_null("account", "booked_at", "quantity")
    )
    daily_fees = fees.groupBy("account", day_of("booked_at").alias("fee_date")).agg(
        F.sum("quantity").alias("earned")
    )
    next_fee_date = lead("fee_date").over(
        Window.partitionBy("account").orderBy("fee_date")
    )
    income = when(col("income_date") == col("fee_date"), col("earned")).otherwise(0)
    account_window = Window.partitionBy("account").orderBy("income_date")
    return (
        daily_fees.withColumn("days", date_range(col("fee_date"), next_fee_date))
        .withColumn("income_date", explode("days"))
        .select(
            "account",
            "income_date",
            income.alias("income"),
            F.sum(income)
            .over(account_window.rowsBetween(-6, Window.currentRow))
            .alias("income_7d"),
            F.sum(income).over(account_window).alias("income_to_date"),
        )
    )


def aggregate_funding_by_period(
    fees: DataFrame, desk: Desk = DEFAULT_DESK
) -> DataFrame:
    """Aggregate funding fees per account and close-to-close day, separating fees booked exactly at the period start."""
    period_start = close_at_or_before(col("booked_at"), desk.close_hour)
    is_after_start = col("booked_at") > col("period_start")
    return (
        fees.filter(all_not_null("booked_at"))
        .withColumn("period_start", period_start)
        .groupBy("period_start", "account")
        .agg(
            count_if(is_after_start).alias("fees"),
            decimal_sum(when(is_after_start, col("quantity"))).alias("income"),
            decimal_sum(when(~is_after_start, col("quantity"))).alias("on_boundary"),
        )
    )


def _pad_with_empty_run_rows(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a null placeholder row per run so that runs with no data still appear in aggregations."""
    return df.unionByName(runs.select("run_id"), allowMissingColumns=True)
