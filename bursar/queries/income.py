"""Queries over house account income and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bursar.books import Books, Inputs
from bursar.operators import income
from bursar.operators.runs import run_ends
from bursar.queries.definitions import FEES, POSITIONS, QUOTES, RUNS, STABLE_ASSETS

_TRADED = f"""{RUNS}, {QUOTES},
traded AS (SELECT run_id, q.* FROM runs JOIN quotes q ON executed_at BETWEEN t0 AND t1 WHERE accepted_at IS NOT NULL)"""

_INCOME = f"""{_TRADED}, {FEES},
surpluses AS (
    SELECT epoch, coalesce(sum(nominal_difference) FILTER (account = 'SI'), 0) AS si,
           coalesce(sum(nominal_difference) FILTER (account = 'SI' AND asset = 'USDT'), 0) AS cash,
           coalesce(sum(nominal_pending) FILTER (account = 'SI' AND asset = 'USDT'), 0) AS pending,
           coalesce(sum(nominal_difference) FILTER (account = 'YIELD_FARM'), 0) AS farm
    FROM pos GROUP BY epoch),
income AS (
    SELECT run_id, a.si - b.si AS si_profit, a.cash + a.pending - b.cash AS si_usdt_move,
           a.farm - b.farm AS yield_farm_move,
           (SELECT coalesce(sum(quote_quantity), 0) FROM traded WHERE traded.run_id = runs.run_id) AS traded_volume,
           (SELECT coalesce(sum(quantity), 0)::DOUBLE FROM fees WHERE booked_at > t0 AND booked_at < t1)
               AS funding_income
    FROM runs JOIN surpluses a ON a.epoch = epoch_t JOIN surpluses b ON b.epoch = epoch_t_1)"""

_BALANCES = f"""
balances AS (
    SELECT epoch, fx,
           max(current_quantity) FILTER (account = 'BANK' AND asset = 'EUR')
           - CASE WHEN count(*) FILTER (account = 'CLIENT' AND asset = 'EUR') > 0
                  THEN max(desired_quantity) FILTER (account = 'CLIENT' AND asset = 'EUR')
                  ELSE max(desired_quantity) FILTER (account = 'CLIENT_CUSTODY' AND asset = 'EUR') END AS bank_surplus,
           sum(coalesce(nominal_difference, 0)) FILTER (account = 'SI' AND asset IN {STABLE_ASSETS}) AS si_balance,
           sum(coalesce(nominal_difference, 0)) FILTER (account = 'YIELD_FARM' AND asset IN {STABLE_ASSETS})
               AS yield_farm_balance
    FROM pos JOIN calendar USING (epoch) GROUP BY epoch, fx)"""

_CONVERTED = ", ".join(
    f"{name} / fx AS {name}_converted" for name in income.BALANCE_COLUMNS
)


def income_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize trading and yield farm account income, traded volume and funding fees per run."""
    books = _load_books_with_totals(spark, inputs)
    return income.income_summary(
        books.account_totals, books.run_quotes, books.run_ledger, books.runs, books.desk
    )


INCOME_SUMMARY_SQL = f"WITH {_INCOME} SELECT * FROM income"


def si_profit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the change in the trading account's surplus value per run."""
    return _compute_account_moves(spark, inputs).select("run_id", "si_profit")


SI_PROFIT_SQL = f"WITH {_INCOME} SELECT run_id, si_profit FROM income"


def si_usdt_move(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the change in the trading account's USDT surplus per run, including amounts pending at the run's end."""
    return _compute_account_moves(spark, inputs).select("run_id", "si_usdt_move")


SI_USDT_MOVE_SQL = f"WITH {_INCOME} SELECT run_id, si_usdt_move FROM income"


def yield_farm_value_move(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the change in the yield farm account's surplus value per run."""
    return _compute_account_moves(spark, inputs).select("run_id", "yield_farm_move")


YIELD_FARM_VALUE_MOVE_SQL = f"WITH {_INCOME} SELECT run_id, yield_farm_move FROM income"


def executed_rfqs_in_window(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the quotes executed within each run's time window."""
    books = Books.at(spark, inputs)
    return income.get_executed_quotes_in_window(books.run_quotes, books.runs)


EXECUTED_RFQS_IN_WINDOW_SQL = f"WITH {_TRADED} SELECT * FROM traded"


def traded_volume(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the total executed volume per run."""
    books = Books.at(spark, inputs)
    return income.traded_volume(books.run_quotes, books.runs)


TRADED_VOLUME_SQL = f"WITH {_INCOME} SELECT run_id, traded_volume FROM income"


def traded_volume_estimate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the executed volume and estimated trading income per run and asset."""
    books = Books.at(spark, inputs)
    return income.estimate_trading_income(books.run_quotes, books.runs, books.desk)


TRADED_VOLUME_ESTIMATE_SQL = f"""WITH {_TRADED}
SELECT *, 0.008 * volume AS income_low, 0.01 * volume AS income_high
FROM (
    SELECT run_id, base_asset, count(*) AS quotes, coalesce(sum(quote_quantity), 0) AS volume
    FROM traded GROUP BY ALL)"""


def funding_fees_in_window(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the funding fees booked within each run's time window."""
    books = Books.at(spark, inputs)
    return income.funding_fees_in_window(books.run_ledger, books.runs, books.desk)


FUNDING_FEES_IN_WINDOW_SQL = f"""WITH {RUNS}, {FEES}
SELECT run_id, mutation_id, booked_at, account, quantity FROM runs JOIN fees ON booked_at > t0 AND booked_at < t1"""


def funding_income(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the total funding fees per run."""
    books = Books.at(spark, inputs)
    return income.funding_income(books.run_ledger, books.runs, books.desk)


FUNDING_INCOME_SQL = f"WITH {_INCOME} SELECT run_id, funding_income FROM income"


def funding_income_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each account's daily funding income with a 7-day rolling sum and a running total."""
    books = Books.at(spark, inputs)
    return income.funding_income_trend(books.ledger, books.desk)


FUNDING_INCOME_TREND_SQL = f"""WITH {FEES},
daily AS (
    SELECT account, booked_at::DATE AS income_date, sum(quantity) AS earned FROM fees
    WHERE account IS NOT NULL AND booked_at IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL),
days AS (
    SELECT account, unnest(generate_series(min(income_date), max(income_date), INTERVAL 1 DAY))::DATE AS income_date
    FROM daily GROUP BY account)
SELECT account, income_date, coalesce(earned, 0) AS income,
       sum(coalesce(earned, 0)) OVER (PARTITION BY account ORDER BY income_date ROWS 6 PRECEDING) AS income_7d,
       sum(coalesce(earned, 0)) OVER (PARTITION BY account ORDER BY income_date) AS income_to_date
FROM days LEFT JOIN daily USING (account, income_date)"""


def stable_balance_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the bank surplus and house account stable balances per snapshot, before and after FX conversion."""
    books = Books.at(spark, inputs)
    return income.convert_balances(income.account_totals(books.positions, books.desk))


STABLE_BALANCE_REPORT_SQL = (
    f"WITH {POSITIONS}, {_BALANCES} SELECT *, {_CONVERTED} FROM balances"
)


def bank_surplus(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the EUR bank balance net of client liabilities per snapshot."""
    return stable_balance_report(spark, inputs).select("epoch", "bank_surplus")


BANK_SURPLUS_SQL = (
    f"WITH {POSITIONS}, {_BALANCES} SELECT epoch, bank_surplus FROM balances"
)


def stable_account_balances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stable asset surplus of the trading and yield farm accounts per snapshot."""
    return stable_balance_report(spark, inputs).select(
        "epoch", "si_balance", "yield_farm_balance"
    )


STABLE_ACCOUNT_BALANCES_SQL = f"""
WITH {POSITIONS}, {_BALANCES} SELECT epoch, si_balance, yield_farm_balance FROM balances"""


def fx_converted_balances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each run's opening and closing stable balances, each converted at its own snapshot's FX rate."""
    books = _load_books_with_totals(spark, inputs)
    balances_df = income.convert_balances(books.account_totals)
    converted_columns = (f"{name}_converted" for name in income.BALANCE_COLUMNS)
    run_balances_df = run_ends(books.runs).join(balances_df, "epoch")
    return run_balances_df.select(
        "run_id", col("end").alias("run_end"), "epoch", *converted_columns
    )


FX_CONVERTED_BALANCES_SQL = f"""WITH {RUNS}, {_BALANCES}
SELECT run_id, 't' AS run_end, epoch, {_CONVERTED} FROM runs JOIN balances ON epoch = epoch_t
UNION ALL SELECT run_id, 't_1', epoch, {_CONVERTED} FROM runs JOIN balances ON epoch = epoch_t_1"""


def account_income_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate each run's income by account and asset class, with subtotals and a desk-level total."""
    books = Books.at(spark, inputs)
    return income.account_income_rollup(
        books.compared_positions, books.runs, books.desk
    )


ACCOUNT_INCOME_ROLLUP_SQL = f"""WITH {RUNS},
classed AS (
    SELECT run_id, account, if(asset IN {STABLE_ASSETS}, 'stable', 'crypto') AS kind,
           if(epoch = epoch_t, coalesce(nominal_difference, 0), 0) AS later,
           if(epoch = epoch_t_1, coalesce(nominal_difference, 0), 0) AS earlier
    FROM runs JOIN pos ON epoch IN (epoch_t, epoch_t_1) WHERE account IS NOT NULL)
SELECT run_id, account, coalesce(kind, 'all') AS asset_class, sum(later) AS balance_t, sum(earlier) AS balance_t_1,
       sum(later) - sum(earlier) AS income
FROM classed GROUP BY run_id, CUBE (account, kind)"""


def _load_books_with_totals(spark: SparkSession, inputs: Inputs) -> Books:
    """Load Books with the account totals as the calendar, so runs and totals share one scan of the positions."""
    books = Books.at(spark, inputs)
    books.calendar = books.account_totals
    return books


def _compute_account_moves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    books = _load_books_with_totals(spark, inputs)
    return income.compute_account_moves(books.account_totals, books.runs, books.desk)
