"""Queries over the ledger and the USDT statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.jobs.statement import write_daily_statement
from bursar.operators import ledger, statement
from bursar.queries.definitions import DIRECTION, MOVEMENTS, POSITIONS, QUOTES
from bursar.session import new_scratch_dir


def ledger_running_balances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the running balance per account and asset after each ledger entry."""
    return ledger.compute_running_balances(Books.at(spark, inputs).ledger)


LEDGER_RUNNING_BALANCES_SQL = """
SELECT mutation_id, account, asset, booked_at, quantity,
       CASE WHEN quantity IS NOT NULL
            THEN sum(quantity) OVER (PARTITION BY account, asset ORDER BY booked_at, mutation_id) END AS balance
FROM ledger_mutations WHERE account IS NOT NULL AND asset IS NOT NULL AND booked_at IS NOT NULL"""


def ledger_position_tieout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find balance changes between an account's consecutive snapshots that do not reconcile to the ledger."""
    books = Books.at(spark, inputs)
    return ledger.reconcile_positions_to_ledger(books.positions, books.ledger)


LEDGER_POSITION_TIEOUT_SQL = f"""WITH {POSITIONS},
balances AS (
    SELECT account, asset, epoch, c.snapshot_ts AS t1, max(current_quantity) AS balance
    FROM pos JOIN calendar c USING (epoch)
    WHERE account IS NOT NULL AND asset IS NOT NULL AND current_quantity IS NOT NULL AND c.snapshot_ts IS NOT NULL
    GROUP BY ALL),
changes AS (
    SELECT *, lag(epoch) OVER w AS previous_epoch, lag(t1) OVER w AS t0, balance - lag(balance) OVER w AS balance_change
    FROM balances WINDOW w AS (PARTITION BY account, asset ORDER BY epoch)),
compared AS (
    SELECT c.account, c.asset, epoch, previous_epoch, balance_change, coalesce(sum(quantity), 0)::DOUBLE AS booked
    FROM changes c LEFT JOIN ledger_mutations m
      ON m.account = c.account AND m.asset = c.asset AND booked_at > t0 AND booked_at <= t1
    GROUP BY ALL)
SELECT *, balance_change - booked AS residual FROM compared WHERE abs(balance_change - booked) > 0.000001"""


def rfq_ledger_match(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile executed quotes and booked trades in both directions, returning a match status per RFQ."""
    books = Books.at(spark, inputs)
    return ledger.match_quotes(books.quotes, books.ledger)


RFQ_LEDGER_MATCH_SQL = f"""WITH {QUOTES},
executed AS (
    SELECT rfq_id, true AS was_executed, base_asset, {DIRECTION} * quantity AS expected
    FROM quotes WHERE accepted_at IS NOT NULL AND executed_at IS NOT NULL),
compared AS (
    SELECT rfq_id, was_executed, base_asset, expected, count(mutation_id) AS bookings,
           coalesce(sum(quantity), 0)::DOUBLE AS booked, bool_or(asset IS DISTINCT FROM base_asset) AS other_asset
    FROM executed FULL JOIN (FROM ledger_mutations WHERE sub_type = 'TRADE' AND rfq_id IS NOT NULL) USING (rfq_id)
    GROUP BY 1, 2, 3, 4)
SELECT rfq_id, bookings, expected, booked,
       CASE WHEN was_executed IS NULL THEN 'not_executed' WHEN bookings = 0 THEN 'not_booked'
            WHEN expected IS NULL OR base_asset IS NULL THEN 'unreadable' WHEN other_asset THEN 'wrong_asset'
            WHEN abs(booked - expected) > 0.000001 THEN 'wrong_amount' ELSE 'matched' END AS status
FROM compared"""


def transfer_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group accounts into connected components of the transfer graph, with each group's net USDT gap."""
    books = Books.at(spark, inputs)
    return ledger.transfer_groups(books.ledger, books.positions, books.desk)


TRANSFER_GROUPS_SQL = f"""WITH RECURSIVE {POSITIONS},
links AS (
    SELECT DISTINCT unnest([account, counter_account]) AS here, unnest([counter_account, account]) AS there
    FROM ledger_mutations WHERE sub_type = 'TRANSFER' AND account <> counter_account),
reach(account, other) AS (
    SELECT here, here FROM links UNION SELECT account, there FROM reach JOIN links ON here = other),
members AS (SELECT account, min(other) AS group_name FROM reach GROUP BY account),
gaps AS (
    SELECT account, coalesce(sum(current_quantity), 0) - coalesce(sum(global_desired_quantity), 0) AS gap
    FROM pos WHERE asset = 'USDT' AND epoch = (SELECT max(epoch) FROM pos) GROUP BY account)
SELECT account, group_name, count(*) OVER w AS group_size, coalesce(sum(gap) OVER w, 0) AS group_gap
FROM members LEFT JOIN gaps USING (account) WINDOW w AS (PARTITION BY group_name)"""


def running_balance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the running USDT balance after each statement line, in file order."""
    return statement.running_balance(Books.at(spark, inputs).statement_lines)


RUNNING_BALANCE_SQL = f"""WITH {MOVEMENTS}
SELECT *, CASE WHEN usdt IS NOT NULL THEN sum(usdt) OVER (ORDER BY seq) END AS balance FROM movements"""


def usdt_daily_statement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate the statement and aggregate it into daily inflow, outflow and closing balance."""
    return write_daily_statement(
        Books.at(spark, inputs).statement_lines, new_scratch_dir(spark)
    )


USDT_DAILY_STATEMENT_SQL = f"""WITH {MOVEMENTS},
readable AS (
    SELECT moved_at::DATE AS statement_date, usdt FROM movements WHERE moved_at IS NOT NULL AND usdt IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(statement_date), max(statement_date), INTERVAL 1 DAY))::DATE AS statement_date
    FROM readable)
SELECT statement_date, count(usdt) AS movements, coalesce(sum(usdt) FILTER (usdt > 0), 0) AS inflow,
       coalesce(sum(usdt) FILTER (usdt < 0), 0) AS outflow,
       sum(sum(usdt)) OVER (ORDER BY statement_date) AS closing_balance
FROM days LEFT JOIN readable USING (statement_date) GROUP BY statement_date"""


def usdt_statement_match(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match statement lines one-to-one with USDT ledger entries and return the unmatched rows from both sides."""
    books = Books.at(spark, inputs)
    return statement.unmatched_movements(
        statement.parse_lines(books.statement_lines), books.ledger, books.desk
    )


USDT_STATEMENT_MATCH_SQL = f"""WITH {MOVEMENTS},
entries AS (
    SELECT 'statement' AS origin, seq AS row_id, moved_at, usdt::VARCHAR::DECIMAL(38, 6) AS amount FROM movements
    UNION ALL SELECT 'ledger', mutation_id, booked_at, round(quantity, 6) FROM ledger_mutations WHERE asset = 'USDT'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY origin, moved_at, amount ORDER BY row_id) AS n FROM entries)
SELECT origin, row_id, moved_at, amount::DOUBLE AS amount FROM numbered a
WHERE NOT EXISTS (
    FROM numbered b WHERE b.origin <> a.origin AND b.moved_at = a.moved_at AND b.amount = a.amount AND b.n = a.n)"""
