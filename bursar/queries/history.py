"""Queries over the daily gap history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.jobs.daily_close import close_day
from bursar.jobs.history import StoredHistory, export_history, rebuild_month
from bursar.operators import history
from bursar.operators.breaks import get_extreme_candidates, watch_list
from bursar.operators.runs import get_latest_request
from bursar.plans.small import pin
from bursar.queries.definitions import CELLS, HOLDINGS, MOVES, POSITIONS
from bursar.session import new_scratch_dir


def _build_history_upsert_sql(run_filter: str) -> str:
    return f"""WITH {POSITIONS}, {HOLDINGS}, {CELLS},
offers AS (
    SELECT run_id, t1::DATE AS history_date, asset, max(gap) AS diff_native
    FROM dated_requests JOIN holdings ON epoch = epoch_t WHERE {run_filter} GROUP BY ALL),
openers AS (SELECT min(run_id) AS run_id FROM offers ANTI JOIN known_dates USING (history_date) GROUP BY history_date),
accepted AS (
    SELECT asset, history_date, arg_max(diff_native, run_id) AS diff_native FROM offers o
    WHERE asset IN (SELECT asset FROM cells)
       OR run_id >= (SELECT min(run_id) FROM offers e JOIN openers USING (run_id) WHERE e.asset = o.asset)
    GROUP BY ALL)
SELECT asset, history_date, coalesce(a.diff_native, c.diff_native) AS diff_native
FROM cells c FULL JOIN accepted a USING (asset, history_date)
WHERE coalesce(a.diff_native, c.diff_native) IS NOT NULL"""


def history_upsert(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert all runs into the stored history and return its non-null cells."""
    stored_history = StoredHistory(Books.at(spark, inputs), new_scratch_dir(spark))
    stored_history.update()
    return stored_history.cells()


HISTORY_UPSERT_SQL = _build_history_upsert_sql("true")


def history_append_date(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert only the runs for dates not yet in the history and return its non-null cells."""
    books = Books.at(spark, inputs)
    runs_df = books.dated_requests.filter(history.is_new_date(books.history))
    return history.get_non_null_cells(
        history.upsert_history(
            books.history, books.compared_holdings, runs_df, books.desk
        )
    )


HISTORY_APPEND_DATE_SQL = _build_history_upsert_sql(
    "t1::DATE NOT IN (FROM known_dates)"
)


def history_update_date(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert only the runs for dates already in the history and return its non-null cells."""
    books = Books.at(spark, inputs)
    runs_df = books.dated_requests.filter(~history.is_new_date(books.history))
    return history.get_non_null_cells(
        history.upsert_history(
            books.history, books.compared_holdings, runs_df, books.desk
        )
    )


HISTORY_UPDATE_DATE_SQL = _build_history_upsert_sql("t1::DATE IN (FROM known_dates)")


def history_csv_roundtrip(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Export the wide history to CSV, read it back and return it in long format."""
    return export_history(Books.at(spark, inputs).history, new_scratch_dir(spark))


HISTORY_CSV_ROUNDTRIP_SQL = f"WITH {CELLS} SELECT * FROM cells"


def history_wide(
    spark: SparkSession, inputs: Inputs, year: int = 2025, month: int = 3
) -> DataFrame:
    """Rebuild one month of history from each day's last snapshot and export it with one column per day."""
    return rebuild_month(Books.at(spark, inputs), new_scratch_dir(spark), year, month)


_MARCH = ", ".join(
    f"max(gap) FILTER (day(closed_on) = {day}) AS diff_native_202503{day:02d}"
    for day in range(1, 32)
)

HISTORY_WIDE_SQL = f"""WITH {POSITIONS}, {HOLDINGS},
closes AS (SELECT snapshot_ts::DATE AS closed_on, max(epoch) AS epoch FROM calendar GROUP BY ALL)
SELECT asset, {_MARCH} FROM holdings JOIN closes USING (epoch)
WHERE closed_on BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY asset"""


def recent_break_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the gaps of the latest run's watch list assets on the last 20 dates, including that run's date."""
    books = Books.at(spark, inputs)
    books.requests = pin(get_latest_request(books.requests))
    upsert_config = replace(books.desk, admit_new_assets=True)
    updated_history_df = history.upsert_history(
        books.history, books.compared_holdings, books.runs, upsert_config
    )
    watch_list_df = watch_list(
        get_extreme_candidates(books.moves, books.desk), books.desk
    )
    return history.get_recent_history(
        updated_history_df, watch_list_df, books.desk.history_length
    )


RECENT_BREAK_HISTORY_SQL = f"""WITH {POSITIONS},
runs AS (SELECT * FROM dated_requests WHERE complete AND run_id = (SELECT max(run_id) FROM recon_runs)),
{MOVES}, {CELLS},
dates AS (SELECT history_date FROM known_dates UNION SELECT t1::DATE FROM runs ORDER BY 1 DESC LIMIT 20),
wanted AS (SELECT asset, unnest((SELECT list(history_date) FROM dates)) AS history_date FROM watched),
newest AS (
    SELECT asset, t1::DATE AS history_date, max(gap) AS gap FROM runs JOIN holdings ON epoch = epoch_t GROUP BY ALL)
SELECT asset, history_date, coalesce(gap, diff_native) AS diff_native
FROM wanted LEFT JOIN newest USING (asset, history_date) LEFT JOIN cells USING (asset, history_date)"""


def daily_close_run(
    spark: SparkSession, inputs: Inputs, day: date = date(2025, 3, 31)
) -> DataFrame:
    """Run the daily close against the previous day, write its reports and return the history CSV in long format."""
    return history.to_long(
        close_day(Books.at(spark, inputs), new_scratch_dir(spark), day)["history"]
    )


DAILY_CLOSE_RUN_SQL = f"""WITH {POSITIONS}, {HOLDINGS}, {CELLS},
offers AS (
    SELECT asset, snapshot_ts::DATE AS history_date, max(gap) AS gap FROM holdings
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM pos WHERE snapshot_ts <= TIMESTAMP '2025-03-31 22:00:00')
    GROUP BY ALL),
assets AS (SELECT asset FROM cells UNION SELECT asset FROM offers ANTI JOIN known_dates USING (history_date)),
dates AS (SELECT history_date FROM known_dates UNION SELECT history_date FROM offers),
wanted AS (SELECT asset, unnest((SELECT list(history_date) FROM dates)) AS history_date FROM assets)
SELECT asset, history_date, coalesce(gap, diff_native) AS diff_native
FROM wanted LEFT JOIN offers USING (asset, history_date) LEFT JOIN cells USING (asset, history_date)"""
