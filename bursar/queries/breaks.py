"""Queries that detect, rank, age and explain reconciliation breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.functions.assets import is_stable
from bursar.jobs.reconciliation import reconcile
from bursar.operators import breaks, levels
from bursar.operators.break_cases import explain_cases, get_search_periods
from bursar.operators.explanations import explain_breaks
from bursar.queries.definitions import (
    HOLDINGS,
    MOVES,
    PAIRS,
    POSITIONS,
    RUNS,
    STABLE_ASSETS,
)
from bursar.session import new_scratch_dir


def reconciliation_run(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the full reconciliation job for every requested snapshot pair and return the watch list."""
    return reconcile(
        Books.at(spark, inputs), new_scratch_dir(spark), export_history=False
    )["watch_list"]


RECONCILIATION_RUN_SQL = f"WITH {RUNS}, {MOVES} SELECT * FROM watched"


def unexplained_break_assets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the assets on each run's watch list without running the full reconciliation job."""
    books = Books.at(spark, inputs)
    return breaks.watch_list(
        breaks.get_extreme_candidates(books.moves, books.desk), books.desk
    ).select("run_id", "asset")


UNEXPLAINED_BREAK_ASSETS_SQL = f"WITH {RUNS}, {MOVES} SELECT run_id, asset FROM watched"


def delta_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return crypto holding pairs whose gap changed by more than the threshold, before netting reward flows."""
    books = Books.at(spark, inputs)
    books.compared_holdings = books.compared_holdings.filter(~is_stable(books.desk))
    breaks_df = breaks.filter_delta_breaks(books.pairs, books.desk.break_threshold)
    return breaks_df.select(
        "run_id",
        "asset",
        "snapshot_ts",
        "diff_native_t",
        "diff_native_t_1",
        "price_t",
        "delta_native",
        "delta_nominal",
    )


DELTA_BREAKS_SQL = f"""WITH {RUNS}, {PAIRS}
SELECT run_id, asset, snapshot_ts, d1 AS diff_native_t, d0 AS diff_native_t_1, p1 AS price_t, d1 - d0 AS delta_native,
       (d1 - d0) * p1 AS delta_nominal
FROM pairs WHERE kind = 'crypto' AND abs((d1 - d0) * p1) > 2000"""


def rank_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each run's crypto breaks by absolute nominal value, before netting reward flows."""
    return breaks.rank_breaks(
        delta_breaks(spark, inputs).select("run_id", "asset", "delta_nominal"),
        "delta_nominal",
    )


RANK_BREAKS_SQL = f"""
SELECT run_id, asset, delta_nominal, rank() OVER (PARTITION BY run_id ORDER BY abs(delta_nominal) DESC) AS break_rank
FROM ({DELTA_BREAKS_SQL})"""


def threshold_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return ranked breaks for all assets, including stable assets, before netting reward flows."""
    books = Books.at(spark, inputs)
    return breaks.threshold_breaks(books.pairs, books.desk.break_threshold)


THRESHOLD_BREAKS_SQL = f"""WITH {RUNS}, {PAIRS}
SELECT run_id, asset, snapshot_ts, d1 AS diff_native_t, d0 AS diff_native_t_1, d1 - d0 AS break_native,
       (d1 - d0) * p1 AS break_nominal, rank() OVER (PARTITION BY run_id ORDER BY abs((d1 - d0) * p1) DESC)
           AS break_rank
FROM pairs WHERE abs((d1 - d0) * p1) > 2000"""


def flow_adjusted_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the break report: crypto breaks net of known reward flows, ranked by unexplained amount."""
    return breaks.build_break_report(Books.at(spark, inputs).break_candidates)


FLOW_ADJUSTED_BREAKS_SQL = f"""WITH {RUNS}, {MOVES}
SELECT run_id, asset, snapshot_ts, d1 AS position_t, d0 AS position_t_1, d1 - d0 AS delta_native, delta_nominal,
       in_out_flow, d1 - d0 - in_out_flow AS breaks_native, breaks_nominal,
       rank() OVER (PARTITION BY run_id ORDER BY abs(breaks_nominal) DESC) AS break_rank
FROM moves WHERE abs(delta_nominal) > 2000"""


def unflagged_flow_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return large expected reward flows that are not reflected in the balances."""
    books = Books.at(spark, inputs)
    return breaks.unflagged_flow_breaks(books.moves, books.desk)


UNFLAGGED_FLOW_BREAKS_SQL = f"""WITH {RUNS}, {MOVES}
SELECT run_id, asset, delta_nominal, in_out_flow, breaks_nominal
FROM moves WHERE abs(delta_nominal) <= 2000 AND abs(breaks_nominal) > 2000"""


def break_threshold_sweep(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the breaks each run would raise across a range of thresholds."""
    books = Books.at(spark, inputs)
    return breaks.sweep_thresholds(books.moves, books.runs)


BREAK_THRESHOLD_SWEEP_SQL = f"""WITH {RUNS}, {MOVES}
SELECT s.run_id, threshold, count(asset) AS candidates,
       count(*) FILTER (abs(breaks_nominal) > threshold) AS unexplained,
       coalesce(sum(abs(breaks_nominal)) FILTER (abs(breaks_nominal) > threshold), 0) AS unexplained_value
FROM (SELECT run_id, unnest([500, 1000, 2000, 5000, 10000])::BIGINT AS threshold FROM runs) s
LEFT JOIN moves m ON m.run_id = s.run_id AND abs(delta_nominal) > threshold GROUP BY s.run_id, threshold"""


def break_account_drilldown(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each asset with a break, return the accounts whose balances changed and their share of the change."""
    books = Books.at(spark, inputs)
    return breaks.build_account_drilldown(
        books.compared_holdings, books.compared_positions, books.runs, books.desk
    )


BREAK_ACCOUNT_DRILLDOWN_SQL = f"""WITH {RUNS}, {PAIRS},
breaking AS (SELECT DISTINCT run_id, asset FROM pairs WHERE kind = 'crypto' AND abs((d1 - d0) * p1) > 2000),
own AS (
    SELECT epoch, asset, account, coalesce(sum(current_quantity), 0) - coalesce(sum(global_desired_quantity), 0) AS gap
    FROM pos GROUP BY ALL),
changes AS (
    SELECT run_id, asset, account, sum(if(epoch = epoch_t, gap, 0)) - sum(if(epoch = epoch_t_1, gap, 0))
        AS change_native
    FROM breaking JOIN runs USING (run_id) JOIN own USING (asset) WHERE epoch IN (epoch_t, epoch_t_1) GROUP BY ALL)
SELECT *, abs(change_native) / sum(abs(change_native)) OVER (PARTITION BY run_id, asset) AS share
FROM changes WHERE change_native <> 0"""


def gap_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each sequence of consecutive snapshots in which an asset's gap value exceeded the threshold."""
    books = Books.at(spark, inputs)
    return levels.gap_episodes(books.levels, books.positions, books.desk)


GAP_EPISODES_SQL = f"""WITH {POSITIONS}, {HOLDINGS},
wide_open AS (
    SELECT asset, epoch, abs(gap * price) AS worth,
           place - row_number() OVER (PARTITION BY asset ORDER BY epoch) AS stretch
    FROM levels JOIN calendar USING (epoch) WHERE abs(gap * price) > 2000)
SELECT asset, min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(*) AS snapshots, max(worth) AS peak_value,
       max(epoch) = (SELECT max(epoch) FROM pos) AS still_open
FROM wide_open GROUP BY asset, stretch"""


def break_reversals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each above-threshold change in a crypto asset's gap and the snapshot where it reversed, if any."""
    books = Books.at(spark, inputs)
    return levels.break_reversals(books.levels, books.desk)


BREAK_REVERSALS_SQL = f"""WITH {POSITIONS}, {HOLDINGS},
jumps AS (SELECT * FROM steps WHERE asset NOT IN {STABLE_ASSETS} AND abs((gap - d0) * price) > 2000)
SELECT j.asset, j.epoch, (j.gap - j.d0) * j.price AS break_nominal, min(s.epoch) AS cleared_epoch,
       min(s.step - j.step) AS snapshots_to_clear
FROM jumps j LEFT JOIN steps s ON s.asset = j.asset AND s.epoch > j.epoch AND abs((s.gap - j.d0) * j.price) <= 2000
GROUP BY ALL"""


def break_explanation_search(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match each unexplained break to one or two nearby movements or rewards that would account for it."""
    books = Books.at(spark, inputs)
    candidates_df = breaks.get_extreme_candidates(books.moves, books.desk)
    return explain_breaks(
        candidates_df, books.ledger, books.rewards, books.runs, desk=books.desk
    )


def break_case_explanations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the fewest movements or reward days that account for each break reported by a custodian or venue."""
    books = Books.at(spark, inputs)
    cases_df = books.tables.read("break_cases")
    return explain_cases(
        cases_df,
        books.ledger_during(get_search_periods(cases_df)),
        books.rewards,
        desk=books.desk,
    )
