"""Queries that fetch, validate, reconcile and compare snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bursar.books import Books, Inputs
from bursar.functions.assets import most_specific_segment
from bursar.jobs.reconciled import store_reconciled
from bursar.operators import comparison, holdings, quality, runs, snapshots, ticks
from bursar.plans.small import broadcast_if_small, pin
from bursar.queries.definitions import (
    HOLDINGS,
    PAIRS,
    POSITIONS,
    RUNS,
    STABLE_ASSETS,
    TICKS,
)
from bursar.session import new_scratch_dir

_PAIR = ("held_at", "diff_native_t", "diff_native_t_1", "price_t", "price_t_1")


def snapshot_at_epoch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the snapshot at the latest run's target epoch, with a dense rank ordered by asset."""
    books = Books.at(spark, inputs)
    latest_epochs = [
        row.epoch_t for row in runs.get_latest_request(books.requests).collect()
    ]
    return snapshots.snapshot_at_epoch(
        books.positions_at(latest_epochs), max(latest_epochs, default=None)
    )


SNAPSHOT_AT_EPOCH_SQL = f"""WITH {POSITIONS}
SELECT *, dense_rank() OVER (ORDER BY asset NULLS FIRST) AS asset_order
FROM pos WHERE epoch = (SELECT arg_max(epoch_t, run_id) FROM recon_runs)"""


def snapshot_as_of(
    spark: SparkSession, inputs: Inputs, day: date | None = None
) -> DataFrame:
    """Return the latest snapshot rows as of the daily close for `day`, or for every day if omitted."""
    books = Books.at(spark, inputs)
    if day is None:
        positions_df = (
            books.positions_at(books.closes.epochs())
            if books.index
            else books.positions
        )
        return snapshots.get_daily_snapshots(positions_df, books.desk)
    return books.positions_at_closes(books.closes.of(day)).select(
        lit(day).alias("as_of_date"), "*"
    )


SNAPSHOT_AS_OF_SQL = f"""WITH {POSITIONS},
days AS (
    SELECT unnest(generate_series(min(snapshot_ts)::DATE, max(snapshot_ts)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM pos),
picks AS (
    SELECT midnight::DATE AS as_of_date, max(snapshot_ts) AS snapshot_ts
    FROM days JOIN (SELECT DISTINCT snapshot_ts FROM pos) ON snapshot_ts <= midnight + INTERVAL 22 HOUR GROUP BY ALL)
SELECT as_of_date, pos.* FROM picks JOIN pos USING (snapshot_ts)"""


def epoch_fx_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each snapshot's timestamp, previous epoch and FX rate, with a status explaining any unusable rate."""
    books = Books.at(spark, inputs)
    calendar_df = runs.with_previous_epoch(
        runs.build_snapshot_calendar(books.positions, books.desk)
    )
    return calendar_df.select(
        "epoch", "snapshot_ts", "previous_epoch", "fx", "fx_status"
    )


EPOCH_FX_RATES_SQL = f"WITH {POSITIONS} SELECT epoch, snapshot_ts, previous_epoch, fx, fx_status FROM calendar"


def reconcile_assets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each holding's balance and gap in native units and nominal value, before corrections."""
    return holdings.reconcile_assets(Books.at(spark, inputs).positions)


RECONCILE_ASSETS_SQL = f"""WITH {POSITIONS}, {HOLDINGS}
SELECT epoch, snapshot_ts, asset, price, held AS current_quantity, held * price AS current_nominal,
       computed_gap AS diff_native, computed_gap * price AS diff_nominal
FROM computed"""


def corrected_snapshots(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile and correct all snapshots, write them to a table, and return that table."""
    return store_reconciled(Books.at(spark, inputs), new_scratch_dir(spark)).drop(
        "computed_gap"
    )


_CORRECTED = """epoch, holdings.snapshot_ts, asset, price, held AS current_quantity, held * price AS current_nominal,
       gap AS diff_native, computed_gap * price AS diff_nominal, comments"""

CORRECTED_SNAPSHOTS_SQL = (
    f"WITH {POSITIONS}, {HOLDINGS} SELECT {_CORRECTED} FROM holdings"
)


def corrected_snapshot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join each corrected holding to its epoch's timestamp and FX rate."""
    books = Books.at(spark, inputs)
    epochs_df = runs.build_snapshot_calendar(books.positions, books.desk).selectExpr(
        "epoch", "snapshot_ts AS epoch_ts", "fx"
    )
    return books.holdings.join(broadcast_if_small(pin(epochs_df)), "epoch")


CORRECTED_SNAPSHOT_SQL = f"""WITH {POSITIONS}, {HOLDINGS}
SELECT {_CORRECTED}, calendar.snapshot_ts AS epoch_ts, fx FROM holdings JOIN calendar USING (epoch)"""


def split_asset_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explode each corrected holding into one row per segment it belongs to."""
    books = Books.at(spark, inputs)
    segments_df = holdings.explode_segments(books.holdings, books.desk)
    return segments_df.select("segment", *holdings.HOLDING_KEY, "diff_native")


SPLIT_ASSET_SEGMENTS_SQL = f"""WITH {POSITIONS}, {HOLDINGS},
shown AS (SELECT epoch, snapshot_ts, asset, price, gap AS diff_native FROM holdings)
SELECT 'crypto' AS segment, * FROM shown WHERE asset NOT IN {STABLE_ASSETS}
UNION ALL SELECT 'stable', * FROM shown WHERE asset IN {STABLE_ASSETS}
UNION ALL SELECT 'usd_stable', * FROM shown WHERE asset IN {STABLE_ASSETS} AND asset <> 'EUR'
UNION ALL SELECT 'eur_stable', * FROM shown WHERE asset = 'EUR'"""


def aligned_snapshots(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join each run's two snapshots, adding the segment and gap change for each pair of holdings."""
    books = Books.at(spark, inputs)
    segment_col = most_specific_segment(books.desk).alias("segment")
    return books.pairs.all().select(
        "run_id", "asset", segment_col, *_PAIR, "delta_native", "delta_nominal"
    )


ALIGNED_SNAPSHOTS_SQL = f"""WITH {RUNS}, {PAIRS}
SELECT run_id, asset, kind AS segment, held_at, d1 AS diff_native_t, d0 AS diff_native_t_1, p1 AS price_t,
       p0 AS price_t_1, d1 - d0 AS delta_native, (d1 - d0) * p1 AS delta_nominal
FROM pairs"""


def align_snapshots(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join every snapshot to the previous one, regardless of which reconciliation runs were requested."""
    books = Books.at(spark, inputs)
    books.requests = runs.build_consecutive_requests(books.positions)
    return (
        books.pairs.all()
        .withColumnRenamed("run_id", "epoch_t")
        .select("epoch_t", "asset", *_PAIR)
    )


ALIGN_SNAPSHOTS_SQL = f"""WITH {POSITIONS},
runs AS (SELECT epoch AS run_id, epoch AS epoch_t, previous_epoch AS epoch_t_1 FROM calendar WHERE place > 1), {PAIRS}
SELECT run_id AS epoch_t, asset, held_at, d1 AS diff_native_t, d0 AS diff_native_t_1, p1 AS price_t, p0 AS price_t_1
FROM pairs"""


def asset_entries_exits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find assets that are added, removed or no longer priced between a run's snapshots, with the affected value."""
    books = Books.at(spark, inputs)
    return comparison.find_entries_and_exits(
        books.compared_holdings, books.compared_positions, books.runs
    )


ASSET_ENTRIES_EXITS_SQL = f"""WITH {RUNS}, {PAIRS},
lone AS (
    SELECT run_id, asset, held_at, sum(v1 + v0) AS held_value, sum(d1 * p1 + d0 * p0) AS gap_value
    FROM pairs WHERE held_at <> 'both' GROUP BY ALL)
SELECT run_id, asset, if(held_at = 't', 'entered', 'left') AS direction, held_value, gap_value,
       EXISTS (SELECT 1 FROM pos WHERE pos.asset = lone.asset AND epoch = if(held_at = 't', epoch_t_1, epoch_t))
           AS only_unpriced
FROM lone JOIN runs USING (run_id)"""


def snapshot_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count data quality issues per snapshot that would cause reconciliation to drop, double-count or split rows."""
    return quality.compute_snapshot_quality(Books.at(spark, inputs).positions)


SNAPSHOT_QUALITY_REPORT_SQL = f"""WITH {POSITIONS},
present AS (SELECT DISTINCT epoch, account, asset FROM pos WHERE account IS NOT NULL AND asset IS NOT NULL),
split AS (SELECT epoch FROM pos WHERE asset IS NOT NULL GROUP BY epoch, asset HAVING count(DISTINCT price) > 1),
dropped AS (
    (SELECT c.epoch, account, asset FROM calendar c JOIN present p ON p.epoch = c.previous_epoch
     INTERSECT SELECT c.epoch, account, asset FROM calendar c JOIN present p ON p.epoch = c.next_epoch)
    EXCEPT SELECT * FROM present)
SELECT c.epoch, count(*) AS row_count,
       count(*) FILTER (p.snapshot_ts IS NULL OR account IS NULL OR asset IS NULL) AS missing_keys,
       count(*) FILTER (price IS NULL) AS unpriced,
       count(*) FILTER (p.snapshot_ts > c.snapshot_ts) AS late_rows,
       count(account || asset) - (SELECT count(*) FROM present WHERE present.epoch = c.epoch) AS surplus_rows,
       (SELECT count(*) FROM split WHERE split.epoch = c.epoch) AS split_assets,
       count(*) FILTER (abs(native_difference - (current_quantity - desired_quantity)) > 0.000001) AS inconsistent,
       (SELECT count(*) FROM dropped WHERE dropped.epoch = c.epoch) AS dropped_holdings
FROM pos p JOIN calendar c ON c.epoch = p.epoch GROUP BY c.epoch"""


def stale_snapshot_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find crypto asset prices that are unchanged for four or more consecutive snapshots."""
    books = Books.at(spark, inputs)
    return quality.find_stale_prices(books.positions, desk=books.desk)


STALE_SNAPSHOT_PRICES_SQL = f"""WITH {POSITIONS},
priced AS (
    SELECT asset, epoch, max(price) AS price FROM pos WHERE asset NOT IN {STABLE_ASSETS} AND price IS NOT NULL GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY epoch) AS step,
           row_number() OVER (PARTITION BY asset, price ORDER BY epoch) AS repetition
    FROM priced),
stretches AS (
    SELECT asset, price, min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(*) AS snapshots, max(step) AS step
    FROM numbered GROUP BY asset, price, numbered.step - repetition HAVING count(*) >= 4)
SELECT s.asset, first_epoch, last_epoch, snapshots, s.price, n.price AS next_price
FROM stretches s LEFT JOIN numbered n ON n.asset = s.asset AND n.step = s.step + 1"""


def snapshot_price_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each holding's price to the market price at snapshot time and compute value and gap misstatements."""
    books = Books.at(spark, inputs)
    fx_rates_df = runs.build_snapshot_calendar(
        books.positions.filter(col("asset") == books.desk.fx_asset), books.desk
    )
    return ticks.check_prices(
        holdings.reconcile_assets(books.positions), fx_rates_df, books.ticks, books.desk
    )


SNAPSHOT_PRICE_CHECK_SQL = f"""WITH {POSITIONS}, {HOLDINGS}, {TICKS},
quoted AS (SELECT pair, tick_at, max(tick_id) AS tick_id, arg_max(price, tick_id) AS quote FROM ticks GROUP BY ALL),
asked AS (
    SELECT computed.*, unnest([asset || '/USD', CASE WHEN fx IS NOT NULL THEN asset || '/EUR' END]) AS wanted,
           unnest([1, fx]) AS rate
    FROM computed JOIN calendar USING (epoch) WHERE asset <> 'EUR')
SELECT epoch, snapshot_ts, asset, price, pair, tick_at, quote * rate AS market_price,
       held * (price - market_price) AS held_misstatement, computed_gap * (price - market_price) AS gap_misstatement
FROM asked ASOF LEFT JOIN quoted ON pair = wanted AND snapshot_ts >= tick_at
QUALIFY row_number() OVER (PARTITION BY epoch, snapshot_ts, asset, price ORDER BY tick_at DESC, tick_id DESC) = 1"""
