"""Attribution and stress-testing queries for the desk's equity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.operators import attribution, levels
from bursar.operators.attribution import EFFECT_METRICS, EXPOSURE_METRICS
from bursar.operators.holdings import reconcile_assets
from bursar.queries.definitions import (
    HOLDINGS,
    PAIRS,
    POSITIONS,
    RUNS,
    zero_if_negligible,
)

_OVERVIEW = f"""{RUNS}, {PAIRS},
segments AS (SELECT run_id, f1, f0, unnest(['crypto', 'stable', 'usd_stable', 'eur_stable']) AS segment FROM runs),
members AS (SELECT *, kind AS segment FROM pairs UNION ALL SELECT *, 'stable' FROM pairs WHERE kind <> 'crypto'),
sums AS (
    SELECT run_id, segment,
           coalesce(sum(d1 * p1), 0) / f1 AS equity_t, coalesce(sum(d0 * p0), 0) / f0 AS equity_t_1,
           coalesce(sum(greatest(d1 * p1, 0)), 0) / f1 AS long_equity,
           coalesce(sum(least(d1 * p1, 0)), 0) / f1 AS short_equity,
           coalesce(sum(d0 * p1), 0) / f1 AS equity_lag,
           coalesce(sum((p1 - p0) * d0), 0) / f1 AS delta_price_diff,
           coalesce(sum((d1 - d0) * p1), 0) / f1 AS delta_pos_diff,
           coalesce(sum(d0 * p0), 0) / f1 - coalesce(sum(d0 * p0), 0) / f0 AS delta_fx_diff,
           coalesce(sum(v1), 0) / f1 AS aum_t, coalesce(sum(v0), 0) / f0 AS aum_t_1
    FROM segments LEFT JOIN members USING (run_id, segment) GROUP BY run_id, segment, f1, f0),
overview AS (
    SELECT *, equity_t - equity_t_1 AS delta_equity, delta_price_diff + delta_fx_diff AS delta_market_diff,
           aum_t - aum_t_1 AS delta_aum
    FROM sums)"""


def _build_overview_sql(*metrics: str) -> str:
    select_list = ", ".join(f"{zero_if_negligible(name)} AS {name}" for name in metrics)
    return f"WITH {_OVERVIEW} SELECT run_id, segment, {select_list} FROM overview"


def segment_overview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Each run's equity change by segment, split into price, position and FX effects, with its exposure."""
    books = Books.at(spark, inputs)
    return attribution.segment_overview(books.pair_totals, books.runs, books.desk)


SEGMENT_OVERVIEW_SQL = _build_overview_sql(*EXPOSURE_METRICS, *EFFECT_METRICS)


def equity_exposure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return opening, closing, long and short equity per run and segment, plus opening gaps at closing prices."""
    return segment_overview(spark, inputs).drop(*EFFECT_METRICS)


EQUITY_EXPOSURE_SQL = _build_overview_sql(*EXPOSURE_METRICS)


def equity_attribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return only the equity change and its attribution effects per run and segment."""
    return segment_overview(spark, inputs).drop(*EXPOSURE_METRICS)


EQUITY_ATTRIBUTION_SQL = _build_overview_sql(*EFFECT_METRICS)


def overview_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the overview as ten metric rows per segment, formatted as integers with thousands separators."""
    books = Books.at(spark, inputs)
    return attribution.overview_report(books.pair_totals, books.runs, books.desk)


OVERVIEW_REPORT_SQL = f"""WITH {_OVERVIEW}
SELECT run_id, segment, metric, trunc(exact)::BIGINT AS amount, format('{{:,}}', trunc(exact)::BIGINT) AS shown
FROM overview UNPIVOT INCLUDE NULLS (exact FOR metric IN ({", ".join(EXPOSURE_METRICS + EFFECT_METRICS)}))"""


def aum_change(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return opening and closing assets under management (AUM) and the change per run and segment."""
    books = Books.at(spark, inputs)
    books.compared_holdings = reconcile_assets(books.compared_positions)
    return attribution.compute_aum_change(books.pair_totals, books.runs, books.desk)


AUM_CHANGE_SQL = _build_overview_sql("aum_t", "aum_t_1", "delta_aum")


def top_equity_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ten assets with the largest absolute effect on equity in each run."""
    return attribution.top_equity_drivers(Books.at(spark, inputs).pair_totals)


TOP_EQUITY_DRIVERS_SQL = f"""WITH {RUNS}, {PAIRS},
effects AS (
    SELECT run_id, asset, sum((p1 - p0) * d0) AS by_price, sum((d1 - d0) * p1) AS by_units FROM pairs GROUP BY ALL)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY abs(by_price + by_units) DESC, asset) AS driver_rank,
       asset,
       {zero_if_negligible("by_price")} AS price_effect, {zero_if_negligible("by_units")} AS position_effect, by_price + by_units AS total_effect
FROM effects WHERE abs(by_price + by_units) >= 0.0001 QUALIFY driver_rank <= 10"""


def chained_attribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each asset's price and position effects between consecutive snapshots, with running totals."""
    return levels.chained_attribution(Books.at(spark, inputs).levels)


CHAINED_ATTRIBUTION_SQL = f"""WITH {POSITIONS}, {HOLDINGS}
SELECT asset, epoch, previous_epoch, {zero_if_negligible("(price - p0) * d0")} AS price_effect,
       {zero_if_negligible("(gap - d0) * price")} AS position_effect, {zero_if_negligible("sum((price - p0) * d0) OVER w")} AS price_to_date,
       {zero_if_negligible("sum((gap - d0) * price) OVER w")} AS position_to_date
FROM steps WHERE step > 1 WINDOW w AS (PARTITION BY asset ORDER BY epoch)"""


def gap_price_stress(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Revalue the latest long and short gaps under each historical price move and rank the scenarios worst first."""
    books = Books.at(spark, inputs)
    return levels.compute_price_stress(books.levels, books.positions)


GAP_PRICE_STRESS_SQL = f"""WITH {POSITIONS}, {HOLDINGS},
latest AS (SELECT asset, gap * price AS exposure FROM levels WHERE epoch = (SELECT max(epoch) FROM pos)),
outcomes AS (
    SELECT epoch, previous_epoch, exposure, exposure * (price / p0 - 1) AS pnl
    FROM steps JOIN latest USING (asset) WHERE price > 0 AND p0 > 0),
scenarios AS (
    SELECT epoch, coalesce(sum(pnl) FILTER (exposure > 0), 0) AS long_pnl,
           coalesce(sum(pnl) FILTER (exposure < 0), 0) AS short_pnl
    FROM calendar LEFT JOIN outcomes USING (epoch, previous_epoch) WHERE place > 1 GROUP BY epoch)
SELECT *, long_pnl + short_pnl AS total_pnl, rank() OVER (ORDER BY long_pnl + short_pnl) AS loss_rank FROM scenarios"""
