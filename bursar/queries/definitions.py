"""Common table expressions (CTEs) and helpers shared by the queries' SQL definitions."""

from __future__ import annotations

from bursar.sources.schemas import POSITION_MEASURES, REWARD_AMOUNTS

STABLE_ASSETS = "('EUR', 'FDUSD', 'USD', 'USDC', 'USDT')"


def select_finite(*columns: str) -> str:
    """Build a SELECT list that replaces non-finite values in each column with NULL."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite DOUBLE, returning NULL for invalid input."""
    cast_expr = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    is_numeric = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} AND isfinite({cast_expr}) THEN {cast_expr} END"


def moment(expr: str) -> str:
    """Build SQL that parses a date string with an optional time as a TIMESTAMP, returning NULL for invalid input."""
    pattern = (
        " *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS TIMESTAMP) END"


def zero_if_negligible(expr: str, tolerance: str = "0.0001") -> str:
    """Build SQL that replaces a value with 0 when its absolute value is below the tolerance."""
    return f"CASE WHEN abs({expr}) < {tolerance} THEN 0 ELSE {expr} END"


def round_to_cents(expr: str) -> str:
    """Build SQL that rounds a value to two decimal places using half-even rounding."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


POSITIONS = f"""
pos AS (SELECT epoch, snapshot_ts, account, asset, {select_finite(*POSITION_MEASURES)} FROM positions),
rates AS (
    SELECT epoch, count(*) AS n, max(price) AS rate
    FROM (SELECT DISTINCT epoch, snapshot_ts, price FROM pos
          WHERE asset = 'EUR' AND snapshot_ts IS NOT NULL AND price IS NOT NULL)
    GROUP BY epoch),
calendar AS (
    SELECT epoch, snapshot_ts, CASE WHEN n = 1 AND rate <> 0 THEN rate END AS fx,
           CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'ambiguous' WHEN rate = 0 THEN 'zero' ELSE 'ok' END
               AS fx_status,
           lag(epoch) OVER (ORDER BY epoch) AS previous_epoch, lead(epoch) OVER (ORDER BY epoch) AS next_epoch,
           row_number() OVER (ORDER BY epoch) AS place
    FROM (SELECT epoch, min(snapshot_ts) AS snapshot_ts FROM pos GROUP BY epoch) LEFT JOIN rates USING (epoch)),
dated_requests AS (
    SELECT r.*, a.snapshot_ts AS t1, b.snapshot_ts AS t0, a.fx AS f1, b.fx AS f0, b.epoch IS NOT NULL AS complete
    FROM recon_runs r JOIN calendar a ON a.epoch = r.epoch_t LEFT JOIN calendar b ON b.epoch = r.epoch_t_1)"""

RUNS = f"""{POSITIONS},
runs AS (SELECT * FROM dated_requests WHERE complete)"""

HOLDINGS = """
overrides AS (
    SELECT epoch, asset, arg_max(difference_native, correction_id) FILTER (isfinite(difference_native)) AS fixed_gap,
           arg_max(comments, correction_id) FILTER (comments IS NOT NULL) AS comments
    FROM corrections GROUP BY epoch, asset),
computed AS (
    SELECT epoch, snapshot_ts, asset, price, count(*) AS source_rows, coalesce(sum(current_quantity), 0) AS held,
           coalesce(sum(current_quantity), 0) - coalesce(sum(global_desired_quantity), 0) AS computed_gap
    FROM pos WHERE snapshot_ts IS NOT NULL AND asset IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
holdings AS (
    SELECT computed.*, coalesce(fixed_gap, computed_gap) AS gap, comments
    FROM computed LEFT JOIN overrides USING (epoch, asset)),
levels AS (
    SELECT epoch, asset, max(price) AS price,
           coalesce(max(fixed_gap), coalesce(sum(current_quantity), 0) - coalesce(sum(global_desired_quantity), 0))
               AS gap
    FROM pos LEFT JOIN overrides USING (epoch, asset) WHERE asset IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, lag(epoch) OVER w AS previous_epoch, lag(gap) OVER w AS d0, lag(price) OVER w AS p0,
           row_number() OVER w AS step
    FROM levels WINDOW w AS (PARTITION BY asset ORDER BY epoch))"""

PAIRS = f"""{HOLDINGS},
pairs AS (
    SELECT run_id, asset, a.snapshot_ts, coalesce(a.gap, 0) AS d1, coalesce(a.price, 0) AS p1,
           coalesce(b.gap, 0) AS d0, coalesce(b.price, 0) AS p0,
           coalesce(a.held * a.price, 0) AS v1, coalesce(b.held * b.price, 0) AS v0,
           CASE WHEN a.epoch IS NULL THEN 't_1' WHEN b.epoch IS NULL THEN 't' ELSE 'both' END AS held_at,
           CASE WHEN asset = 'EUR' THEN 'eur_stable' WHEN asset IN {STABLE_ASSETS} THEN 'usd_stable' ELSE 'crypto' END AS kind
    FROM (SELECT run_id, h.* FROM runs JOIN holdings h ON h.epoch = epoch_t) a
    FULL JOIN (SELECT run_id, h.* FROM runs JOIN holdings h ON h.epoch = epoch_t_1) b USING (run_id, asset))"""

REWARDS = f"""
clean_rewards AS (
    SELECT flow_date, asset, {select_finite(*REWARD_AMOUNTS)}, {select_finite(*(f"{name}_fiat" for name in REWARD_AMOUNTS))}
    FROM reward_flows),
rewards AS (
    SELECT *, coalesce(earn_in + stake_in, 0) - coalesce(earn_out + stake_out, 0) AS native,
           coalesce(earn_in_fiat + stake_in_fiat, 0) AS fiat_in, coalesce(earn_out_fiat + stake_out_fiat, 0) AS fiat_out
    FROM clean_rewards WHERE asset IS NOT NULL AND flow_date IS NOT NULL)"""

FLOWS = f"""{REWARDS},
flows AS (
    SELECT run_id, asset, sum(native) AS flow_native, sum(fiat_in - fiat_out) AS flow_fiat
    FROM runs JOIN rewards ON flow_date::TIMESTAMP BETWEEN t0 AND t1 + INTERVAL 1 DAY GROUP BY ALL)"""

MOVES = f"""{PAIRS}, {FLOWS},
moves AS (
    SELECT pairs.*, coalesce(flow_native, 0) AS in_out_flow, (d1 - d0) * p1 AS delta_nominal,
           (d1 - d0 - coalesce(flow_native, 0)) * p1 AS breaks_nominal
    FROM pairs LEFT JOIN flows USING (run_id, asset) WHERE kind = 'crypto'),
watched AS (
    SELECT run_id, asset, max(abs(breaks_nominal)) AS break_size
    FROM moves WHERE abs(delta_nominal) > 2000 AND abs(breaks_nominal) > 2000 GROUP BY ALL)"""

QUOTE_COLUMNS = f"""rfq_id, trader_id, base_asset, side, {select_finite("quantity", "quote_quantity")},
    requested_at, accepted_at, executed_at"""

QUOTES = f"""
quotes AS (SELECT {QUOTE_COLUMNS} FROM rfqs)"""

MERGED_QUOTES = f"""
last_changes AS (SELECT * FROM rfq_changes QUALIFY row_number() OVER (PARTITION BY rfq_id ORDER BY change_id DESC) = 1),
quotes AS (
    SELECT {QUOTE_COLUMNS} FROM last_changes WHERE op <> 'D'
    UNION ALL SELECT {QUOTE_COLUMNS} FROM rfqs WHERE rfq_id NOT IN (SELECT rfq_id FROM last_changes))"""

DIRECTION = "CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END"

TICKS = """
ticks AS (SELECT DISTINCT * FROM price_ticks WHERE tick_at IS NOT NULL AND isfinite(price) AND price > 0),
instants AS (SELECT pair, tick_at, arg_max(price, tick_id) AS price FROM ticks GROUP BY ALL),
last_ticks AS (SELECT pair, arg_max(price, tick_at) AS price, max(tick_at) AS tick_at FROM instants GROUP BY pair)"""

FALLBACK_PRICES = f"""
market AS (SELECT pair, {number("price")} AS price FROM prices)"""

BASKETS = f"""
waiting AS (SELECT * FROM quotes WHERE accepted_at IS NOT NULL AND executed_at IS NULL),
baskets AS (
    SELECT base_asset AS ticker, count(*) AS open_quotes,
           coalesce(sum({DIRECTION} * quote_quantity), 0) AS current_delta,
           coalesce(sum({DIRECTION} * quantity), 0) AS net_quantity
    FROM waiting GROUP BY base_asset)"""

PNL = round_to_cents("(price - vwap) / vwap * sign(current_delta) * 100")

RISK = f"""{BASKETS},
marked AS (
    SELECT ticker, current_delta, current_delta / net_quantity AS vwap, coalesce(price, 0) AS price,
           market.price IS NULL AS price_missing
    FROM baskets LEFT JOIN market ON pair = ticker || '/EUR'
    WHERE ticker IS NOT NULL AND current_delta <> 0 AND net_quantity <> 0),
risk AS (
    SELECT *, -1.0::DOUBLE AS threshold_pnl, 100.0::DOUBLE AS threshold_delta,
           CASE WHEN current_pnl < -1 AND abs(current_delta) < 100 THEN 'PNL'
                WHEN current_pnl > -1 AND abs(current_delta) > 100 THEN 'DELTA'
                WHEN current_pnl < -1 AND abs(current_delta) > 100 THEN 'PNL AND DELTA' END AS kind
    FROM (SELECT *, {PNL} AS current_pnl FROM marked))"""

FEES = """
fees AS (SELECT * FROM ledger_mutations WHERE asset = 'USDT' AND sub_type = 'FUNDING_FEE')"""

CELLS = """
known_dates AS (
    SELECT strptime(column_name[13:], '%Y%m%d')::DATE AS history_date
    FROM (DESCRIBE SELECT * FROM diff_history) WHERE column_name <> 'asset'),
cells AS (
    SELECT asset, strptime(header[13:], '%Y%m%d')::DATE AS history_date,
           max(cell) FILTER (isfinite(cell)) AS diff_native
    FROM diff_history UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^diff_native_')))
    WHERE asset IS NOT NULL GROUP BY ALL)"""

MOVEMENTS = f"""
movements AS (SELECT seq, {moment("date_text")} AS moved_at, {number("usdt")} AS usdt FROM usdt_movements)"""
