"""Two small desk datasets with hand-calculated results, plus a variant of the first padded with a long history."""

from __future__ import annotations

from datetime import date

from tests.builders import at, with_sequential_ids, make_records

_SNAPSHOT_TIMES = {100: at(1, 22), 244: at(2, 22)}
_POSITIONS = make_records(
    "epoch account asset price current_quantity desired_quantity global_desired_quantity "
    "nominal_difference nominal_pending",
    (100, "BANK", "EUR", 1, 5000, 0, 0, 0, 0),
    (100, "CLIENT_CUSTODY", "EUR", 1, 0, 4000, 4000, 0, 0),
    (100, "SI", "USDT", 1, 1000, 800, 800, 200, 30),
    (100, "YIELD_FARM", "USDT", 1, 500, 400, 400, 100, 0),
    (100, "SI", "BTC", 40000, 2, 1.5, 1.5, 20000, 0),
    (100, "SI", "ETH", 2000, 10, 12, 12, -4000, 0),
    (100, "YIELD_FARM", "SOL", 100, 50, 50, 50, 0, 0),
    (100, "SI", "OLD", 10, 500, 0, None, 5000, 0),
    (244, "BANK", "EUR", 1.25, 5200, 0, 0, 0, 0),
    (244, "CLIENT", "EUR", 1.25, 0, 4100, 4100, 0, 0),
    (244, "SI", "USDT", 1, 1100, 800, 800, 300, 50),
    (244, "YIELD_FARM", "USDT", 1, 520, 400, 400, 120, 0),
    (244, "SI", "BTC", 42000, 2.25, 1.5, 1.5, 31500, 0),
    (244, "SI", "ETH", 2100, 13, 12, 12, 2100, 0),
    (244, "YIELD_FARM", "SOL", 100, 30, 50, 50, -2000, 0),
    (244, "SI", "NEW", 5, 1000, 0, 0, 5000, 0),
    (244, "SI", "BAD", None, 7, 0, 0, None, 0),
)

RECONCILIATION_TABLES = {
    "positions": [
        {**row, "snapshot_ts": _SNAPSHOT_TIMES[row["epoch"]]} for row in _POSITIONS
    ],
    "recon_runs": make_records("run_id epoch_t epoch_t_1", (1, 244, 100)),
    "corrections": make_records(
        "correction_id epoch asset difference_native comments",
        (1, 244, "NEW", 800, "first"),
        (2, 244, "NEW", 600, None),
        (3, 244, "NEW", None, "checked"),
        (4, 244, "GHOST", 9, None),
    ),
    "reward_flows": make_records(
        "flow_date asset earn_in stake_in earn_out stake_out",
        (date(2025, 3, 1), "BTC", 0.25, 0, 0, 0),
        (date(2025, 3, 2), "BTC", 0.25, None, 0, 0),
        (date(2025, 3, 3), "ETH", 2, 1, 0.25, 0.25),
        (date(2025, 3, 3), "SOL", 5, 0, 0, 0),
    ),
    "diff_history": make_records(
        "asset diff_native_20250301", ("BTC", 0.5), ("OLD", 500)
    ),
}

# Rows per epoch or day outside the single reconciliation run. This far exceeds the total rows the run needs.
FILLER_COUNT = 2000

_SNAPSHOT_TIMES = [
    at(1, 22),
    at(1, 23),
    at(2, 3),
    at(2, 22),
    at(2, 23),
    *[None, at(3), at(9)] * FILLER_COUNT,
]
_FEE = {
    "account": "YIELD_FARM",
    "asset": "USDT",
    "sub_type": "FUNDING_FEE",
    "quantity": "1.5",
}
_TRADE = {"base_asset": "BTC", "quote_quantity": 10.0, "accepted_at": at(1)}
_FILLER_SNAPSHOTS = make_records(
    "epoch snapshot_ts asset price",
    (50, at(1, 8), "A", 1),
    (300, at(3, 22), "A", float("nan")),
)
LONG_HISTORY_TABLES = {
    **RECONCILIATION_TABLES,
    "positions": RECONCILIATION_TABLES["positions"] + _FILLER_SNAPSHOTS * FILLER_COUNT,
    "ledger_mutations": with_sequential_ids(
        "mutation_id", [{**_FEE, "booked_at": time} for time in _SNAPSHOT_TIMES]
    ),
    "rfqs": with_sequential_ids(
        "rfq_id", [{**_TRADE, "executed_at": time} for time in _SNAPSHOT_TIMES]
    ),
}

_OPEN_QUOTES = make_records(
    "base_asset side quantity quote_quantity",
    ("AAA", "BUY", 3, 330),
    ("AAA", "SELL", 1, 130),
    ("BBB", "BUY", 5, 50),
    ("CCC", "SELL", 2, 400),
    ("DDD", "BUY", 10, 100),
    ("EEE", "BUY", 1, 20),
    ("FFF", "BUY", 1, 50),
    ("FFF", "SELL", 2, 50),
    ("GGG", "BUY", 1, 60),
    ("GGG", "SELL", 1, 50),
    ("HHH", "BUY", 2, 200),
)
_PRICES = {
    "AAA": "105",
    "BBB": "9",
    "CCC": "220",
    "DDD": "5",
    "FFF": "30",
    "GGG": "30",
    "HHH": "99",
}

INVENTORY_TABLES = {
    "rfqs": with_sequential_ids(
        "rfq_id", [{**quote, "accepted_at": at(1, 12)} for quote in _OPEN_QUOTES]
    ),
    "prices": [
        {"pair": f"{asset}/EUR", "price": price} for asset, price in _PRICES.items()
    ],
}
