"""One test case per report, covering boundary values. Expected rows were calculated by hand."""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

import pytest

from bursar.queries.catalog import QUERIES
from tests.builders import at, with_sequential_ids, make_records, write_tables
from tests.compare import assert_rows


class Case(NamedTuple):
    tables: dict
    columns: str
    expected: list[tuple]


ONE_RUN = make_records("run_id epoch_t epoch_t_1", (1, 2, 1))
CLOSE_BOUNDARY_SNAPSHOTS = make_records(
    "epoch snapshot_ts asset",
    (1, at(1, 22), "ON TIME"),
    (1, at(1, 22, 0, 0.000001), "LATE"),
    (2, None, "UNTIMED"),
    (3, at(3, 23), "TOO LATE"),
)


def make_asset_series(
    asset: str | None, *levels: tuple | None, **overrides: object
) -> list[dict]:
    """Build one daily close snapshot per `(gap, price)`, starting at epoch 1 on March 1. None skips an epoch."""
    return [
        {
            "epoch": day,
            "snapshot_ts": at(day, 22),
            "asset": asset,
            "current_quantity": level[0],
            "price": level[1],
        }
        | overrides
        for day, level in enumerate(levels, 1)
        if level
    ]


def ledger(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    return with_sequential_ids(
        "mutation_id", [defaults | row for row in make_records(columns, *rows)]
    )


CASES = {
    "snapshot_at_epoch": Case(
        {
            "positions": make_records(
                "epoch asset price",
                (2, "a", math.nan),
                (2, "Z", 1),
                (2, "Z", 1),
                (2, None, 2),
                (1, "A", 3),
            ),
            "recon_runs": make_records(
                "run_id epoch_t epoch_t_1", (7, 2, 1), (3, 1, 2)
            ),
        },
        "asset price asset_order",
        [(None, 2, 1), ("Z", 1, 2), ("Z", 1, 2), ("a", None, 3)],
    ),
    "snapshot_as_of": Case(
        {"positions": CLOSE_BOUNDARY_SNAPSHOTS},
        "as_of_date asset",
        [
            (date(2025, 3, 1), "ON TIME"),
            (date(2025, 3, 2), "LATE"),
            (date(2025, 3, 3), "LATE"),
        ],
    ),
    "epoch_fx_rates": Case(
        {
            "positions": make_asset_series(
                "EUR", (0, 1.1), (0, 0), (0, 1.2), (0, math.inf)
            )
            + make_asset_series("EUR", (0, 1.1), None, (0, 1.3))
        },
        "epoch previous_epoch fx fx_status",
        [
            (1, None, 1.1, "ok"),
            (2, 1, None, "zero"),
            (3, 2, None, "ambiguous"),
            (4, 3, None, "missing"),
        ],
    ),
    "history_wide": Case(
        {
            "positions": make_asset_series("A", (1, 1), (2, 1), None, (4, 1))
            + make_asset_series("B", None, None, (7, 1), snapshot_ts=at(2, 23))
        },
        "asset diff_native_20250301 diff_native_20250302 diff_native_20250303 diff_native_20250304",
        [("A", 1, None, None, 4), ("B", None, 7, None, None)],
    ),
    "asset_entries_exits": Case(
        {
            "positions": make_asset_series("STAYS", (1, 1), (1, 1))
            + make_asset_series("COMES", None, (3, 2), global_desired_quantity=1)
            + make_asset_series("FADES", (5, 4), (5, None)),
            "recon_runs": ONE_RUN,
        },
        "asset direction held_value gap_value only_unpriced",
        [("COMES", "entered", 6, 4, False), ("FADES", "left", 20, 20, True)],
    ),
    "snapshot_quality_report": Case(
        {
            "positions": make_asset_series("A", (1, 1), None, (1, 1), account="SI")
            + make_asset_series(
                "B",
                None,
                (5, 1),
                account="SI",
                desired_quantity=2,
                native_difference=3.0000005,
            )
            + make_asset_series(
                "B",
                None,
                (5, 2),
                account="SI",
                desired_quantity=2,
                native_difference=3.000002,
            )
            + make_asset_series(None, None, (0, None), snapshot_ts=at(2, 23))
        },
        "*",
        [
            (1, 1, 0, 0, 0, 0, 0, 0, 0),
            (2, 3, 1, 1, 1, 1, 1, 1, 1),
            (3, 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "stale_snapshot_prices": Case(
        {
            "positions": make_asset_series(
                "FOUR", (0, 5), (0, 5), (0, None), (0, 5), (0, 5), (0, 6)
            )
            + make_asset_series("THREE", *[(0, 5)] * 3)
            + make_asset_series("USDT", *[(0, 1)] * 6)
        },
        "*",
        [("FOUR", 1, 5, 4, 5, 6)],
    ),
    "top_equity_drivers": Case(
        {
            "positions": make_asset_series("BIG", (10, 5), (4, 2))
            + make_asset_series("EVEN", (2, 3), (3, 2))
            + [
                row
                for name in "abcdefghij"
                for row in make_asset_series(name, None, (1, 1))
            ],
            "recon_runs": ONE_RUN,
        },
        "driver_rank asset price_effect position_effect total_effect",
        [
            (1, "BIG", -30, -12, -42),
            *((rank, name, 0, 1, 1) for rank, name in enumerate("abcdefghi", 2)),
        ],
    ),
    "chained_attribution": Case(
        {
            "positions": make_asset_series("A", (2, 10), None, (3, 12), (99, 11)),
            "corrections": make_records(
                "correction_id epoch asset difference_native", (1, 4, "A", 1)
            ),
        },
        "*",
        [("A", 3, 1, 4, 12, 4, 12), ("A", 4, 3, -3, -22, 1, -10)],
    ),
    "gap_price_stress": Case(
        {
            "positions": make_asset_series("LONG", (0, 10), (0, 5), (0, 10), (3, 10))
            + make_asset_series("SHORT", (0, 0), (0, 2), (0, 5), (-4, 5))
        },
        "*",
        [(2, -15, 0, -15, 1), (3, 30, -30, 0, 2), (4, 0, 0, 0, 2)],
    ),
    "gap_episodes": Case(
        {
            "positions": make_asset_series(
                "A", (2000, 1), (2001, 1), (-3000, 1), (9999, None), (1250, 2)
            )
        },
        "*",
        [("A", 2, 3, 2, 3000, False), ("A", 5, 5, 1, 2500, True)],
    ),
    "break_reversals": Case(
        {
            "positions": make_asset_series(
                "A", (0, 1), (3000, 1), (2001, 1), (2000, 9), (0, 1), (-2001, 1)
            )
        },
        "*",
        [("A", 2, 3000, 4, 2), ("A", 6, -2001, None, None)],
    ),
    "break_account_drilldown": Case(
        {
            "positions": make_asset_series("A", (0, 1), (4500, 1), account="SI")
            + make_asset_series("A", (1500, 1))
            + make_asset_series("A", (7, 1), (7, 1), account="BANK")
            + make_asset_series("AT LIMIT", (0, 1), (2000, 1), account="SI"),
            "recon_runs": ONE_RUN,
        },
        "asset account change_native share",
        [("A", "SI", 4500, 0.75), ("A", None, -1500, 0.25)],
    ),
    "weekly_reward_margin": Case(
        {
            "reward_flows": make_records(
                "asset flow_date earn_in_fiat stake_in_fiat earn_out_fiat stake_out_fiat",
                ("A", date(2025, 3, 2), 6, 2, 1, 1),
                ("A", date(2025, 3, 3), 9, None, 3, 1),
                ("A", None, 1, 1, 1, 1),
            )
        },
        "*",
        [
            ("A", date(2025, 2, 24), 8, 2, 6, 0.25, 6),
            ("A", date(2025, 3, 3), 0, 4, -4, None, 2),
        ],
    ),
    "funding_income_trend": Case(
        {
            "ledger_mutations": ledger(
                "asset booked_at quantity",
                ("USDT", at(1, 23, 59), 5),
                ("USDT", at(8), -2),
                ("usdt", at(9), 100),
                account="SI",
                sub_type="FUNDING_FEE",
            )
        },
        "income_date income income_7d income_to_date",
        [
            (date(2025, 3, 1), 5, 5, 5),
            *((date(2025, 3, day), 0, 5, 5) for day in range(2, 8)),
            (date(2025, 3, 8), -2, -2, 3),
        ],
    ),
    "account_income_rollup": Case(
        {
            "positions": make_records(
                "epoch account asset nominal_difference",
                (1, "SI", "EUR", 1),
                (2, "SI", "USDT", 5),
                (2, "SI", None, 10),
                (1, "BANK", "usdt", 3),
                (2, None, "BTC", 99),
            ),
            "recon_runs": ONE_RUN,
        },
        "account asset_class income",
        [
            *(("SI", "stable", 4), ("SI", "crypto", 10), ("SI", "all", 14)),
            *(("BANK", "crypto", -3), ("BANK", "all", -3)),
            *((None, "stable", 4), (None, "crypto", 7), (None, "all", 11)),
        ],
    ),
    "ledger_position_tieout": Case(
        {
            "positions": make_asset_series("A", (10, 1), (13, 1), (20, 1), account="SI")
            * 2,
            "ledger_mutations": ledger(
                "booked_at quantity",
                (at(1, 22), 100),
                (at(2, 22), 3),
                (at(3), 5),
                account="SI",
                asset="A",
            ),
        },
        "*",
        [("SI", "A", 3, 2, 7, 5, 2)],
    ),
    "rfq_ledger_match": Case(
        {
            "rfqs": [
                {"rfq_id": rfq_id, "side": side, "base_asset": "A", "quantity": 2}
                | {"accepted_at": at(1), "executed_at": at(1)}
                for rfq_id, side in enumerate(("SELL", "BUY", "BUY", "buy", "BUY"), 1)
            ],
            "ledger_mutations": ledger(
                "rfq_id asset quantity",
                *(
                    (1, "A", -1),
                    (1, "A", "-1.0000005"),
                    (2, "A", "2.000002"),
                    (3, None, 2),
                    (4, "A", 2),
                    (6, "A", 2),
                ),
                sub_type="TRADE",
            ),
        },
        "rfq_id bookings expected status",
        [
            *(
                (1, 2, -2, "matched"),
                (2, 1, 2, "wrong_amount"),
                (3, 1, 2, "wrong_asset"),
            ),
            *(
                (4, 1, None, "unreadable"),
                (5, 0, 2, "not_booked"),
                (6, 1, None, "not_executed"),
            ),
        ],
    ),
    "usdt_statement_match": Case(
        {
            "usdt_movements": with_sequential_ids(
                "seq",
                make_records(
                    "date_text usdt", *[("2025-03-01", "1.000001")] * 2, ("x", "4")
                ),
            ),
            "ledger_mutations": ledger(
                "booked_at quantity", (at(1), "1.0000005"), (None, 4), asset="USDT"
            ),
        },
        "*",
        [
            ("statement", 2, at(1), 1.000001),
            ("statement", 3, None, 4),
            ("ledger", 2, None, 4),
        ],
    ),
    "gap_drift_fit": Case(
        {
            "diff_history": make_records(
                " ".join(
                    ["asset", *(f"diff_native_2025030{day}" for day in (1, 2, 3, 4, 9))]
                ),
                ("LEAK", 2, 4, 6, 8, 18),
                ("FLAT", 3, 3, 3, 3, 3),
                ("SHORT", 1, 2, 3, 4, math.nan),
            )
        },
        "*",
        [("LEAK", 5, 2, 1, 20), ("FLAT", 5, 0, None, 3)],
    ),
    "si_margin_fit": Case(
        {
            "positions": [
                {
                    "epoch": day,
                    "snapshot_ts": at(day, 22),
                    "account": "SI",
                    "asset": "A",
                    "nominal_difference": value,
                }
                for day, value in ((1, 0), (2, 1), (3, 2), (4, 4))
            ],
            "recon_runs": make_records(
                "run_id epoch_t epoch_t_1", (1, 2, 1), (2, 3, 2), (3, 4, 3)
            ),
            # The first quote executes exactly at a snapshot timestamp, so it counts toward both adjacent runs.
            "rfqs": make_records(
                "rfq_id base_asset quote_quantity accepted_at executed_at",
                (1, "A", 100, at(1), at(2, 22)),
                (2, "A", 200, at(1), at(4)),
                (3, "TWO POINTS", 100, at(1), at(2, 22)),
            ),
        },
        "*",
        [("A", 3, 0.01, "within")],
    ),
    "snapshot_price_check": Case(
        {
            "positions": make_asset_series("EUR", (0, 2), (0, 0))
            + make_asset_series("A", (3, 10), (3, 10), global_desired_quantity=1)
            + make_asset_series("UNQUOTED", (1, 1)),
            "price_ticks": make_records(
                "tick_id pair price tick_at",
                (1, "A/USD", 7, at(1, 22)),
                (2, "A/EUR", 4, at(1, 22)),
                (3, "A/USD", 0, at(2)),
                (4, "A/USD", 9, at(2, 22, 0, 0.000001)),
            ),
        },
        "epoch asset pair market_price held_misstatement gap_misstatement",
        [
            (1, "A", "A/EUR", 8, 6, 4),
            (2, "A", "A/USD", 7, 9, 6),
            (1, "UNQUOTED", None, None, None, None),
        ],
    ),
    "recent_break_history": Case(
        {"positions": make_asset_series("A", None, (9000, 1)), "recon_runs": ONE_RUN},
        "*",
        [],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, side_by_side, tmp_path, name):
    def check(name):
        case = CASES[name]
        result_df = QUERIES[name](
            spark, str(write_tables(tmp_path / name, **case.tables))
        )
        assert_rows(result_df.select(*case.columns.split()), case.expected)

    side_by_side(check)


def test_snapshot_as_of_single_date(spark, tmp_path):
    result_df = QUERIES["snapshot_as_of"](
        spark,
        str(write_tables(tmp_path, positions=CLOSE_BOUNDARY_SNAPSHOTS)),
        date(2025, 3, 1),
    )
    assert_rows(
        result_df.select("as_of_date", "asset"), [(date(2025, 3, 1), "ON TIME")]
    )
