from __future__ import annotations

import math
import random
from datetime import date
from itertools import combinations, product

from bursar.operators.explanations import explain_breaks
from tests.builders import at, make_books, with_sequential_ids, make_records
from tests.compare import assert_rows


def compute_explanations(
    spark, input_dir, gap_changes, movements, rewards=(), **search_options
):
    """Return break explanations for assets priced at 1 whose gaps change between the March 10 and 11 closes."""
    positions = [
        {
            "epoch": day,
            "snapshot_ts": at(day, 22),
            "asset": asset,
            "price": 1,
            "current_quantity": quantity,
        }
        for asset, change in gap_changes.items()
        for day, quantity in ((10, 0), (11, change))
    ]
    books = make_books(
        spark,
        input_dir,
        positions=positions,
        recon_runs=make_records("run_id epoch_t epoch_t_1", (1, 11, 10)),
        ledger_mutations=with_sequential_ids(
            "mutation_id", make_records("asset booked_at quantity", *movements)
        ),
        reward_flows=make_records("asset flow_date earn_in stake_in", *rewards),
    )
    return explain_breaks(
        books.break_candidates,
        books.ledger,
        books.rewards,
        books.runs,
        **search_options,
    )


def test_identifies_each_break_cause(spark, tmp_path):
    gap_changes = {
        "LOST": -5000,
        "TWICE": 7010,
        "LATE": 4000,
        "BLANK": 6000,
        "PAIR": 9000,
        "HALF": 8000,
        "FAR": 3000,
    }
    movements = [
        ("LOST", at(11, 3), 5000),
        ("LOST", at(11, 4), 60),
        ("TWICE", at(11, 3), 7000),
        ("LATE", at(12, 3), 4000),
        ("PAIR", at(11, 3), 12000),
        ("PAIR", at(11, 4), 3000),
        ("HALF", at(11, 3), 4000),
        ("FAR", at(20), 3000),
        ("FAR", None, 3000),
        ("FAR", at(11, 3), None),
    ]
    result_df = compute_explanations(
        spark,
        tmp_path,
        gap_changes,
        movements,
        [("BLANK", date(2025, 3, 11), 6000, None)],
    )
    expected = [
        ("LOST", 1, "ledger", 1, "lost", 0),
        ("TWICE", 1, "ledger", 3, "repeated", 10),
        ("LATE", 1, "ledger", 4, "late", 0),
        ("BLANK", 1, "reward", None, "blank_amount", 0),
        ("PAIR", 2, "ledger", 5, "repeated", 0),
        ("PAIR", 2, "ledger", 6, "lost", 0),
        ("HALF", 0, None, None, None, 8000),
        ("FAR", 0, None, None, None, 3000),
    ]
    assert_rows(
        result_df.select(
            "asset", "items", "source", "mutation_id", "cause", "residual_nominal"
        ),
        expected,
    )


def test_search_residuals_match_brute_force(spark, tmp_path):
    rng = random.Random(8)
    gap_changes = {
        f"A{i}": rng.choice((-1, 1)) * rng.randint(210, 600) * 10 for i in range(300)
    }
    quantities = {
        asset: [rng.randint(-60, 60) * 50 for _ in range(rng.randint(0, 9))]
        for asset in gap_changes
    }
    expected = []
    for asset, change in gap_changes.items():
        matches = [
            (count, residual)
            for count in (1, 2)
            for subset, signs in product(
                combinations(quantities[asset], count), product((1, -1), repeat=count)
            )
            if (
                residual := abs(
                    change - sum(qty * sign for qty, sign in zip(subset, signs))
                )
            )
            <= 0.25**count * abs(change)
        ]
        expected.append((asset, *min(matches, default=(0, abs(change)))))
    assert {item_count for _, item_count, _ in expected} == {0, 1, 2}

    movements = [
        (asset, at(11, 3), qty) for asset in gap_changes for qty in quantities[asset]
    ]
    result_df = compute_explanations(
        spark,
        tmp_path,
        gap_changes,
        movements,
        tolerance=0.25,
        max_chance=math.inf,
        credible_chance=0,
    )
    assert_rows(
        result_df.selectExpr("asset", "items", "abs(residual_nominal)").distinct(),
        expected,
    )


def test_only_injected_causes_are_credible_among_random_movements(spark, tmp_path):
    rng = random.Random(3)
    gap_changes = {}
    movements = []
    injected_causes = []
    for i in range(45):
        cause = ("lost", "repeated", "late")[i % 3]
        qty = round(rng.uniform(3000, 9000), 6)
        asset_movements = [(at(12, 3) if cause == "late" else at(11, 3), qty)]
        asset_movements += [
            (at(11, rng.randrange(22)), rng.lognormvariate(8, 1)) for _ in range(300)
        ]
        injected_causes.append((f"REAL{i}", len(movements) + 1, cause))
        for asset, factors in ((f"REAL{i}", [1]), (f"FALSIFIED{i}", [1.6, 1 / 1.6])):
            gap_changes[asset] = -qty if cause == "lost" else qty
            movements += [
                (asset, booked_at, f"{amount * rng.choice(factors):.6f}")
                for booked_at, amount in asset_movements
            ]
    rows = compute_explanations(spark, tmp_path, gap_changes, movements).collect()
    assert {row.asset for row in rows} == set(gap_changes)
    assert_rows(
        [(row.asset, row.mutation_id, row.cause) for row in rows if row.credible],
        injected_causes,
    )
    assert (
        len(
            {
                row.asset
                for row in rows
                if row["items"] and row.asset.startswith("FALSIFIED")
            }
        )
        <= 5
    )


def test_direct_evidence_makes_approximate_match_credible(spark, tmp_path):
    noise = [
        (asset, at(11, 5), 2600 + 37 * i)
        for asset in ("PLAIN", "TWIN", "LATE")
        for i in range(60)
    ]
    candidates = [
        (asset, at(11, 3), 5001) for asset in ("PLAIN", "TWIN", "TWIN", "LATE")
    ]
    candidates.insert(-1, ("OTHER", at(13), 1))
    result_df = compute_explanations(
        spark,
        tmp_path,
        dict.fromkeys(("PLAIN", "TWIN", "LATE"), -5000),
        noise + candidates,
    )
    expected = [
        ("PLAIN", None, False),
        ("TWIN", "twin", True),
        ("LATE", "late_arrival", True),
    ]
    assert_rows(result_df.select("asset", "evidence", "credible"), expected)
