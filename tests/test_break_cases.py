from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from bursar.operators import break_cases
from bursar.operators.break_cases import explain_cases
from bursar.queries.breaks import break_case_explanations
from tests.builders import at, make_df, with_sequential_ids, make_records, write_tables
from tests.compare import assert_rows, connect, collect_rows
from tests.metrics import count_rows_shuffled

CANDIDATES_SQL = """WITH
cases AS (SELECT * FROM break_cases WHERE isfinite(break_native) AND break_native <> 0 AND period_start < period_end),
brackets AS (SELECT asset, flow_date, unnest([-earn_in - stake_in, earn_out + stake_out]) AS part FROM reward_flows),
flows AS (SELECT asset, flow_date, sum(part) AS effect FROM brackets WHERE isfinite(part) GROUP BY ALL),
nearby AS (
    SELECT cases.*, mutation_id::TEXT AS record, booked_at AS moment,
           (CASE WHEN booked_at <= period_end THEN -quantity ELSE quantity END)::DOUBLE AS effect
    FROM cases JOIN ledger_mutations USING (asset)
    UNION ALL SELECT cases.*, flow_date::TEXT, flow_date::TIMESTAMP, effect FROM cases JOIN flows USING (asset))
SELECT case_id, record, effect / break_native FROM nearby
WHERE effect <> 0 AND moment > period_start AND moment <= period_end + INTERVAL 1 DAY"""


def brute_force_min_terms(ratios):
    """Return the size of the smallest subset of up to three ratios that sums to 1 within tolerance, or 0 if none does.

    Checks every single value and every pair, and binary-searches for a third value matching each pair's residual.
    """
    ratios = np.sort(ratios)
    first_idx, second_idx = np.triu_indices(len(ratios), 1)
    residuals = 1 - ratios[first_idx] - ratios[second_idx]
    min_third_idx = np.maximum(
        np.searchsorted(ratios, residuals - 1e-4), second_idx + 1
    )
    triple_counts = np.searchsorted(ratios, residuals + 1e-4, "right") - min_third_idx
    matches_by_size = (
        abs(ratios - 1) <= 1e-4,
        abs(residuals) <= 1e-4,
        triple_counts > 0,
    )
    return next(
        (
            num_terms
            for num_terms, matches in enumerate(matches_by_size, 1)
            if matches.any()
        ),
        0,
    )


def assert_minimal_explanations(spark, input_dir):
    ratios_by_case = defaultdict(dict)
    with connect(input_dir) as connection:
        case_ids = connection.sql("SELECT case_id FROM break_cases").fetchall()
        for case_id, record_key, ratio in connection.sql(CANDIDATES_SQL).fetchall():
            ratios_by_case[case_id][record_key] = ratio
    result = collect_rows(break_case_explanations(spark, str(input_dir)))
    size_counts = Counter()
    assert_rows([row[:1] for row in result], case_ids)
    for case_id, _, num_candidates, mutation_ids, flow_dates in result:
        selected_keys = {str(record_key) for record_key in mutation_ids + flow_dates}
        assert (num_candidates, mutation_ids, flow_dates) == (
            len(ratios_by_case[case_id]),
            sorted(mutation_ids),
            sorted(flow_dates),
        )
        assert (
            len(selected_keys)
            == len(mutation_ids + flow_dates)
            == brute_force_min_terms(list(ratios_by_case[case_id].values()))
        )
        assert (
            not selected_keys
            or abs(
                sum(ratios_by_case[case_id][record_key] for record_key in selected_keys)
                - 1
            )
            <= 1e-4
        )
        size_counts[len(selected_keys)] += 1
    assert size_counts.keys() == {0, 1, 2, 3}


def test_explanations_match_hand_computed_results(spark):
    start, end = at(1, 22), at(2, 22)
    mutations = [
        (start, "7"),
        (at(2), "-10"),
        (end, "3"),
        (at(3, 22), "100"),
        (at(3, 22, 0, 1), "50"),
        (at(2), "0"),
    ]
    ledger = with_sequential_ids(
        "mutation_id",
        [
            {**row, "asset": "A"}
            for row in make_records("booked_at quantity", *mutations)
        ],
    )
    reward_flows = make_records(
        "asset flow_date earn_in stake_in earn_out stake_out",
        ("A", date(2025, 3, 3), 9, None, 400, 100),
    )
    amounts = (10, 100.009, 100.011, 997, 1110, 1107, 20, -7)
    invalid_rows = [
        ("A", start, end, 0),
        ("A", start, end, float("nan")),
        ("A", end, start, 10),
        (None, start, end, 10),
    ]
    case_rows = [
        *(("A", start, end, amount) for amount in amounts),
        *invalid_rows,
        ("a", start, end, 10),
    ]
    case_rows.append(("A", datetime(25, 3, 1), datetime(9025, 3, 2), -7))
    cases = with_sequential_ids(
        "case_id",
        make_records("asset period_start period_end break_native", *case_rows),
    )
    tables = {
        "break_cases": cases,
        "ledger_mutations": ledger,
        "reward_flows": reward_flows * 2,
    }
    expected = [
        (1, True, 4, [2], []),
        (2, True, 4, [4], []),
        (3, True, 4, [], []),
        (4, True, 4, [3], [date(2025, 3, 3)]),
        (5, True, 4, [2, 4], [date(2025, 3, 3)]),
        *((case_id, True, 4, [], []) for case_id in (6, 7, 8)),
        *((case_id, False, 0, [], []) for case_id in (9, 10, 11, 12)),
        (13, True, 0, [], []),
        (14, True, 6, [1], []),
    ]
    assert_rows(
        explain_cases(*(make_df(spark, name, rows) for name, rows in tables.items())),
        expected,
    )


@pytest.mark.parametrize("inputs", ["ordinary", "messy"])
def test_explanation_sizes_match_brute_force_minimum(
    spark, side_by_side, data_dir, messy_dir, inputs
):
    input_dirs = {"ordinary": data_dir / "sf0.1", "messy": messy_dir}
    side_by_side(lambda inputs: assert_minimal_explanations(spark, input_dirs[inputs]))


def test_multi_pass_search_with_clustered_amounts_misses_no_explanations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(break_cases, "FIRST_WAVE", 1)
    rng = random.Random(0)
    sparse_quantities = [rng.randint(-(10**6), 10**6) for _ in range(24)]
    clustered_quantities = [5000 + rng.randint(0, 400) / 100 for _ in range(150)] + [
        777
    ] * 100
    amounts = [
        -sum(rng.sample(sparse_quantities, num_terms))
        for num_terms in [1, 2, 4, *[3] * 30]
    ]
    amounts += [
        -3 * 777,
        -4 * 777,
        *(-15_000 - step / 4 for step in (-7, -6, -5, 53, 54, 55)),
    ]
    ledger = [
        {"asset": "A", "booked_at": at(2), "quantity": f"{quantity:.2f}"}
        for quantity in sparse_quantities + clustered_quantities
    ]
    cases = make_records(
        "asset period_start period_end break_native",
        *(("A", at(1), at(3), amount) for amount in amounts),
    )
    write_tables(
        tmp_path,
        ledger_mutations=with_sequential_ids("mutation_id", ledger),
        break_cases=with_sequential_ids("case_id", cases),
    )
    assert_minimal_explanations(spark, tmp_path)


def test_partial_sums_are_never_shuffled(spark):
    # Even quantities cannot sum to an odd amount, so the first case forces a search of every pair.
    mutations = [("A", at(2), f"{-2 * n}") for n in range(1, 501)]
    ledger = with_sequential_ids(
        "mutation_id", make_records("asset booked_at quantity", *mutations)
    )
    cases = make_records(
        "asset period_start period_end break_native",
        *(("A", at(1), at(3), amount) for amount in (1501, 2994)),
    )
    tables = {
        "break_cases": with_sequential_ids("case_id", cases),
        "ledger_mutations": ledger,
        "reward_flows": [],
    }
    input_dfs = [make_df(spark, name, rows) for name, rows in tables.items()]
    expected = [(1, True, 500, [], []), (2, True, 500, [498, 499, 500], [])]
    assert count_rows_shuffled(
        spark, lambda: assert_rows(explain_cases(*input_dfs), expected)
    ) < 10 * len(ledger)


def test_all_candidates_are_searched_when_case_exceeds_batch_size(spark):
    quantities = [-(10**9), 4 * 10**8, *[-1] * 25_000, -(10**6)]
    ledger = with_sequential_ids(
        "mutation_id",
        [{"asset": "A", "booked_at": at(2), "quantity": f"{n}"} for n in quantities],
    )
    cases = make_records(
        "asset period_start period_end break_native", ("A", at(1), at(3), 601 * 10**6)
    )
    tables = {
        "break_cases": with_sequential_ids("case_id", cases),
        "ledger_mutations": ledger,
        "reward_flows": [],
    }
    explanations_df = explain_cases(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )
    assert_rows(explanations_df, [(1, True, 25_003, [1, 2, 25_003], [])])
