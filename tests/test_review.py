from __future__ import annotations

import math

import numpy as np
import pytest

from bursar.models.review import Habits
from bursar.queries.models import score_incoming_movements
from tests.builders import at, make_df, with_sequential_ids, make_records
from tests.compare import assert_rows, connect, collect_rows

MOVEMENT_COLUMNS = "account asset sub_type booked_at quantity"
COMPLETE_ROW_FILTER = "booked_at IS NOT NULL AND account || asset || sub_type IS NOT NULL AND quantity <> 0"
FAULTS_SQL = f"""WITH past AS (FROM ledger_mutations WHERE {COMPLETE_ROW_FILTER}),
amounts AS (SELECT asset, sub_type, max(abs(quantity)) AS most FROM past GROUP BY ALL HAVING count(*) >= 20),
peers AS (
    SELECT account, sub_type, count(*) AS n, list(DISTINCT sign(quantity)) AS signs,
           list(DISTINCT hour(booked_at)) AS hours
    FROM past GROUP BY ALL),
held AS (SELECT account, asset, true AS known FROM past UNION SELECT account, asset, true FROM positions)
SELECT mutation_id, abs(quantity) > 10 * most, n >= 20 AND NOT list_contains(signs, sign(quantity)),
       n >= 200 AND NOT list_contains(hours, hour(booked_at)), known IS NULL AND account IN (SELECT account FROM past)
FROM (FROM incoming_movements WHERE {COMPLETE_ROW_FILTER})
LEFT JOIN amounts USING (asset, sub_type) LEFT JOIN peers USING (account, sub_type)
LEFT JOIN held USING (account, asset)"""


def make_movements_df(spark, name, rows):
    return make_df(
        spark,
        name,
        with_sequential_ids("mutation_id", make_records(MOVEMENT_COLUMNS, *rows)),
    )


@pytest.fixture(scope="module")
def habits(spark):
    fees = [
        ("SI", "BTC", "FEE", at(1 + n % 28, 9 + n % 8), f"-{1 + n % 5}")
        for n in range(199)
    ]
    fees += [("SI", "BTC", "FEE", at(1, 20), "-1"), ("SI", "DOGE", "FEE", None, "9999")]
    fees += [("NEW", "ETH", "FEE", at(1), "-1")]
    positions_df = make_df(
        spark,
        "positions",
        make_records("epoch account asset", (1, "SI", "ETH"), (1, "COLD", "ETH")),
    )
    return Habits.learn(
        make_movements_df(spark, "ledger_mutations", fees), positions_df
    )


def test_baseline_violations_are_reported_and_outrank_rare_movements(spark, habits):
    cases = {
        ("SI", "BTC", "FEE", at(30, 3), "60"): ["amount", "sign", "hour"],
        ("SI", "BTC", "FEE", at(30, 10), "-50.000000000001"): ["amount"],
        ("SI", "BTC", "FEE", at(30, 10), "2"): ["sign"],
        ("SI", "BTC", "FEE", at(30, 3), "-2"): ["hour"],
        ("SI", "DOGE", "FEE", at(30, 10), "-2"): ["asset"],
        ("SI", "BTC", "FEE", at(30, 20), "-50"): [],
        ("SI", "BTC", "FEE", at(30, 10), "-0.001"): [],
        ("NEW", "ETH", "FEE", at(30, 3), "500"): [],
        ("SI", "BTC", "FEE", at(30, 10), "-2"): [],
        ("SI", "ETH", "FEE", at(30, 10), "0"): [],
        ("COLD", "BTC", "TRADE", at(30, 10), "1"): [],
        ("SI", None, "FEE", None, None): [],
        (None, None, None, None, None): [],
    }
    scored_rows = sorted(
        habits.review(make_movements_df(spark, "incoming_movements", cases)).collect()
    )
    assert [row.broken_habits for row in scored_rows] == list(cases.values())
    assert [math.floor(row.score) for row in scored_rows] == list(
        map(len, cases.values())
    )
    assert [(row.score, row.review_rank) for row in scored_rows[8:]] == [(0, 9)] * 5


def test_score_is_independent_of_id_and_other_incoming_movements(spark, habits):
    anomaly = ("SI", "DOGE", "FEE", at(30, 3), "2")
    (expected,) = collect_rows(
        habits.review(make_movements_df(spark, "incoming_movements", [anomaly])).select(
            "score", "review_rank"
        )
    )
    batch_df = habits.review(
        make_movements_df(spark, "incoming_movements", [anomaly] * 500)
    )
    assert_rows(batch_df.select("score", "review_rank"), [expected] * 500)


def test_all_violation_types_rank_above_normal_movements(spark, data_dir):
    result = collect_rows(score_incoming_movements(spark, str(data_dir / "sf0.1")))
    with connect(data_dir / "sf0.1") as connection:
        labeled_rows = connection.sql(FAULTS_SQL).fetchall()
        incoming_ids = connection.sql(
            "SELECT mutation_id FROM incoming_movements"
        ).fetchall()
    assert_rows([row[:1] for row in result], incoming_ids)
    ids, scores, ranks = zip(*result)
    assert np.isfinite(scores).all()
    assert (
        ranks == 1 + len(scores) - np.searchsorted(sorted(scores), scores, "right")
    ).all()
    score_by_id = dict(zip(ids, scores))
    max_normal_score = max(
        score_by_id[mutation_id]
        for mutation_id, *flags in labeled_rows
        if not any(flags)
    )
    for flag_index in range(4):
        violation_scores = [
            score_by_id[mutation_id]
            for mutation_id, *flags in labeled_rows
            if flags[flag_index]
        ]
        assert len(violation_scores) >= 10 and min(violation_scores) > max_normal_score
