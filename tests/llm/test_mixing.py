from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from bursar.llm.mixing import mix_sources, pivotal_rounding, plan_mix
from bursar.llm.queries import cycling_weights
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_pivotal_rounding_preserves_total_mass_and_inclusion_probabilities():
    rng = random.Random(0)
    sizes = [1, 7, 30, 2, 11, 5]
    probabilities = [0.2, 0.5, 0.4, 0.9, 0.0, 0.7]
    n_trials = 20_000
    masses, inclusion_totals = [
        size * probability for size, probability in zip(sizes, probabilities)
    ], [0.0] * len(sizes)
    for _ in range(n_trials):
        selections, residual_mass = pivotal_rounding(
            sizes, masses, [rng.random() for _ in sizes]
        )
        rounded_masses = [
            residual_mass if selected is None else size * selected
            for size, selected in zip(sizes, selections)
        ]
        assert selections.count(None) == 1 and math.isclose(
            sum(rounded_masses), sum(masses)
        )
        inclusion_totals = [
            total + mass / size
            for total, mass, size in zip(inclusion_totals, rounded_masses, sizes)
        ]
    assert [total / n_trials for total in inclusion_totals] == pytest.approx(
        probabilities, abs=0.015
    )


def test_excess_from_capped_sources_is_redistributed(spark):
    sizes = {"a": 870, "b": 120, "c": 10}
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    # Source c hits its cap immediately; b only does so after receiving its share of c's excess.
    targets = {
        row.source: row.target
        for row in plan_mix(docs_df, cycling_weights(docs_df)).collect()
    }
    assert targets == pytest.approx({"a": 610, "b": 360, "c": 30})


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "～", "𝄞", None]
    weights_df = cycling_weights(
        make_documents_df(spark, [(0, "x", source) for source in reversed(sources * 2)])
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark,
        [(n, "w " * rng.randrange(20), rng.choice("aaabcd")) for n in range(1200)],
    )
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 2.0), ("c", 2.5), ("d", 0.5)], WEIGHTS_SCHEMA
    )
    plan, repartitioned_plan = (
        plan_mix(df, weights_df, fan_in=10).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert {row.doc_id: row.copies for row in plan} == {
        row.doc_id: row.copies for row in repartitioned_plan
    }
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert abs(row.copies - row.target / row.source_size) < 1
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert (
            abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 19 / 2
        )


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate targets by weight, cap each at three times its source size, and redistribute until no excess remains."""
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if scale * weights[source] > 3 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= over_cap


def test_plan_with_duplicate_rows_meets_reference_targets(spark):
    rng = random.Random(2)
    documents = (
        [(1, "w " * 10, "a")] * 1000
        + [(None, "w " * 7, "b")] * 333
        + [(2, "", "b")] * 50
    )
    documents += [
        (n % 90, "w " * (n % 9), rng.choice("bccccdde")) for n in range(1500)
    ] + [(3, "w", "f")]
    sizes = Counter(source for _, text, source in documents for _ in text.split())
    targets = reference_targets(sizes, dict(zip("abcdef", [1, 2, 3] * 2)))
    docs_df = make_documents_df(spark, documents)
    plan, repartitioned_plan = (
        plan_mix(df, cycling_weights(docs_df)).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert Counter((*row[:3], row.copies) for row in plan) == Counter(
        (*row[:3], row.copies) for row in repartitioned_plan
    )
    assert Counter(row[:3] for row in plan) == Counter(documents)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in plan)
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.source == source)
                - target
            )
            <= 5
        )


def test_edge_case_rows_are_planned_once_and_mix_matches_plan(spark):
    documents = [
        *make_edge_case_documents(),
        (1, None, "wordless"),
        (2, "some words", "unweighted"),
    ]
    docs_df = make_documents_df(spark, documents)
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 1.0),
        (None, 1.0),
        ("", math.nan),
        ("wordless", 1.0),
        ("absent", 9.0),
    ]
    weights = spark.createDataFrame(weights, WEIGHTS_SCHEMA)
    plan = plan_mix(docs_df, weights).collect()
    assert Counter(row[:3] for row in plan) == Counter(documents)
    assert all(row.size == len((row.text or "").encode().split()) for row in plan)
    assert {
        row.copies for row in plan if row.source in ("", "wordless", "unweighted")
    } == {0}
    assert {row.copies for row in plan if row.source in ("a", None)} == {3}
    mixed_df = mix_sources(docs_df, weights)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:3] for row in rows) == Counter(
        row[:3] for row in plan for _ in range(row.copies)
    )
    assert_extra_columns_preserved(plan + rows)


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert mix_sources(docs_df, cycling_weights(docs_df)).collect() == []
