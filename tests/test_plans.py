"""Test the distributed query plans against simple in-memory reference implementations."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from bursar.plans import components, small
from bursar.plans.components import connected_components
from bursar.plans.joins import join_as_of, join_periods
from bursar.plans.latest import latest_per_key
from bursar.plans.ordered import BLOCK_COLUMN, Ordering, rank_descending
from tests.builders import at
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def many_blocks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def generate_skewed_rows(num_rows=300):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    return [
        (rng.choice(keys), index, rng.choice([None] * 12 + [-3, 1, 7]))
        for index in range(num_rows)
    ]


def test_skewed_key_is_split_into_balanced_blocks(spark, many_blocks):
    df = spark.range(11_000).select(lit("hot").alias("key"), "id")
    sizes = [
        size
        for _, size in collect_rows(
            Ordering(["key"], ["id"]).split(df).groupBy(BLOCK_COLUMN).count()
        )
    ]
    assert len(sizes) == 11 and max(sizes) < 1500


def test_duplicate_rows_are_split_across_blocks(spark, many_blocks):
    df = spark.range(0, 11_000, 1, 44).select(
        lit("hot").alias("key"), lit(1).alias("place")
    )
    sizes = [
        size
        for _, size in collect_rows(
            Ordering(["key"], ["place"]).split(df).groupBy(BLOCK_COLUMN).count()
        )
    ]
    assert max(sizes) < 1500


@pytest.mark.parametrize("backwards", [False, True])
def test_running_sum_and_previous_value_carry_across_blocks(
    spark, many_blocks, backwards
):
    rows = generate_skewed_rows()
    expected = []
    sums = {}
    last_values = {}
    for key, index, value in reversed(rows) if backwards else rows:
        sums[key] = sums.get(key, 0) + (value or 0)
        expected.append((key, index, value, sums[key], last_values.get(key)))
        last_values[key] = last_values.get(key) if value is None else value

    ordering = Ordering(["key"], ["place"])
    blocks_df = ordering.split(
        spark.createDataFrame(rows, "key string, place long, value long")
    )
    ordering = ordering.reversed() if backwards else ordering
    result_df = ordering.previous(
        ordering.running_sum(blocks_df, {"sum": col("value")}), {"last": col("value")}
    )
    assert_rows(result_df.drop(BLOCK_COLUMN), expected)


def test_running_sum_preserves_decimal_precision(spark, many_blocks):
    df = spark.range(1, 51).withColumn(
        "value", lit(Decimal("1e-12")).cast("decimal(28,12)")
    )
    ordering = Ordering([], ["id"])
    result_df = ordering.running_sum(ordering.split(df), {"sum": col("value")})
    assert_rows(
        result_df.select("id", "sum"), [(n, n * Decimal("1e-12")) for n in range(1, 51)]
    )


def test_ties_share_rank_across_blocks(spark, many_blocks):
    rows = [
        (key, index, float(value or 0)) for key, index, value in generate_skewed_rows()
    ]
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other[2] > row[2] for other in rows))
        for row in rows
    ]
    df = spark.createDataFrame(rows, "key string, place long, size double").repartition(
        20, "place"
    )
    assert_rows(rank_descending(df, ["key"], col("size"), "rank"), expected)


@pytest.mark.parametrize("inclusive", ["both", "neither", "end"])
@pytest.mark.parametrize("max_rows", [small.MAX_ROWS, 2])
def test_range_join_matches_all_containing_periods(
    spark, monkeypatch, inclusive, max_rows
):
    monkeypatch.setattr(small, "MAX_ROWS", max_rows)
    times = [at(1) + timedelta(hours=hours) for hours in range(-6, 260, 2)]
    periods = [
        (at(1), at(2)),
        (at(2), at(2)),
        (at(3), at(2)),
        (None, at(2)),
        (at(2), at(2, 4)),
        (at(1, 6), at(11)),
    ]
    predicates = {
        "both": lambda start, t, end: start <= t <= end,
        "neither": lambda start, t, end: start < t < end,
        "end": lambda start, t, end: start < t <= end,
    }
    expected = [
        (t, start, end)
        for t in times
        for start, end in periods
        if start and predicates[inclusive](start, t, end)
    ]

    events_df = spark.createDataFrame(
        [(t,) for t in [*times, None]], "moment timestamp_ntz"
    )
    periods_df = spark.createDataFrame(
        periods, "start timestamp_ntz, end timestamp_ntz"
    )
    assert_rows(
        join_periods(
            events_df, col("moment"), periods_df, col("start"), col("end"), inclusive
        ),
        expected,
    )


def test_as_of_join_selects_latest_version_and_breaks_ties(spark, many_blocks):
    rng = random.Random(5)
    rows = [(rng.choice("hhhab"), rng.randint(0, 40)) for _ in range(120)]
    versions = [
        (rng.choice("hhha"), rng.randint(5, 40), version_id) for version_id in range(30)
    ]
    expected = [
        (
            key,
            event_time,
            *max(
                (v[1:] for v in versions if v[0] == key and v[1] <= event_time),
                default=(None, None),
            ),
        )
        for key, event_time in rows
    ]
    left_df = spark.createDataFrame(rows, "key string, moment long")
    right_df = spark.createDataFrame(versions, "key string, since long, number long")
    assert_rows(
        join_as_of(left_df, "moment", right_df, "since", ["key"], "number"), expected
    )


def test_latest_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 1, "y"), ("a", 2, None), ("b", None, "z")],
        "k string, n int, v string",
    )
    assert_rows(latest_per_key(df, ["k"], ["n"]), [("a", 2, None), ("b", None, "z")])


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1 << 20])
def test_connected_components_with_chain_star_and_degenerate_edges(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(components, "MAX_BROADCAST_BYTES", broadcast_bytes)
    chain = random.Random(2).sample(range(120), 120)
    edges = [(f"c{a}", f"c{b}") for a, b in zip(chain, chain[1:])] + [
        ("hub", f"s{n}") for n in range(60)
    ]
    edges += [("x", "y"), ("y", "x"), ("loop", "loop"), ("half", None)]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [
        [f"c{n}" for n in chain],
        ["hub", *(f"s{n}" for n in range(60))],
        ["x", "y"],
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_small_table_optimizations_preserve_all_rows_of_large_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(small, "MAX_ROWS", 5)
    monkeypatch.setattr(small, "MAX_LISTED_VALUES", 5)
    df = spark.range(40)
    filter_values_df = spark.range(0, 60, 3)
    assert_rows(small.pin(df), collect_rows(df))
    assert small.broadcast_if_small(df) is df
    assert_rows(
        small.filter_by_values(df, "id", filter_values_df),
        [(n,) for n in range(0, 40, 3)],
    )
