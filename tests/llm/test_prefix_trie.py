"""Tests for the conversation prefix trie. All chat turns are synthetic test data."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from bursar.llm import prefix_trie as tries
from bursar.llm.prefix_trie import (
    number_turns,
    build_prefix_trie,
    build_trie_from_turns,
)
from tests.compare import assert_rows

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_chars",
    "ends_sha256",
)


def make_conversations_df(spark, rows):
    conflicting_columns = {
        name: lit(name) for name in ("depth", "node", "digest", "tied", "_block")
    }
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).withColumns(conflicting_columns)


def hash_ids(ids):
    return hashlib.sha256(
        ",".join(map(str, sorted(set(ids) - {None}))).encode()
    ).hexdigest()


def brute_force_trie(rows):
    turns_by_conv_id = defaultdict(list)
    conv_ids_by_prefix = defaultdict(set)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is not None, turn, role or "", text or "")
        )
    conversations = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv_id.items()
    }
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].add(conv_id)
    parents = [prefix[:-1] for prefix in conv_ids_by_prefix if prefix]
    for prefix, conv_ids in conv_ids_by_prefix.items():
        subtree = [node for node in conv_ids_by_prefix if node[: len(prefix)] == prefix]
        yield (
            min(conv_ids - {None}, default=None),
            len(prefix),
            (
                min(conv_ids_by_prefix[prefix[:-1]] - {None}, default=None)
                if prefix
                else None
            ),
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            sum(
                (len(conv_ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            hash_ids(
                conv_id for conv_id in conv_ids if conversations[conv_id] == prefix
            ),
        )


def generate_branching_conversations(seed):
    """Generate shuffled turns for conversations that each extend a prefix of an earlier one, plus edge-case rows."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(40):
        base_turns = rng.choice(conversations[-6:])
        new_turns = [
            (rng.choice("ua"), "é𝄞x"[: rng.randrange(4)])
            for _ in range(rng.randrange(7))
        ]
        conversations.append(
            base_turns[: max(len(base_turns) - rng.randrange(3), 0)] + new_turns
        )
    rows = [
        (37 * n % 41 - 5, 3 * turn, *message)
        for n, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    rows += [
        (100, None, "u", "b"),
        (100, None, "u", "a"),
        (100, 0, None, None),
        (101, 5, "u", "a"),
        (101, 6, "u", "b"),
    ]
    rows += [(102, 0, "u", "long " * 60_000)] * 2 + [
        (103, 0, "u", "long " * 60_000),
        (2**62, 0, "", ""),
    ]
    rows += [
        (104, 0, "u", "a:b"),
        (105, 0, "u:a", "b"),
        (None, 0, "u", "a"),
        *[(None, 1, "a", "own")] * 7,
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("band_height", [2, 5, 64])
def test_trie_matches_brute_force_for_any_band_height(spark, side_by_side, band_height):
    def check(band_height):
        rows = generate_branching_conversations(band_height)
        expected = list(brute_force_trie(rows))
        assert max(depth for _, depth, *_ in expected) > 16
        assert_rows(
            build_prefix_trie(make_conversations_df(spark, rows), band_height)
            .ending_digests()
            .select(*COLUMNS),
            expected,
        )

    side_by_side(check)


def test_conversation_without_turns_ends_at_root(spark):
    rows = [
        (1, 0, "u", "hi"),
        (1, 1, "a", "yes"),
        (2, 0, "u", "hi"),
        (3, 0, "u", "hi"),
        (3, 1, "a", "no"),
    ]
    empty_conversation_df = spark.createDataFrame([(0,)], "conv_id long")
    trie = build_trie_from_turns(
        number_turns(make_conversations_df(spark, rows)).unionByName(
            empty_conversation_df, allowMissingColumns=True
        )
    )
    expected = [
        (0, 0, None, 4, 1, 2, 4, hash_ids([0])),
        (1, 1, 0, 3, 2, 2, 4, hash_ids([2])),
        (1, 2, 1, 1, 0, 1, 0, hash_ids([1])),
        (3, 2, 1, 1, 0, 1, 0, hash_ids([3])),
    ]
    assert_rows(trie.ending_digests().select(*COLUMNS), expected)


def test_deep_conversation_is_aggregated_in_logarithmic_rounds(spark, monkeypatch):
    depths = []
    original_subtree_totals = tries._subtree_totals
    monkeypatch.setattr(
        tries,
        "_subtree_totals",
        lambda *args: depths.append(args[2]) or original_subtree_totals(*args),
    )
    turns_df = spark.range(10_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'u' AS role", "'abc' AS text"
    )
    nodes_df = build_prefix_trie(turns_df).nodes.select(
        "depth", "n_convs", "n_leaves", "saved_chars"
    )
    assert_rows(
        nodes_df, [(depth, 2, 1, 3 * (5001 - max(depth, 1))) for depth in range(5001)]
    )
    assert depths == [5000, 312, 19, 1]


def test_ids_of_heavily_duplicated_conversation_are_hashed_in_sorted_order(spark):
    duplicates_df = spark.range(-20_000, 25_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'u' AS role", "'hi' AS text"
    )
    digests_df = (
        build_prefix_trie(duplicates_df).ending_digests().select("depth", "ends_sha256")
    )
    assert_rows(digests_df, [(0, hash_ids([])), (1, hash_ids(range(-20_000, 25_000)))])


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_prefix_trie(make_conversations_df(spark, [])).ending_digests().count()
        == 0
    )
