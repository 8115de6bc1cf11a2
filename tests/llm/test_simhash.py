from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from bursar.llm.simhash import (
    drop_near_duplicates,
    grid_masks,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    fingerprints: set[int], edges: list
) -> dict[int, frozenset]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_corpus() -> list:
    variants = [
        f"{generate_text(n % 6, 600)} {generate_text(n, n % 13)}" for n in range(90)
    ]
    return (
        make_documents(variants + [variants[0].upper().replace(" ", "\n\t"), "a b c d"])
        + make_edge_case_documents()
    )


def expected_groups(documents: list) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text, _ in documents]
    groups = find_connected_components(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 3)
    )
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _, _), fp in zip(documents, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
            groups[fp],
        )
        for (doc_id, _, _), fp in zip(documents, fingerprints)
    ]


def test_simhash_of_single_shingle_equals_spark_xxhash64(spark):
    row = (
        spark.range(1)
        .select(simhash(lit(" Two\tWÖRDS ".encode())), xxhash64(lit("two wÖrds")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(
    ("distance", "max_cell"), [(3, 512), (3, 16), (0, 512), (6, 512)]
)
def test_connected_components_match_brute_force(spark, distance, max_cell):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1}
    for _ in range(60):
        current_bits = rng.getrandbits(64)
        for _ in range(10):
            current_bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), max(distance + rng.randrange(-1, 2), 1)
                )
            )
            fingerprints.add(current_bits)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 4), 4)) for _ in range(300)
    }
    # These two fingerprints have the same bit count in every segment but share no set bits.
    fingerprints = set(
        map(signed, fingerprints | {0x5555555555555555, 0xAAAAAAAAAAAAAAAA})
    )
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, max_cell).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("points", [1, 10**6, 10**10])
def test_any_three_segments_are_excluded_by_at_least_one_grid_mask(points):
    masks = grid_masks(points, 3)
    for shifts in combinations(range(0, 64, 2), 3):
        changed_bits = sum(3 << shift for shift in shifts)
        assert any(mask & changed_bits == 0 for mask in masks)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = near_duplicate_groups(make_documents_df(spark, make_corpus())).collect()
    assert Counter(map(tuple, rows)) == Counter(
        row[:3] for row in expected_groups(make_corpus())
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(spark, make_corpus())
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    min_id_by_group = {
        group: min_id for _, _, min_id, group in expected_groups(make_corpus())
    }
    assert Counter(row.doc_id for row in rows) == Counter(min_id_by_group.values())
    assert_extra_columns_preserved(rows)


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
