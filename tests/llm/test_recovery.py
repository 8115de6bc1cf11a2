"""Tests that query results can be recomputed after executor loss."""

from __future__ import annotations

import pytest

from bursar.llm.corpus import read_table
from bursar.llm.prefix_trie import build_prefix_trie
from bursar.llm.queries import benchmark_matches, common_lines, similar_documents
from tests.compare import assert_rows, collect_rows


def trie_nodes(spark, folder):
    return build_prefix_trie(
        read_table(spark, folder, "conversations")
    ).ending_digests()


@pytest.mark.parametrize(
    "query", [trie_nodes, benchmark_matches, common_lines, similar_documents]
)
def test_result_is_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, data_dir, query
):
    result_df = query(spark, data_dir / "sf0.001")
    expected = collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert expected
    assert_rows(result_df, expected)
