from __future__ import annotations

from functools import partial

from bursar.llm import corpus
from bursar.session import materialize, run_concurrently

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_settle_enables_shuffle_cleanup_only_for_its_own_query(spark, monkeypatch):
    observed_settings = []

    def materialize_spy(df):
        observed_settings.append(
            (
                spark.conf.get(SHUFFLE_CLEANUP_KEY),
                df._jdf.queryExecution().shuffleCleanupMode().toString(),
            )
        )
        return materialize(df)

    monkeypatch.setattr(corpus, "materialize", materialize_spy)
    assert corpus.settle(spark.range(10).repartition(2)).count() == 10
    assert observed_settings == [("false", "RemoveShuffleFiles")]


def test_concurrent_settle_calls_preserve_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    materialized_dfs = run_concurrently(
        spark,
        *(
            partial(corpus.settle, spark.range(size).repartition(2))
            for size in range(6)
        ),
    )
    assert [df.count() for df in materialized_dfs] == list(range(6))
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
