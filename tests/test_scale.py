"""Test cluster scalability: physical plans, task balance and fault recovery."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from bursar import Source, Tables
from bursar.books import Books
from bursar.jobs.feeds import merge_quotes
from bursar.jobs.reconciliation import reconcile
from bursar.operators.inventory import open_quotes
from bursar.plans.joins import join_lookup, salted_lookup_join
from bursar.plans.ordered import Ordering, rank_descending
from bursar.queries.catalog import QUERIES, get_sql_definition
from tests.compare import assert_matches_sql, assert_rows, collect_rows


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def configured(spark, **settings):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in settings.items()
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the plan of each DataFrame checkpointed during a test, since checkpointing truncates lineage."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        plans.append(get_formatted_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return plans


def largest_task_share(df):
    """Return the fraction of rows in the largest partition, collecting all columns to prevent column pruning."""
    sizes = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    ).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "segment_overview",
        "aligned_snapshots",
        "income_summary",
        "expected_flows",
        "break_threshold_sweep",
        "break_reversals",
        "ledger_position_tieout",
        "ledger_running_balances",
        "quote_spread_to_market",
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(
    spark, side_by_side, messy_dir, name
):
    def check(name):
        plan = get_formatted_plan(QUERIES[name](spark, str(messy_dir)))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|SinglePartition", plan
        )

    side_by_side(check)


@pytest.mark.parametrize("name", ["running_balance", "snapshot_at_epoch"])
def test_global_ordering_shuffles_only_block_aggregates_to_single_partition(
    spark, messy_dir, name
):
    plan = (
        QUERIES[name](spark, str(messy_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (exchange_child,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert re.search(r"HashAggregate\(keys=\[_block#\d+\]", exchange_child)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_segment_overview_avoids_sort_merge_join_and_prunes_columns(spark, messy_dir):
    plan = get_formatted_plan(QUERIES["segment_overview"](spark, str(messy_dir)))
    assert "SortMergeJoin" not in plan
    assert not re.search("ReadSchema: .*(account|nominal_pending|comments)", plan)


def test_run_time_range_filter_is_pushed_down(spark, messy_dir):
    plan = get_formatted_plan(QUERIES["funding_fees_in_window"](spark, str(messy_dir)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(asset,USDT\).*GreaterThanOrEqual\(booked_at", plan
    )


def test_top_equity_drivers_applies_limit_before_shuffle(spark, messy_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_formatted_plan(QUERIES["top_equity_drivers"](spark, str(messy_dir))),
    )


def test_run_prunes_position_partitions_by_epoch(spark, messy_dir, output):
    Books.at(spark, str(messy_dir)).positions.write.partitionBy("epoch").parquet(output)
    books = Books(Tables(spark, str(messy_dir), {"positions": Source(output)}))
    books.requests = books.requests.where("run_id = 1")
    assert re.search(
        r"PartitionFilters: .*epoch#\d+L? (as bigint\) )?IN \(10,20\)",
        get_formatted_plan(books.pair_totals),
    )


def test_epoch_filter_is_pushed_down_to_corrections_scan(
    spark, messy_dir, output, checkpointed_plans
):
    books = Books.at(spark, str(messy_dir))
    books.requests = books.requests.where("run_id = 1")
    reconcile(books, output)
    filters = re.findall(
        r"(PushedFilters: .*\n)?ReadSchema: struct<correction_id",
        "".join(checkpointed_plans),
    )
    assert filters and all(
        "In(epoch, [10,20])" in pushed_filter for pushed_filter in filters
    )


@pytest.mark.parametrize(
    "name", ["flow_adjusted_breaks", "break_explanation_search", "snapshot_price_check"]
)
def test_checkpointed_plans_have_no_nested_loop_join_or_python_udf(
    spark, messy_dir, checkpointed_plans, name
):
    QUERIES[name](spark, str(messy_dir))
    assert checkpointed_plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        "".join(checkpointed_plans),
    )


def test_ranking_shuffles_rows_twice(spark, checkpointed_plans):
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "id % 7 AS size", "string(id) AS payload"
    )
    ranked_df = rank_descending(df, ["key"], col("size"), "place")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*payload",
                "".join([*checkpointed_plans, get_formatted_plan(ranked_df)]),
            )
        )
        == 2
    )
    assert_rows(
        ranked_df,
        collect_rows(
            df.selectExpr("*", "rank() OVER (PARTITION BY key ORDER BY size DESC)")
        ),
    )


def test_open_quotes_filter_is_pushed_down(spark, messy_dir, output):
    merged_df = merge_quotes(Books.at(spark, str(messy_dir)), output)
    assert re.search(
        r"PushedFilters: .*IsNull\(executed_at\)",
        get_formatted_plan(open_quotes(merged_df)),
    )


def test_global_running_sum_is_balanced_across_tasks(spark):
    with configured(spark, shuffle_partitions="16"):
        ordering = Ordering([], ["id"])
        result_df = ordering.running_sum(
            ordering.split(spark.range(32_000)), {"result": col("id")}
        )
        assert largest_task_share(result_df) < 0.1


def test_lookup_join_splits_skewed_key_without_broadcast(spark):
    df = spark.range(0, 60_000, 1, 12).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle_partitions": "32",
        "adaptive_advisoryPartitionSizeInBytes": "16k",
        "adaptive_skewJoin_skewedPartitionThresholdInBytes": "16k",
    }
    with configured(spark, **skew_join_conf):
        totals_df = df.groupBy("key").agg(F.sum("id").alias("result"))
        assert largest_task_share(df.join(totals_df, "key", "left")) > 0.33
        assert largest_task_share(join_lookup(df, totals_df, ["key"])) < 0.1


def test_salted_lookup_join_splits_skewed_key_without_aqe(spark):
    df = spark.range(0, 30_000, 1, 6).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    with configured(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="32",
        adaptive_enabled="false",
    ):
        counts_df = df.where("key IS NULL OR key > 9").groupBy("key").count()
        joined_df = salted_lookup_join(df, counts_df, ["key"], "count", ["id"])
        assert largest_task_share(joined_df) < 0.1
        assert_rows(joined_df, collect_rows(join_lookup(df, counts_df, ["key"])))


@pytest.mark.parametrize(
    "name", ["ledger_running_balances", "flow_adjusted_breaks", "transfer_groups"]
)
def test_query_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, messy_dir, name
):
    result_df = QUERIES[name](spark, str(messy_dir))
    collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(result_df, get_sql_definition(QUERIES[name]), messy_dir)
