from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from bursar import Source, Tables
from bursar.sources.csv_files import write_csv
from bursar.sources.files import HadoopDirectory
from bursar.sources.logs import RunLog
from bursar.sources.schemas import MissingColumnsError, conform_to_schema, to_ddl
from bursar.sources.stored import EpochTable, SnapshotTable, UpsertTable
from tests.builders import make_arrow_table, at, append_input_file
from tests.compare import assert_rows


def fail_on_last_row(df):
    """Return a DataFrame that raises an error when its last row (id 9) is evaluated."""
    return df.withColumn(
        "id", when(col("id") == 9, raise_error(lit("stopped"))).otherwise(col("id"))
    )


def test_missing_column_fails_batch_and_streaming_reads(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "run_id long, epoch_t long").write.parquet(
        f"{tmp_path}/recon_runs.parquet"
    )
    tables = Tables(spark, str(tmp_path))
    for load in (tables.read, tables.stream):
        with pytest.raises(MissingColumnsError, match="epoch_t_1"):
            load("recon_runs")


@pytest.mark.parametrize("column", ["rfq_id", "booked_at", "account", "quantity"])
def test_allows_all_null_column_but_rejects_missing_column_in_later_file(
    spark, tmp_path, column
):
    for _ in range(2):
        append_input_file(tmp_path, "ledger_mutations", [{"mutation_id": 1}])
    assert Tables(spark, str(tmp_path)).read("ledger_mutations").count() == 2
    incomplete_table = make_arrow_table(
        "ledger_mutations", [{"mutation_id": 1}]
    ).drop_columns(column)
    pq.write_table(
        incomplete_table, tmp_path / "ledger_mutations.parquet" / "part-999.parquet"
    )
    with pytest.raises(MissingColumnsError, match=column):
        Tables(spark, str(tmp_path)).read("ledger_mutations")


def test_rejects_source_for_unknown_table(spark):
    with pytest.raises(ValueError, match="postions"):
        Tables(spark, "unused", {"postions": Source("elsewhere")})


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", [" 1.5", "n/a"]),
        ("double", [1.5, math.nan]),
        ("decimal(9,2)", [Decimal("1.5"), None]),
    ],
)
def test_casts_numbers_to_finite_or_null_for_any_source_type(spark, kind, values):
    raw_df = spark.createDataFrame(
        [(value, "extra", "p") for value in values],
        f"price {kind}, other string, pair string",
    )
    assert_rows(conform_to_schema(raw_df, "prices"), [("p", 1.5), ("p", None)])


def test_csv_source_applies_column_renames(spark, tmp_path):
    (tmp_path / "fixes.csv").write_text(
        'asset,id,epoch,gap,comments,price\r\n"A, ""x""",7,10,1e2,"two\nlines",3\r\n'
    )
    renames = {"id": "correction_id", "gap": "difference_native"}
    source = Source(
        f"{tmp_path}/fixes.csv", "csv", renames=renames, extra={"price": "double"}
    )
    df = Tables(spark, "unused", {"corrections": source}).read("corrections")
    assert_rows(df, [(7, 10, 'A, "x"', 100.0, "two\nlines", 3.0)])


def test_jdbc_source_partitions_reads_and_pushes_down_filters(spark):
    # Use an embedded in-memory database, so no server or open port is needed.
    jdbc_options = {"url": "jdbc:derby:memory:desk;create=true", "dbtable": "runs"}
    runs_df = spark.range(20).selectExpr("id", "id + 1 AS epoch_t", "id AS epoch_t_1")
    runs_df.write.format("jdbc").options(**jdbc_options).save()
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": "20",
        "numPartitions": "4",
    }
    source = Source(
        format="jdbc",
        options=jdbc_options | partition_options,
        renames={"id": "run_id"},
    )
    df = (
        Tables(spark, "unused", {"recon_runs": source})
        .read("recon_runs")
        .filter("epoch_t > 18")
    )
    assert_rows(df, [(18, 19, 18), (19, 20, 19)])
    assert df.rdd.getNumPartitions() == 4
    assert (
        "*GreaterThan(epoch_t,18)" in df._jdf.queryExecution().executedPlan().toString()
    )


def test_csv_round_trip_preserves_text_numbers_and_timestamps(spark, output):
    texts = [
        "",
        None,
        " a ",
        'x,"y"',
        "l1\r\nl2\rl3\n",
        "\\",
        '\\"',
        "#c",
        '""',
        "null",
        "Ω𝔸\t",
    ]
    rows = [
        (text, 0.1 + i * 1e-17 + i / 3, at(9, 2, 30, 0.000001))
        for i, text in enumerate(texts)
    ]
    rows += [
        ("blank", None, None),
        ("extremes", 1.7976931348623157e308, at(1)),
        (None, None, None),
    ]
    schema = {"text": "string", "number": "double", "time": "timestamp_ntz"}
    for _ in range(2):
        round_trip_df = write_csv(
            spark.createDataFrame(rows, to_ddl(schema)), output, "export"
        )
    assert sorted(map(tuple, round_trip_df.collect()), key=repr) == sorted(
        rows, key=repr
    )


def test_failed_write_leaves_table_unchanged(spark, output):
    table = SnapshotTable(spark, output, {"id": "bigint"})
    assert not table.exists()
    assert_rows(table.read(), [])
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(fail_on_last_row(spark.range(10)))
    assert_rows(SnapshotTable(spark, output).read(), [(0,), (1,)])


def test_repeated_label_reapplies_change_to_same_base_version(spark, output):
    table = SnapshotTable(spark, output)
    table.replace(spark.range(1), "first")
    for _ in range(3):
        table.replace(table.read(before="add").withColumn("id", col("id") + 1), "add")
    assert_rows(table.read(), [(1,)])
    assert len(table.unused_folders()) == 2


def test_commit_does_not_overwrite_existing_commit(spark, output):
    folder = HadoopDirectory(spark, output)
    folder.publish_text("commit", "mine")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "theirs")
    assert folder.read_text("commit") == "mine"


def test_overwrites_only_affected_epoch_partitions(spark, output):
    table = EpochTable(spark, output)
    table.replace_epochs(
        spark.createDataFrame(
            [(1, "a"), (2, "b"), (3, "c")], "epoch long, value string"
        )
    )
    unaffected_files = [file for file in table.read().inputFiles() if "epoch=1" in file]
    table.replace_epochs(
        spark.createDataFrame([(2, "B"), (4, "D")], "epoch long, value string"),
        epochs=[2, 3],
    )
    assert_rows(table.read(), [(1, "a"), (2, "B"), (4, "D")])
    assert unaffected_files and set(unaffected_files) < set(table.read().inputFiles())


def test_upserts_are_compacted_and_replays_are_idempotent(spark, output, monkeypatch):
    monkeypatch.setattr(UpsertTable, "FAN_IN", 2)
    table = UpsertTable(
        spark,
        output,
        {"key": "bigint", "n": "bigint"},
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    for label in (1, 2, 2, 3, 4, 4, 5):
        table.upsert(spark.range(label).selectExpr("id AS key", "1 AS n"), label)
    assert_rows(table.read(), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_retried_pass_overwrites_only_its_own_log_rows(spark, output):
    log = RunLog(spark, output, {"logged_at": "timestamp_ntz", "note": "string"})
    assert_rows(log.read(), [])
    for pass_id, note in (("a", "stale"), ("b", "other"), ("a", "retried")):
        log.write(
            spark.createDataFrame(
                [(at(1), note)], "logged_at timestamp_ntz, note string"
            ),
            pass_id,
        )
    assert_rows(log.read(), [(at(1), "other"), (at(1), "retried")])
    assert log.dates("a") == [date(2025, 3, 1)]
