from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from bursar import Books, Source, Tables
from bursar.jobs.archive import Archive, fetch_day, build_partition_report
from bursar.queries.archive import SOURCE_ARCHIVE_RUN_SQL
from bursar.queries.income import INCOME_SUMMARY_SQL, income_summary
from bursar.sources.schemas import MissingColumnsError
from tests.builders import at, make_books, append_input_file, make_records
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.examples import LONG_HISTORY_TABLES, FILLER_COUNT
from tests.metrics import count_rows_read

ARCHIVED_TABLES = ("positions", "ledger_mutations", "rfqs")


def archive_books(books, archive_path, **options):
    archive = Archive(books.spark, archive_path)
    archive.load(books.tables, **options)
    return archive.books(books)


def assert_same_rows(source_books, archived_books):
    for table_name in ARCHIVED_TABLES:
        source_rows, archived_rows = (
            collect_rows(books.tables.read(table_name, as_delivered=True))
            for books in (source_books, archived_books)
        )
        assert Counter(map(repr, source_rows)) == Counter(map(repr, archived_rows))


def list_partition_dirs(archive_path):
    return {str(path) for path in Path(archive_path).glob("*/data/*/*=*")}


def test_archive_preserves_all_rows_and_works_as_job_input(spark, messy_dir, output):
    books = Books.at(spark, str(messy_dir))
    archived_books = archive_books(books, output)
    assert_same_rows(books, archived_books)
    assert (
        archived_books.tables.read("positions", as_delivered=True)
        .filter("isnan(current_quantity)")
        .count()
        > 0
    )
    assert_matches_sql(
        income_summary(spark, archived_books), INCOME_SUMMARY_SQL, messy_dir
    )
    for day in (5, 6, 8, 10, 12):
        sql = SOURCE_ARCHIVE_RUN_SQL.replace("03-31", f"03-{day:02d}").replace(
            "03-30", f"03-{day - 1:02d}"
        )
        assert_matches_sql(
            build_partition_report(
                archived_books, fetch_day(archived_books, date(2025, 3, day))
            ),
            sql,
            messy_dir,
        )


def test_fetch_and_incremental_load_skip_unrelated_partitions(spark, tmp_path, output):
    books = make_books(spark, tmp_path, **LONG_HISTORY_TABLES)
    row_counts = []
    archived_books = archive_books(books, output)

    def fetch():
        row_counts.extend(
            len(collect_rows(df))
            for df in fetch_day(archived_books, date(2025, 3, 2)).values()
        )

    assert count_rows_read(spark, fetch) < 100
    assert row_counts == [17, 2, 4]

    initial_partitions = list_partition_dirs(output)
    assert count_rows_read(spark, lambda: archive_books(books, output)) < 100
    append_input_file(
        tmp_path, "ledger_mutations", make_records("mutation_id booked_at", (0, at(20)))
    )
    assert (
        count_rows_read(spark, lambda: archive_books(books, output))
        < 100
        < FILLER_COUNT
    )
    append_input_file(tmp_path, "positions", LONG_HISTORY_TABLES["positions"][:1] * 2)
    assert_same_rows(books, archive_books(books, output))
    written_partitions = sorted(
        re.sub(".*/", "", partition_dir)
        for partition_dir in list_partition_dirs(output) - initial_partitions
    )
    assert written_partitions == ["booked_date=2025-03-20", "epoch=100"]


@pytest.mark.parametrize(("keep_purged", "kept"), [(False, []), (True, [(1, at(1))])])
def test_executed_quote_moves_to_its_execution_date_partition(
    spark, side_by_side, tmp_path, keep_purged, kept
):
    def check(keep_purged, kept):
        snapshots = (
            [(1, at(1)), (2, at(2)), (3, None), (4, at(9))],
            [(2, at(2)), (3, at(3)), (4, at(3))],
        )
        for index, quotes in enumerate(snapshots):
            books = make_books(
                spark,
                tmp_path / f"{keep_purged} {index}",
                rfqs=make_records("rfq_id executed_at", *quotes),
            )
            archived_books = archive_books(
                books, f"{tmp_path}/{keep_purged}", keep_purged=keep_purged
            )
        assert_rows(
            archived_books.quotes.select("rfq_id", "executed_at"), kept + snapshots[1]
        )

    side_by_side(check)


def test_jdbc_table_is_archived_with_schema_column_names(spark, tmp_path, output):
    # Use an embedded in-memory database in the Spark JVM, so no server is started and no port is opened.
    jdbc_options = {"url": "jdbc:derby:memory:archive;create=true", "dbtable": "quotes"}
    source_books = make_books(
        spark,
        tmp_path,
        rfqs=make_records("rfq_id base_asset side executed_at", (1, "A", "BUY", at(1))),
    )
    source = Source(format="jdbc", options=jdbc_options, renames={"id": "rfq_id"})
    for expected_count in (1, 2):
        source_books.quotes.withColumnRenamed("rfq_id", "id").write.format(
            "jdbc"
        ).options(**jdbc_options).mode("append").save()
        archived_books = archive_books(
            Books(Tables(spark, str(tmp_path), {"rfqs": source})), output
        )
        assert_rows(
            archived_books.quotes.select("rfq_id", "executed_at"),
            [(1, at(1))] * expected_count,
        )


def test_missing_column_fails_load_and_leaves_no_readable_archive(
    spark, tmp_path, output
):
    root = make_books(spark, tmp_path).tables.root
    books = Books(Tables(spark, root, {"rfqs": Source(f"{root}/positions.parquet")}))
    with pytest.raises(MissingColumnsError, match="rfqs"):
        Archive(spark, output).load(books.tables)
    with pytest.raises(FileNotFoundError, match="rfqs"):
        Archive(spark, output).books(books)
