"""Queries over archived snapshots, ledger movements and quotes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.jobs.archive import Archive, fetch_day, build_partition_report
from bursar.session import new_scratch_dir


def source_archive_run(
    spark: SparkSession, inputs: Inputs, day: date = date(2025, 3, 31)
) -> DataFrame:
    """Archive the three large input tables, read back one day, and report what was fetched from each partition."""
    books = Books.at(spark, inputs)
    archive = Archive(spark, new_scratch_dir(spark))
    archive.load(books.tables)
    archived_books = archive.books(books)
    return build_partition_report(archived_books, fetch_day(archived_books, day))


SOURCE_ARCHIVE_RUN_SQL = """WITH
later AS (SELECT max(snapshot_ts) FROM positions WHERE snapshot_ts <= TIMESTAMP '2025-03-31 22:00:00'),
earlier AS (SELECT max(snapshot_ts) FROM positions WHERE snapshot_ts <= TIMESTAMP '2025-03-30 22:00:00'),
archived(source, slice_name, moment, amount, fetched) AS (
    SELECT 'positions', epoch::TEXT, snapshot_ts, nominal_difference, snapshot_ts IN ((FROM later), (FROM earlier))
    FROM positions
    UNION ALL
    SELECT 'ledger_mutations', booked_at::DATE::TEXT, booked_at, quantity::DOUBLE,
           asset = 'USDT' AND sub_type = 'FUNDING_FEE' AND booked_at > (FROM earlier) AND booked_at < (FROM later)
    FROM ledger_mutations
    UNION ALL
    SELECT 'rfqs', executed_at::DATE::TEXT, executed_at, quote_quantity,
           accepted_at IS NOT NULL AND executed_at BETWEEN (FROM earlier) AND (FROM later)
    FROM rfqs)
SELECT source, coalesce(slice_name, 'undated') AS slice_name, count(*) AS row_count, min(moment) AS first_at,
       max(moment) AS last_at, count(*) FILTER (fetched) AS fetched_rows,
       coalesce(fsum(amount) FILTER (fetched AND isfinite(amount)), 0) AS fetched_total
FROM archived GROUP BY ALL"""
