"""Queries that profile the desk's activity with sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Books, Inputs
from bursar.operators import sketches


def approx_execution_delays(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate quantiles of the acceptance-to-execution delay, per asset and overall."""
    return sketches.compute_execution_delay_quantiles(Books.at(spark, inputs).quotes)


def approx_difference_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate quantiles of account position differences, per snapshot and overall."""
    books = Books.at(spark, inputs)
    return sketches.compute_difference_quantiles(books.positions, books.desk)


def approx_active_traders(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct active traders per day, over the trailing week and to date."""
    return sketches.estimate_active_traders(Books.at(spark, inputs).quotes)


def approx_most_active_holdings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the (account, asset) pairs with the most ledger entries (heavy hitters)."""
    return sketches.find_heavy_hitter_holdings(Books.at(spark, inputs).ledger)
