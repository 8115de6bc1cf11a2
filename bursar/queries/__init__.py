"""Predefined queries. Each takes a SparkSession and its inputs, and returns a DataFrame.

Inputs are either a directory of Parquet tables or a `Books` instance with custom sources, requests or desk settings.
Queries that run a job write its output to a new location in the shared directory. Most queries have a matching
`<NAME>_SQL` constant with equivalent DuckDB SQL for the default desk, which tests use as the reference implementation.
"""
