"""Test each catalog query against its SQL definition on ordinary, messy and empty inputs."""

from __future__ import annotations

import pytest

from bursar.queries.catalog import QUERIES, get_sql_definition
from tests.compare import assert_matches_sql, connect, collect_rows

CASES = [
    (inputs, name)
    for name, query in QUERIES.items()
    for inputs in ("ordinary", "messy", "empty")
    if get_sql_definition(query) or inputs == "empty"
]


@pytest.mark.parametrize(("inputs", "name"), CASES)
def test_query_matches_sql_definition(
    spark, side_by_side, data_dir, messy_dir, empty_dir, inputs, name
):
    input_dirs = {
        "ordinary": data_dir / "sf0.01",
        "messy": messy_dir,
        "empty": empty_dir,
    }

    def check(inputs, name):
        result_df = QUERIES[name](spark, str(input_dirs[inputs]))
        sql = get_sql_definition(QUERIES[name])
        if sql:
            assert_matches_sql(result_df, sql, input_dirs[inputs])
        else:
            assert collect_rows(result_df) == []

    side_by_side(check)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_every_sql_definition_returns_rows_on_messy_inputs(messy_dir):
    with connect(messy_dir) as connection:
        definitions = {
            name: sql
            for name, query in QUERIES.items()
            if (sql := get_sql_definition(query))
        }
        assert [
            name
            for name, sql in definitions.items()
            if not connection.sql(sql).fetchall()
        ] == []
