"""Run the queries with custom desk names, limits and close hour to check that no defaults are hardcoded."""

from __future__ import annotations

import re

import pytest

from bursar import Desk
from bursar.queries.catalog import QUERIES, get_sql_definition
from tests import messy
from tests.builders import make_books
from tests.compare import assert_matches_sql

DESK = Desk(
    fx_asset="CHF",
    usd_stables=("FDUSD", "USD", "DAI", "PYUSD"),
    settlement_asset="PYUSD",
    trading_account="DEALING",
    farming_account="LENDING",
    bank_account="VAULT",
    client_account="CUSTOMERS",
    custody_account="TRUSTEE",
    close_hour=10,
    break_threshold=1250,
    delta_limit=150,
)
RENAMES = {
    "EUR": "CHF",
    "USDC": "DAI",
    "USDT": "PYUSD",
    "SI": "DEALING",
    "YIELD_FARM": "LENDING",
    "BANK": "VAULT",
    "CLIENT": "CUSTOMERS",
    "CLIENT_CUSTODY": "TRUSTEE",
}
OTHER_LIMITS = {
    r"([<>]=?) 2000\b": r"\1 1250",
    r"([<>]=?) 100\b": r"\1 150",
    r"100\.0::": "150.0::",
    "22 HOUR": "10 HOUR",
}


def apply_renames(value):
    return (
        re.sub(r"\w+", lambda match: RENAMES.get(match[0], match[0]), value)
        if isinstance(value, str)
        else value
    )


def rewrite_sql_for_other_desk(sql):
    for pattern, replacement in OTHER_LIMITS.items():
        sql = re.sub(pattern, replacement, sql)
    return apply_renames(sql)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    tables = {
        name: [
            {column: apply_renames(value) for column, value in row.items()}
            for row in rows
        ]
        for name, rows in messy.tables(seed=6).items()
    }
    return make_books(spark, tmp_path_factory.mktemp("other"), DESK, **tables)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_sql_definition(query)]
)
def test_query_uses_custom_desk_settings(spark, side_by_side, books, name):
    def check(name):
        query = QUERIES[name]
        assert_matches_sql(
            query(spark, books),
            rewrite_sql_for_other_desk(get_sql_definition(query)),
            books.tables.root,
        )

    side_by_side(check)
