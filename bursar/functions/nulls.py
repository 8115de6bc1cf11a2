"""Null-check predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Return whether all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
