"""Predicates and signed-amount expressions for quotes and price ticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from bursar.functions.nulls import all_not_null

BUY = "BUY"
SELL = "SELL"
DELETE = "D"


def is_open() -> Column:
    """Return whether the quote has been accepted but not executed."""
    return all_not_null("accepted_at") & col("executed_at").isNull()


def is_executed() -> Column:
    """Return whether the quote has been both accepted and executed."""
    return all_not_null("accepted_at", "executed_at")


def amount_for_side(side: str, amount_col: str) -> Column:
    """Return the amount if the quote's side matches `side`, otherwise null."""
    return when(col("side") == side, col(amount_col))


def signed_amount(amount: Column | str) -> Column:
    """Return the amount for a buy, the negated amount for a sell, and null for any other side."""
    value = col(amount) if isinstance(amount, str) else amount
    return when(col("side") == BUY, value).when(col("side") == SELL, -value)


def is_valid_tick() -> Column:
    """Return whether the tick has a market timestamp and a positive price. Never evaluates to null."""
    return all_not_null("tick_at", "price") & (col("price") > 0)
