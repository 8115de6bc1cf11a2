"""Ranking of movements pending review by their deviation from the ledger's baseline.

The baseline consists of counts, minima and maxima, so it is deterministic. Pending movements do not contribute to it,
and each is scored independently of the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    size,
    when,
)

from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import null_to_zero
from bursar.plans.joins import salted_lookup_join
from bursar.plans.ordered import rank_descending
from bursar.session import materialize, run_concurrently

# Minimum movement counts for an amount or sign baseline and for an hour baseline, respectively.
ESTABLISHED, ESTABLISHED_HOURS = 20, 200
# A misplaced decimal point inflates an amount by at least this factor.
SLIP = 10
# The surprisal, in nats, that scores as half a violation.
_SCORE_MIDPOINT = 5.0

_TRADED = ["asset", "sub_type"]
_CONDUCT = ["account", "sub_type"]
_HOLDING = ["account", "asset"]


class _CheckResult(NamedTuple):
    """Whether a movement violates an established baseline (`breaks`), and its surprisal in nats (`surprise`)."""

    breaks: Column
    surprise: Column


@dataclass(frozen=True)
class Habits:
    """Baseline statistics, aggregated into tables much smaller than the ledger.

    Attributes:
        amounts: Minimum and maximum amount per asset and type.
        conduct: Movement counts by sign and by hour, per account and type.
        holdings: Assets that each account has moved or held.
        accounts: Movement count per account.
    """

    amounts: DataFrame
    conduct: DataFrame
    holdings: DataFrame
    accounts: DataFrame

    @classmethod
    def learn(cls, ledger: DataFrame, positions: DataFrame) -> Habits:
        """Fit the baseline in one scan per table, skipping movements without a timestamp, key or nonzero amount."""
        valid_df = ledger.filter(
            all_not_null("booked_at", "account", "asset", "sub_type")
            & (col("quantity") != 0)
        )
        stats = materialize(
            valid_df.groupBy(
                "account",
                *_TRADED,
                F.hour("booked_at").alias("hour"),
                _is_credit().alias("credit"),
            ).agg(
                F.count("*").alias("n"),
                F.min(F.abs("quantity")).alias("least"),
                F.max(F.abs("quantity")).alias("most"),
            )
        )

        def count_movements(condition: Column) -> Column:
            return F.sum(when(condition, col("n")).otherwise(0))

        credit_count = count_movements(col("credit")).alias("credits")
        hourly_counts = array(
            *(count_movements(col("hour") == hour) for hour in range(24))
        ).alias("by_hour")
        amount_range = F.min("least").alias("least"), F.max("most").alias("most")
        holdings = stats.select(*_HOLDING, "n").union(
            positions.select(*_HOLDING, lit(0)).dropna()
        )
        tables = (
            stats.groupBy(*_TRADED).agg(F.sum("n").alias("alike"), *amount_range),
            stats.groupBy(*_CONDUCT).agg(
                F.sum("n").alias("peers"), credit_count, hourly_counts
            ),
            holdings.groupBy(*_HOLDING).agg(F.sum("n").alias("moved")),
            stats.groupBy("account").agg(F.sum("n").alias("activity")),
        )
        return cls(
            *run_concurrently(
                ledger.sparkSession, *(partial(materialize, table) for table in tables)
            )
        )

    def review(self, movements: DataFrame) -> DataFrame:
        """Add `broken_habits`, `score` and `review_rank` to each movement. Equal scores share a rank.

        The integer part of the score counts baseline violations: an `amount` more than `SLIP` times the maximum for
        its asset and type, a `sign` or `hour` never seen for its account and type, or an `asset` that its account
        never moved or held. The fractional part increases with the total surprisal of the four checks, so rare
        movements and those with little history are also ordered. Null or unknown values contribute nothing.
        """
        enriched = movements
        for lookup, join_keys, count_col in (
            (self.amounts, _TRADED, "alike"),
            (self.conduct, _CONDUCT, "peers"),
            (self.holdings, _HOLDING, "moved"),
            (self.accounts, ["account"], "activity"),
        ):
            enriched = salted_lookup_join(
                enriched, lookup, join_keys, count_col, ["mutation_id"]
            )
        checks = {
            "amount": _check_amount(),
            "sign": _check_sign(),
            "hour": _check_hour(),
            "asset": _check_asset(),
        }
        violations = array_compact(
            array(*(when(check.breaks, name) for name, check in checks.items()))
        )
        surprisal = sum(
            greatest(null_to_zero(check.surprise), lit(0.0))
            for check in checks.values()
        )
        scored = enriched.select(
            *movements.columns,
            violations.alias("broken_habits"),
            surprisal.alias("score"),
        )
        score = size("broken_habits") + col("score") / (col("score") + _SCORE_MIDPOINT)
        return rank_descending(
            materialize(scored.withColumn("score", score)),
            [],
            col("score"),
            "review_rank",
        )


def _is_credit() -> Column:
    return when(col("quantity") != 0, col("quantity") > 0)


def _check_amount() -> _CheckResult:
    """Check the amount against its historical range, down-weighting the surprisal for unreliable small samples."""
    amount, n = F.abs("quantity"), col("alike")
    log_excess = greatest(log(amount) - log("most"), log("least") - log(amount))
    return _CheckResult(
        (n >= ESTABLISHED) & (amount > SLIP * col("most")),
        log_excess * n / (n + ESTABLISHED),
    )


def _check_sign() -> _CheckResult:
    total = col("peers")
    sign_count = when(_is_credit(), col("credits")).when(
        ~_is_credit(), total - col("credits")
    )
    return _CheckResult(
        (total >= ESTABLISHED) & (sign_count == 0),
        _relative_surprisal(sign_count, total, 2),
    )


def _check_hour() -> _CheckResult:
    total = col("peers")
    hour_count = get("by_hour", F.hour("booked_at"))
    return _CheckResult(
        (total >= ESTABLISHED_HOURS) & (hour_count == 0),
        _relative_surprisal(hour_count, total, 24),
    )


def _check_asset() -> _CheckResult:
    is_new_asset = all_not_null("asset", "activity") & isnull("moved")
    return _CheckResult(is_new_asset, when(is_new_asset, log1p("activity")))


def _relative_surprisal(count: Column, total: Column, num_categories: int) -> Column:
    """Return a category's surprisal relative to a uniform distribution, with additive smoothing of 0.5."""
    return log((total + num_categories / 2) / (num_categories * (count + 0.5)))
