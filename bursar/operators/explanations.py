"""Search ledger movements and rewards for possible root causes of unexplained breaks."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.assets import is_stable
from bursar.functions.nulls import all_not_null
from bursar.functions.times import day_of, start_of_day
from bursar.operators.breaks import unexplained
from bursar.operators.flows import REPORTING_LAG, compute_daily_net_flows
from bursar.plans.joins import find_skewed_keys, join_in_lanes, join_lookup
from bursar.plans.latest import latest_per_key
from bursar.plans.ordered import Ordering
from bursar.plans.small import broadcast_if_small, pin
from bursar.session import materialize

_BREAK = ["run_id", "asset"]
_ASSET_DAY = ["asset", "day"]
_RECORD = ("source", "mutation_id", "recorded_at")
_ROUNDING = 1e-9
# Lower bound on a match's relative error, because rounded amounts can match exactly by chance.
_RESOLUTION = 1e-6
# Multiple-comparison factor: single suspects, suspects with evidence, and pairs can each match by chance.
_KINDS_OF_FIT = 3
# A movement is late-arriving if its `mutation_id` exceeds the average ID of movements booked this many days later.
_LATE_DAYS = 2


def explain_breaks(
    candidates: DataFrame,
    ledger: DataFrame,
    rewards: DataFrame,
    runs: DataFrame,
    margin: timedelta = timedelta(days=1),
    tolerance: float = 0.2,
    max_chance: float = 0.05,
    credible_chance: float = 0.005,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Find the one or two nearby records that best explain the largest break of each asset on a run's watch list.

    A suspect is a ledger movement or daily net reward within `margin` of the run, combined with a possible `cause`:

    - `lost`: recorded in the period but never reflected in the balances.
    - `repeated`: applied to the balances one more time than it was recorded.
    - `late`: recorded outside the period but applied to the balances within it.
    - `blank_amount`: dropped from the expected flows because of a blank amount.

    `evidence` is a supporting signal independent of the suspect's amount: a duplicate booking (`twin`), a
    `late_arrival` or a `blank_amount`.

    A single suspect matches if its relative residual is at most `tolerance`, and a pair if it is at most `tolerance`
    squared. The absolute residual must also be within the break threshold. `chance` is the expected number of equally
    close coincidental matches among the nearby records; a suspect with evidence is compared only with others that have
    evidence. Matches with `chance` above `max_chance` are dropped, so more nearby records require a closer match. A
    match is `credible` if its `chance` is at most `credible_chance`.

    Matches are ranked by credibility, then fewest suspects, then smallest residual. The result has one row per proposed
    suspect, or a single row with `items` = 0 for an unmatched break. `records` is the record count on the searched days.
    """
    unexplained_breaks = unexplained(candidates, desk).select(
        *_BREAK,
        "breaks_native",
        "breaks_nominal",
        "price_t",
        F.abs("breaks_nominal").alias("size"),
    )
    breaks = materialize(latest_per_key(unexplained_breaks, _BREAK, ["size"]))
    records = _build_candidate_records(ledger, rewards, desk)
    daily_stats = materialize(_aggregate_daily_stats(records))
    search_bounds = materialize(
        _compute_search_bounds(daily_stats, _explode_search_days(breaks, runs, margin))
    )

    # Prune with two bounds that never drop a match: one suspect in a pair must explain at least about half the break,
    # and the other at least the remainder left by the largest record.
    slack = tolerance**2 + _ROUNDING
    is_large = _explained_share("suspect") >= 0.5 - slack
    feasible_breaks = breaks.join(
        search_bounds.filter(col("largest_share") >= 0.5 - slack), _BREAK
    )
    skewed_keys = find_skewed_keys(daily_stats, _ASSET_DAY, "records")
    nearby_records = _join_nearby_records(
        records,
        _explode_search_days(feasible_breaks, runs, margin),
        skewed_keys,
        margin,
    )
    suspects = _suspects(nearby_records).filter(
        is_large | (_explained_share("suspect") >= 1 - col("largest_share") - slack)
    )
    proposals = _build_candidate_explanations(
        materialize(
            _with_neighbours(suspects.select(*breaks.columns, "suspect"), is_large)
        )
    )

    item_count = size("proposal")
    residual = col("residual_nominal")
    chance = col("chance")
    max_residual = least(
        col("size") * F.pow(tolerance, item_count), lit(desk.break_threshold)
    )
    sort_key = struct(
        chance > credible_chance,
        item_count.alias("items"),
        F.abs(residual),
        chance,
        residual,
        "proposal",
    )
    matches = proposals.filter(
        (F.abs(residual) <= max_residual) & (chance <= max_chance)
    )
    return (
        breaks.join(search_bounds, _BREAK, "left")
        .join(
            matches.groupBy(*_BREAK).agg(F.min(sort_key).alias("best")), _BREAK, "left"
        )
        .select(
            *_BREAK,
            "breaks_native",
            "breaks_nominal",
            coalesce("records", lit(0)).alias("records"),
            coalesce("best.items", lit(0)).alias("items"),
            coalesce("best.residual_nominal", "breaks_nominal").alias(
                "residual_nominal"
            ),
            "best.chance",
            coalesce(col("best.chance") <= credible_chance, lit(False)).alias(
                "credible"
            ),
            inline_outer("best.proposal"),
        )
    )


def _build_candidate_records(
    ledger: DataFrame, rewards: DataFrame, desk: Desk
) -> DataFrame:
    """Union the crypto ledger movements and daily rewards under a common schema."""
    late_cutoffs = ledger.groupBy(
        date_sub(day_of("booked_at"), _LATE_DAYS).alias("day")
    ).agg(avg("mutation_id").alias("late_from"))
    ledger_with_day = ledger.filter(all_not_null("quantity")).withColumn(
        "day", day_of("booked_at")
    )
    movements = ledger_with_day.join(
        broadcast_if_small(pin(late_cutoffs)), "day", "left"
    ).select(
        "asset",
        "day",
        "account",
        lit("ledger").alias("source"),
        "mutation_id",
        col("booked_at").alias("recorded_at"),
        col("quantity").cast("double").alias("amount"),
        (col("mutation_id") > col("late_from")).alias("arrived_late"),
    )
    daily_rewards = compute_daily_net_flows(rewards, desk).select(
        "asset",
        col("flow_date").alias("day"),
        lit("reward").alias("source"),
        start_of_day(col("flow_date")).alias("recorded_at"),
        col("flow_native").alias("amount"),
        col("erased_native").alias("erased"),
    )
    return movements.unionByName(daily_rewards, allowMissingColumns=True).filter(
        ~is_stable(desk)
    )


def _explode_search_days(
    breaks: DataFrame, runs: DataFrame, margin: timedelta
) -> DataFrame:
    """Join each break to its run's timestamps and explode it to one row per `day` in its search period."""
    start, end = col("time_t_1"), col("time_t")
    periods = breaks.join(
        broadcast_if_small(runs).filter(start <= end).select("run_id", start, end),
        "run_id",
    )
    days = sequence(day_of(start - margin), day_of(end + REPORTING_LAG + margin))
    return periods.withColumn("day", explode(days))


def _aggregate_daily_stats(records: DataFrame) -> DataFrame:
    """Return the record count and the largest absolute amount that one record could explain, per asset and day."""
    max_amount = F.max(greatest(F.abs("amount"), F.abs("erased")))
    return records.groupBy(*_ASSET_DAY).agg(
        count("*").alias("records"), max_amount.alias("largest")
    )


def _compute_search_bounds(daily_stats: DataFrame, days: DataFrame) -> DataFrame:
    """Return each break's record count over its search `days` and the largest share that one record could explain."""
    share = col("largest") / F.abs("breaks_native")
    by_break = days.join(daily_stats, _ASSET_DAY).groupBy(*_BREAK)
    return by_break.agg(
        F.sum("records").alias("records"), F.max(share).alias("largest_share")
    )


def _join_nearby_records(
    records: DataFrame, days: DataFrame, skewed_keys: DataFrame, margin: timedelta
) -> DataFrame:
    """Join each break to its asset's records within `margin` of the run, adding `inside` (in the period) and `evidence`.

    The asset and day keys in `skewed_keys` are salted to distribute their records across tasks.
    """
    event_time = col("recorded_at")
    start = col("time_t_1")
    end = col("time_t")
    is_reward = col("source") == "reward"
    cutoff = when(is_reward, end + REPORTING_LAG).otherwise(end)
    is_in_period = when(is_reward, event_time >= start).otherwise(
        event_time > start
    ) & (event_time <= cutoff)

    search_keys = days.select(*_ASSET_DAY).distinct()
    relevant_records = materialize(
        join_in_lanes(records, search_keys, _ASSET_DAY, skewed_keys, _RECORD, "inner")
    )
    booking_keys = ["asset", "source", "account", "recorded_at", "amount"]
    duplicates = (
        relevant_records.groupBy(*booking_keys)
        .agg(count("*").alias("bookings"))
        .filter("bookings > 1")
    )
    evidence = when(all_not_null("bookings"), "twin").when(
        col("arrived_late"), "late_arrival"
    )
    return (
        join_in_lanes(
            join_lookup(relevant_records, duplicates, booking_keys),
            days,
            _ASSET_DAY,
            skewed_keys,
            _RECORD,
            "inner",
        )
        .filter(event_time.between(start - margin, cutoff + margin))
        .withColumns({"inside": is_in_period, "evidence": evidence})
    )


def _suspects(nearby_records: DataFrame) -> DataFrame:
    """Explode each record to one row per applicable cause, with its effect on the gap under that cause."""
    is_in_period = col("inside")
    amount = col("amount")
    evidence = col("evidence")
    effects_by_cause = {
        "lost": (when(is_in_period, -amount), evidence),
        "repeated": (when(is_in_period, amount), evidence),
        "late": (when(~is_in_period, amount), evidence),
        "blank_amount": (when(is_in_period, col("erased")), lit("blank_amount")),
    }
    suspect_structs = (
        struct(
            *_RECORD,
            lit(cause).alias("cause"),
            effect.alias("effect_native"),
            cause_evidence.alias("evidence"),
        )
        for cause, (effect, cause_evidence) in effects_by_cause.items()
    )
    return nearby_records.withColumn(
        "suspect", explode(array(*suspect_structs))
    ).filter(col("suspect.effect_native") != 0)


def _explained_share(suspect_col: str) -> Column:
    return col(f"{suspect_col}.effect_native") / col("breaks_native")


def _with_neighbours(suspects: DataFrame, is_large: Column) -> DataFrame:
    """Return each large suspect with the nearest suspects `below` and `above` the residual that it leaves.

    The best pair is always among these neighbours. Each large suspect adds a probe row keyed by its residual, which
    sorts next to the closest effects, so the search needs a sort instead of a cross join.
    """
    effect = col("suspect.effect_native")
    sort_entries = array(
        struct(effect.alias("at"), lit(False).alias("asks")),
        struct((col("breaks_native") - effect).alias("at"), lit(True).alias("asks")),
    )
    effect_order = Ordering(_BREAK, ["at", "asks", "suspect"])
    neighbour = when(~col("asks"), col("suspect"))
    ordered = effect_order.split(
        suspects.select("*", inline(sort_entries)).filter(~col("asks") | is_large)
    )
    ordered = effect_order.reversed().previous(
        effect_order.previous(ordered, {"below": neighbour}), {"above": neighbour}
    )
    return ordered.filter("asks").select(*suspects.columns, "below", "above")


def _build_candidate_explanations(large_suspects: DataFrame) -> DataFrame:
    """Propose each large suspect alone and paired with each neighbour, and compute the residual and `chance`.

    The density of coincidental matches is estimated from the break's suspects. For singles, it uses the number of
    suspects between half and twice the break size. For pairs, it uses the spacing of the neighbours around each large
    suspect's residual.
    """
    is_comparable = _explained_share("suspect") <= 2
    has_evidence = col("suspect.evidence").isNotNull()
    residual_share = 1 - _explained_share("suspect")
    spacing = coalesce(_explained_share("above"), residual_share + 0.5) - coalesce(
        _explained_share("below"), residual_share - 0.5
    )
    densities = large_suspects.groupBy(*_BREAK).agg(
        (count_if(is_comparable) / math.log(4)).alias("singles"),
        (count_if(is_comparable & has_evidence) / math.log(4)).alias("backed_singles"),
        F.sum(1 / greatest(F.abs(spacing), lit(_RESOLUTION))).alias("pairs"),
    )

    def pair_with(neighbour_col: str) -> Column:
        suspect_key, neighbour_key = (
            struct(*(col(f"{side}.{field}") for field in _RECORD))
            for side in ("suspect", neighbour_col)
        )
        return when(
            all_not_null(neighbour_col) & (suspect_key != neighbour_key),
            sort_array(array("suspect", neighbour_col)),
        )

    proposal_array = array_compact(
        array(array("suspect"), pair_with("below"), pair_with("above"))
    )
    explained_amount = aggregate(
        "proposal", lit(0.0), lambda acc, suspect: acc + suspect["effect_native"]
    )
    residual = (col("breaks_native") - explained_amount) * col("price_t")
    density = when(size("proposal") > 1, col("pairs")).when(
        has_evidence, col("backed_singles")
    )
    relative_error = greatest(F.abs(residual) / col("size"), lit(_RESOLUTION))
    chance = _KINDS_OF_FIT * 2 * relative_error * density.otherwise(col("singles"))
    proposals = join_lookup(large_suspects, densities, _BREAK).withColumn(
        "proposal", explode(proposal_array)
    )
    return proposals.withColumns({"residual_nominal": residual, "chance": chance})
