"""Anomaly scoring of ledger movements against each account's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log,
    map_from_entries,
    nvl,
    rint,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
)

from bursar.functions.nulls import all_not_null
from bursar.functions.numbers import null_to_zero
from bursar.plans.joins import join_lookup
from bursar.plans.ordered import rank_descending
from bursar.session import materialize

# Weight, in movements, of the desk-wide prior that smooths each account's profile.
PRIOR_PSEUDOCOUNT = 5
HOURS_PER_BAND = 3
# A movement with this score is about 150 times less likely than a typical one.
REVIEW_THRESHOLD = 5.0

_MIN_VARIANCE = 0.05
_PROFILE_KEY = ["account", "asset", "sub_type"]


def score_anomalies(
    ledger: DataFrame, positions: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each movement with its amount, sign, asset and hour surprisals, their sum `score` and the main `reason`.

    Surprisal measures how much less likely a movement is than a typical one for its account, in nats.
    Account statistics are leave-one-out, so an outlier cannot mask itself.
    Amounts are valued at the asset's mean snapshot price and compared within a movement type. Amounts of an unpriced
    asset are compared in units within that asset. Signs are compared within a movement type.
    Movements scoring at least `review_threshold` get a `review_rank`, in descending score order.
    """
    movements = ledger.select("mutation_id", "booked_at", *_PROFILE_KEY, "quantity")
    surprisals = {
        "amount": _amount_surprisal(),
        "sign": try_element_at("sign_surprises", _sign()),
        "asset": col("asset_surprise"),
        "hour": try_element_at("hour_surprises", _hour_band()),
    }
    rounded = {
        f"{feature}_surprise": rint(null_to_zero(value) * 1e4) / 1e4
        for feature, value in surprisals.items()
    }
    max_surprisal = greatest(*rounded)
    reason = coalesce(
        *(
            when(col(f"{feature}_surprise") == max_surprisal, feature)
            for feature in surprisals
        )
    )
    scored = materialize(
        join_lookup(movements, build_account_profiles(ledger, positions), _PROFILE_KEY)
        .withColumn("value", _abs_quantity() * col("price"))
        .withColumns(rounded)
        .select(*movements.columns, "value", *rounded)
        .withColumns(
            {"score": sum(map(col, rounded)), "reason": when(max_surprisal > 0, reason)}
        )
    )
    needs_review = col("score") >= review_threshold
    ranked = rank_descending(
        scored.filter(needs_review), [], col("score"), "review_rank"
    )
    return ranked.unionByName(scored.filter(~needs_review), allowMissingColumns=True)


def build_account_profiles(ledger: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one row of scoring statistics per account, asset and type, so the ledger is joined only once."""
    priced = positions.filter(all_not_null("asset") & (col("price") > 0))
    prices = priced.groupBy("asset").agg(avg("price").alias("price"))
    log_quantity = log(_abs_quantity())
    stats = ledger.groupBy(*_PROFILE_KEY).agg(
        count("*").alias("uses"),
        count(log_quantity).alias("n"),
        F.sum(log_quantity).alias("sum"),
        F.sum(log_quantity * log_quantity).alias("squares"),
        count_if(col("quantity") < 0).alias("negative"),
    )
    peer_key = array(
        when(all_not_null("price"), col("sub_type")),
        when(isnull("price"), nvl("asset", lit(""))),
    )
    stats = materialize(
        join_lookup(stats, prices, ["asset"]).withColumn("peers", peer_key)
    )
    assets = _compute_surprisals(stats, "asset").withColumnRenamed(
        "surprise", "asset_surprise"
    )
    hours = _build_surprisal_maps(
        ledger.withColumns({"hour": _hour_band(), "uses": lit(1)}), "hour"
    )
    by_sign = stats.selectExpr(
        "account", "sub_type", "stack(2, -1, negative, 1, n - negative) AS (sign, uses)"
    )
    profiles = join_lookup(
        stats.select(*_PROFILE_KEY, "price", "peers"), assets, ["account", "asset"]
    )
    profiles = join_lookup(
        profiles,
        _build_surprisal_maps(by_sign.filter("uses > 0"), "sign", "sub_type"),
        ["account", "sub_type"],
    )
    return join_lookup(
        profiles,
        join_lookup(_compute_amount_stats(stats), hours, ["account"]),
        ["account", "peers"],
    )


def _compute_amount_stats(stats: DataFrame) -> DataFrame:
    """Compute log-amount count, sum and sum of squares per account and `peers`, plus the desk mean and variance."""
    n = col("n")
    log_units = col("sum")
    log_price = null_to_zero(log("price"))
    per_account = stats.groupBy("account", "peers").agg(
        F.sum(n).alias("n"),
        F.sum(log_units + n * log_price).alias("sum"),
        F.sum(
            col("squares") + 2 * log_units * log_price + n * log_price * log_price
        ).alias("squares"),
    )
    mean, mean_square = (
        try_divide(F.sum(name), F.sum(n)) for name in ("sum", "squares")
    )
    desk = per_account.groupBy("peers").agg(
        mean.alias("desk_mean"), (mean_square - mean * mean).alias("desk_variance")
    )
    return join_lookup(per_account, desk, ["peers"])


def _amount_surprisal() -> Column:
    """Return half the squared z-score of the log value, minus its expected value of 0.5 and floored at zero."""
    log_value = log(coalesce("value", _abs_quantity()))
    loo_count = col("n") - 1
    loo_sum = col("sum") - log_value
    loo_sse = (
        col("squares")
        - log_value * log_value
        - null_to_zero(try_divide(loo_sum * loo_sum, loo_count))
    )
    mean = (loo_sum + col("desk_mean")) / (loo_count + 1)
    variance = (loo_sse + PRIOR_PSEUDOCOUNT * col("desk_variance")) / (
        loo_count + PRIOR_PSEUDOCOUNT
    )
    return greatest(
        ((log_value - mean) ** 2 / greatest(variance, lit(_MIN_VARIANCE)) - 1) / 2,
        lit(0.0),
    )


def _compute_surprisals(df: DataFrame, feature: str, *group_by: str) -> DataFrame:
    """Compute each `feature` value's surprisal in excess of the entropy of its account and `group_by` group."""
    uses = col("uses")
    account_keys = ["account", *group_by]
    counts = materialize(
        df.filter(all_not_null("account", feature))
        .groupBy(*account_keys, feature)
        .agg(F.sum(uses).alias("uses"))
    )
    per_value = counts.groupBy(*group_by, feature).agg(F.sum(uses).alias("desk_uses"))
    total = (
        F.sum("desk_uses").over(Window.partitionBy(*group_by))
        if group_by
        else counts.agg(F.sum(uses)).scalar()
    )
    per_value = per_value.withColumn("desk_share", col("desk_uses") / total)
    entropy = log(F.sum(uses)) - F.sum(uses * log(uses)) / F.sum(uses)
    per_account = counts.groupBy(*account_keys).agg(
        (F.sum(uses) - 1).alias("others"), entropy.alias("entropy")
    )
    smoothed_total = col("others") + PRIOR_PSEUDOCOUNT
    probability = (uses - 1 + PRIOR_PSEUDOCOUNT * col("desk_share")) / smoothed_total
    # Shrink toward zero for accounts with too little history for a reliable baseline.
    surprisal = (
        col("others")
        / smoothed_total
        * greatest(-log(probability) - col("entropy"), lit(0.0))
    )
    joined = join_lookup(
        join_lookup(counts, per_value, [*group_by, feature]), per_account, account_keys
    )
    return joined.select(*account_keys, feature, surprisal.alias("surprise"))


def _build_surprisal_maps(df: DataFrame, feature: str, *group_by: str) -> DataFrame:
    """Collect the surprisals of a low-cardinality feature into one map per account and `group_by` group."""
    by_value = map_from_entries(collect_list(struct(feature, "surprise")))
    return (
        _compute_surprisals(df, feature, *group_by)
        .groupBy("account", *group_by)
        .agg(by_value.alias(f"{feature}_surprises"))
    )


def _abs_quantity() -> Column:
    return F.abs(col("quantity").cast("double"))


def _sign() -> Column:
    return signum("quantity").cast("int")


def _hour_band() -> Column:
    return floor(hour("booked_at") / HOURS_PER_BAND)
