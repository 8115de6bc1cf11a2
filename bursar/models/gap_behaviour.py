"""Models of each asset's normal gap behaviour, fitted to the wide history table.

Each asset's history is a single row, so the length of its series array is bounded by the column count.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    regr_r2,
    regr_slope,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from bursar.functions.numbers import denoise
from bursar.operators.history import history_cells, normalize_history, to_long
from bursar.session import materialize, run_concurrently
from bursar.sources.schemas import parse_history_dates

FEATURES = ("activity", "drift", "jumpiness")

_NOISE_TOLERANCE = 0.000001
_POINTS_PER_TASK = 250_000
_KMEANS_RESTARTS = 8


def fit_drift(wide_df: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit a least-squares trend of gap against date per asset and predict the day after its last observation."""
    day = unix_date("history_date")
    value = col("diff_native")
    is_constant = F.min(value) == F.max(value)
    slope = when(is_constant, 0.0).otherwise(regr_slope(value, day))
    next_value = avg(value) + slope * (F.max(day) + 1 - avg(day))
    return (
        to_long(wide_df)
        .filter(value.isNotNull())
        .groupBy("asset")
        .agg(
            count("*").alias("points"),
            denoise(slope, _NOISE_TOLERANCE).alias("slope_per_day"),
            denoise(when(~is_constant, regr_r2(value, day)), _NOISE_TOLERANCE).alias(
                "r_squared"
            ),
            denoise(next_value, _NOISE_TOLERANCE).alias("next_value"),
        )
        .filter(col("points") >= min_points)
    )


def compute_gap_changes(wide_df: DataFrame, min_changes: int = 10) -> DataFrame:
    """Return `(asset, series)` with the gap's first differences, for assets with at least `min_changes` of them."""

    def diff(values: Column) -> Column:
        return array_compact(
            transform(values, lambda value, i: get(values, i + 1) - value)
        )

    series = _evaluate_once(
        array_compact(
            history_cells(parse_history_dates(wide_df.columns))["diff_native"]
        ),
        diff,
    )
    eligible_series = F.filter(
        array(series), lambda changes: size(changes) >= min_changes
    )
    return normalize_history(wide_df).select(
        "asset", explode(eligible_series).alias("series")
    )


def compute_adaptive_limits(wide_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the mean and standard deviation of each asset's daily changes, sigma-clipping until convergence."""

    def summarize(values: Column, passes: Column) -> Column:
        def build_state(mean: Column) -> Column:
            stddev = sqrt(
                try_divide(
                    _array_sum(values, lambda x: (x - mean) * (x - mean)),
                    size(values) - 1,
                )
            )
            return struct(
                values.alias("kept"),
                passes.alias("passes"),
                mean.alias("mean"),
                stddev.alias("deviation"),
            )

        return _evaluate_once(
            try_divide(_array_sum(values, lambda x: x), size(values)), build_state
        )

    def clip(state: Column, iteration: Column) -> Column:
        def update_state(values: Column) -> Column:
            return when(
                size(values) < size(state["kept"]), summarize(values, iteration)
            ).otherwise(state)

        inliers = F.filter(
            state["kept"],
            lambda x: F.abs(x - state["mean"]) <= num_stddevs * state["deviation"],
        )
        not_converged = state["passes"] == iteration - 1
        return when(not_converged, _evaluate_once(inliers, update_state)).otherwise(
            state
        )

    final_state = aggregate(
        sequence(lit(1), size("series")), summarize(col("series"), lit(0)), clip
    )
    return (
        compute_gap_changes(wide_df)
        .select(
            "asset",
            size("series").cast("long").alias("changes"),
            inline(array(final_state)),
        )
        .select(
            "asset",
            "changes",
            size("kept").cast("long").alias("kept"),
            col("passes").cast("long").alias("rounds"),
            denoise(col("mean"), _NOISE_TOLERANCE).alias("mean_change"),
            when(array_min("kept") == array_max("kept"), 0.0)
            .otherwise(col("deviation"))
            .alias("deviation"),
        )
    )


def build_gap_features(wide_df: DataFrame) -> DataFrame:
    """Compute the three `FEATURES`, each in [0, 1], for every asset with a non-constant gap.

    `activity` is the fraction of days with a change. `drift` is the absolute net change and `jumpiness` is the
    largest absolute change, both as a fraction of the total absolute change.
    """
    change = col("change")
    abs_change = F.abs("change")
    return (
        compute_gap_changes(wide_df)
        .select("asset", explode("series").alias("change"))
        .groupBy("asset")
        .agg(
            (count_if(change != 0) / count("*")).alias("activity"),
            try_divide(F.abs(F.sum(change)), F.sum(abs_change)).alias("drift"),
            try_divide(F.max(abs_change), F.sum(abs_change)).alias("jumpiness"),
        )
        .filter(col("activity") > 0)
    )


def cluster_gaps(wide_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the output of `build_gap_features` with each asset's k-means `cluster_id`.

    Centroids are fitted to the exact features, which are first repartitioned and sorted by value so the result does
    not depend on the input partitioning. A single run can converge to a poor local optimum or leave a cluster empty,
    so the best of several restarts is selected: fewest empty clusters, then lowest training cost. There are fewer
    than `num_clusters` clusters only if there are fewer distinct feature vectors.
    """
    features = materialize(build_gap_features(wide_df))
    distinct = features.groupBy(*FEATURES).count()
    num_points = distinct.count()
    if num_points < 2:
        return features.withColumn("cluster_id", lit(0))

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    partitioned = distinct.repartition(
        math.ceil(num_points / _POINTS_PER_TASK), *FEATURES
    ).sortWithinPartitions(*FEATURES)
    points = assembler.transform(materialize(partitioned))
    # Random initialization always gives k distinct centroids. The default may find fewer, which makes Spark fail.
    column_params = {"weightCol": "count", "predictionCol": "cluster_id"}
    kmeans = partial(
        KMeans,
        k=min(num_clusters, num_points),
        initMode="random",
        maxIter=100,
        tol=0,
        **column_params,
    )
    fits = run_concurrently(
        wide_df.sparkSession,
        *(partial(kmeans(seed=seed).fit, points) for seed in range(_KMEANS_RESTARTS)),
    )
    best = min(
        fits,
        key=lambda fit: (
            fit.summary.clusterSizes.count(0),
            float(f"{fit.summary.trainingCost:.6g}"),
        ),
    )
    return best.transform(assembler.transform(features)).drop("features")


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise recompute it for every array element."""
    return transform(array(value), func)[0]
