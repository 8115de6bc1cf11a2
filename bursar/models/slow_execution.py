"""Predicting at acceptance whether a quote will still be open five minutes later."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    pmod,
    rint,
    xxhash64,
)

from bursar.functions.numbers import null_to_zero
from bursar.functions.quotes import signed_amount
from bursar.session import materialize

SLOW_THRESHOLD = timedelta(minutes=5)

ASSET_BUCKETS = 128
HOURS_PER_BAND = 3

_NUMERIC_FEATURES = ("log_value", "no_value", "direction")
_CATEGORICAL_FEATURES = ("hour_band", "asset_bucket")
_TYPICAL_VALUE = 50.0
_PRIOR_PRECISION = 10.0
_HASHED_FEATURES = 1024
_TRAINING_PARTITIONS = 4


def is_slow() -> Column:
    """Return whether a quote was never executed or was executed more than `SLOW_THRESHOLD` after acceptance."""
    return col("executed_at").isNull() | (
        col("executed_at") - col("accepted_at") > SLOW_THRESHOLD
    )


def train(accepted: DataFrame) -> LogisticRegressionModel:
    """Fit a ridge logistic regression on a quote's value, side, time of day and asset.

    The features are discretized, so the quotes aggregate into a bounded number of weighted rows. The quotes are
    scanned once and the optimizer iterates over those rows, with fixed partitioning and ordering for reproducibility.
    One synthetic quote per class keeps the fit well-defined when the input is empty or has a single class.
    """
    synthetic_df = accepted.sparkSession.range(2).select(
        col("id").cast("double").alias("label")
    )
    quotes = accepted.withColumn("label", is_slow().cast("double")).unionByName(
        synthetic_df, allowMissingColumns=True
    )
    keys = [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES, "label"]
    training_df = materialize(
        _extract_features(quotes)
        .groupBy(*keys)
        .count()
        .repartition(_TRAINING_PARTITIONS, *keys)
        .sortWithinPartitions(*keys)
    )
    penalty = _PRIOR_PRECISION / training_df.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, tol=1e-4
    )
    return regression.fit(_vectorize(training_df))


def score(model: LogisticRegressionModel, accepted: DataFrame) -> DataFrame:
    """Add each quote's `probability` of slow execution. `executed_at` and `rfq_id` are never used as features."""
    scored = model.transform(_vectorize(_extract_features(accepted)))
    return scored.select(
        *accepted.columns,
        F.round(vector_to_array("probability")[1], 6).alias("probability"),
    )


def _extract_features(quotes: DataFrame) -> DataFrame:
    log_value = log(col("quote_quantity") / _TYPICAL_VALUE)
    return quotes.withColumns(
        {
            "log_value": rint(
                greatest(least(null_to_zero(log_value), lit(16.0)), lit(-16.0)) * 4
            )
            / 4,
            "no_value": log_value.isNull().cast("double"),
            "direction": null_to_zero(signed_amount(lit(1.0))),
            "hour_band": floor(hour("accepted_at") / HOURS_PER_BAND).cast("string"),
            "asset_bucket": pmod(xxhash64("base_asset"), lit(ASSET_BUCKETS)).cast(
                "string"
            ),
        }
    )


def _vectorize(features_df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="categories",
        numFeatures=_HASHED_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(features_df))
