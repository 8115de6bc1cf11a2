"""Jobs that train, save and apply the slow-execution model."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bursar.functions.times import timestamp_literal
from bursar.models import slow_execution


def train_model(quotes: DataFrame, output: str, before: datetime) -> None:
    """Train on quotes accepted before `before`, and save the model to `<output>/slow_execution_model`."""
    model = slow_execution.train(
        quotes.filter(col("accepted_at") < timestamp_literal(before))
    )
    model.write().overwrite().save(_location(output))


def score_quotes(quotes: DataFrame, output: str, since: datetime) -> DataFrame:
    """Score quotes accepted at or after `since` with the saved model, and include the actual `slow` label."""
    model = LogisticRegressionModel.load(_location(output))
    predictions = slow_execution.score(
        model, quotes.filter(col("accepted_at") >= timestamp_literal(since))
    )
    return predictions.select(
        "rfq_id", slow_execution.is_slow().alias("slow"), "probability"
    )


def _location(output: str) -> str:
    return f"{output}/slow_execution_model"
