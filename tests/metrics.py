"""Count the rows that Spark tasks read and shuffle, using a temporary event log for each measurement."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read by all tasks during `action`. The session must not run other jobs concurrently."""
    with tempfile.TemporaryDirectory() as log_dir:
        events = _capture_events(spark, action, Path(log_dir))
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written during `action`. The session must not run other jobs concurrently."""
    with tempfile.TemporaryDirectory() as log_dir:
        events = _capture_events(spark, action, Path(log_dir))
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def _capture_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "measured", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "measured").read_bytes().splitlines()))
