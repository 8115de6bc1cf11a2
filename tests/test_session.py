from __future__ import annotations

from types import SimpleNamespace

import pytest

from bursar.session import (
    DEFAULT_SETTINGS,
    new_scratch_dir,
    get_shared_dir,
    run_concurrently,
)


def make_fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_default_settings_apply_unless_overridden(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert spark.conf.get(provider_key) == DEFAULT_SETTINGS[provider_key]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_dir(session).startswith("hdfs:///shared/bursar-")
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {})[0])


def test_local_session_falls_back_to_default_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [get_shared_dir(session)] == checkpoint_dirs


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
