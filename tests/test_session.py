"""Tests for scratch paths, temporary Spark settings and concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from rowyard.session import run_concurrently, new_scratch_path, temporary_settings


def make_mock_session(master, settings):
    """Return a mock session with only the attributes that ``new_scratch_path`` uses."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://made-up/shared/"}
    )
    first = new_scratch_path(cluster_session, "x")
    second = new_scratch_path(cluster_session, "x")
    assert first != second
    assert first.startswith("hdfs://made-up/shared/x-")


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn", {}), "x")
    local_session = make_mock_session("local[2]", {})
    assert new_scratch_path(local_session, "x").startswith(
        local_session.sparkContext.getCheckpointDir()
    )


def test_temporary_settings_are_reverted_after_failure(spark):
    before = spark.conf.getAll
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(ZeroDivisionError), temporary_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == before


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []

    def run_slow_action():
        time.sleep(0.2)
        results.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert results == [3]
