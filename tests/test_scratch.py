"""Test that intermediate results go to shared storage and cleanup only removes library-owned paths."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rimeway.parallel import run_concurrently
from rimeway.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def get_local_paths(df) -> list[Path]:
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in get_local_paths(materialize(spark.range(5)))
    )


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    unscoped_paths = get_local_paths(materialize(spark.range(5)))
    with scratch_scope(spark):
        (scoped_paths,) = run_concurrently(
            spark, lambda: get_local_paths(materialize(spark.range(5)))
        )
        assert scoped_paths and all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(9).count())
        )
    assert finished == [9]
