import threading
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from bidloom.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_shared_dir,
    run_concurrently,
)


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_cluster_session({}))


def test_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_paths_and_checkpoints_use_reliable_storage(spark):
    assert (
        spark.conf.get(CHECKPOINT_DIR_KEY)
        in new_scratch_path(spark)
        != new_scratch_path(spark)
    )
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_actions_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
