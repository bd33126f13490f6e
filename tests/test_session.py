"""Test scratch directory resolution using stub local and cluster sessions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rainledger.session import new_scratch_path, get_shared_dir


def session(master, checkpoint_dir=None):
    conf = {"spark.master": master, "spark.checkpoint.dir": checkpoint_dir}
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_scratch_paths_are_unique_and_under_cluster_shared_dir():
    cluster_session = session("yarn", "hdfs:///shared/")
    first_path = new_scratch_path(cluster_session, "test")
    second_path = new_scratch_path(cluster_session, "test")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/rainledger-test-"
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_dir(session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(session(master))
