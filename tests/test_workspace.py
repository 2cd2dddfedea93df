"""Tests for checkpoint directory resolution and cleanup of staged intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from moatwatch.workspace import get_checkpoint_dir, stage, temporary_folders


def test_cleanup_removes_only_data_staged_inside_context(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_folders():
        stage(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert staged_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
