"""Tests for intermediate result locations and Spark config scoping."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillflow import session, workspace


def make_mock_session(master, **conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_run_paths_use_configured_checkpoint_dir():
    spark = make_mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        workspace.generate_run_path(spark, "job") for _ in range(2)
    )
    assert (
        first_path.startswith("hdfs:///shared/tillflow/job-")
        and first_path != second_path
    )
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_session(master))


def test_local_mode_does_not_require_checkpoint_dir():
    assert Path(workspace.get_shared_folder(make_mock_session("local[2]"))).is_dir()


def test_settings_are_restored_even_after_an_error(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, session.MAX_GROUP_ROWS.key: 5}
    with pytest.raises(KeyError), session.settings(spark, overrides):
        assert (
            session.shuffle_partitions(spark),
            session.MAX_GROUP_ROWS.value(spark),
        ) == (3, 5)
        raise KeyError
    assert session.shuffle_partitions(spark) == 8
    assert session.MAX_GROUP_ROWS.value(spark) == session.MAX_GROUP_ROWS.default


def test_configure_preserves_existing_session_tuning(spark):
    tuned_session = spark.newSession()
    tuned_session.conf.set("spark.sql.files.openCostInBytes", "16m")
    assert (
        session.configure(tuned_session).conf.get("spark.sql.files.openCostInBytes")
        == "16m"
    )
    assert (
        tuned_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    )


@pytest.mark.parametrize("own, used", [("1g", 8 * 1024 * 1024), ("16k", 16 * 1024)])
def test_small_splits_temporarily_caps_max_partition_bytes(spark, own, used):
    key = "spark.sql.files.maxPartitionBytes"
    with session.settings(spark, {key: own}):
        with session.small_splits(spark):
            assert int(spark.conf.get(key)) == used
        assert spark.conf.get(key) == own
