"""Tests for the shared directory, cluster utilities and temporary Spark session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tickerloom import cluster
from tickerloom.cluster import (
    cached,
    checkpoint,
    run_in_parallel,
    new_scratch_path,
    get_shared_dir,
)
from tickerloom.session import temporary_defaults, temporary_settings

USER_SET_CONF_KEY = "spark.sql.shuffle.partitions"
UNSET_CONF_KEY = "spark.sql.files.minPartitionNum"


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_checkpoint_writes_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(10)).count() == 10
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints


@pytest.mark.parametrize(
    ("manager", "inside"),
    [(temporary_settings, ["3", "3"]), (temporary_defaults, ["8", "3"])],
)
def test_settings_are_restored_after_exception(spark, manager, inside):
    def get_conf_values():
        return [
            spark.conf.get(key, None) for key in (USER_SET_CONF_KEY, UNSET_CONF_KEY)
        ]

    with pytest.raises(ConnectionError), manager(
        spark, {USER_SET_CONF_KEY: "3", UNSET_CONF_KEY: "3"}
    ):
        assert get_conf_values() == inside
        raise ConnectionError
    assert get_conf_values() == ["8", None]


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(10)) as df:
        assert df.is_cached
    assert not df.is_cached


def test_parallel_actions_preserve_order_and_propagate_exceptions(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)


def test_task_count_scales_with_input_file_size(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "100% of the+rows"
    spark.range(0, 1000, 1, 3).write.parquet(str(input_dir))
    n_bytes = sum(file.stat().st_size for file in input_dir.glob("part-*"))
    monkeypatch.setattr(cluster, "INPUT_BYTES_PER_TASK", 1)
    assert cluster.tasks_for_input(spark.read.parquet(str(input_dir))) == n_bytes
    assert cluster.tasks_for_input(spark.range(1000)) == 0
