from types import SimpleNamespace

import pytest

from sparkmart.session import run_in_parallel, new_scratch_dir, get_checkpoint_dir


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dirs = {new_scratch_dir(spark) for _ in range(2)}
    assert len(scratch_dirs) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in scratch_dirs
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, lambda: "done") == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
