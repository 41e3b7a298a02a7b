from pathlib import Path
from types import SimpleNamespace

import pytest

from snapshot_lake import storage


def test_scratch_folder_is_unique_and_under_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    scratch_dir = storage.scratch_folder(spark, "test")
    assert scratch_dir.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir != storage.scratch_folder(spark, "test")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_own_folder_deletes_only_its_directory_and_only_on_success(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), storage.own_folder(
        spark, str(tmp_path)
    ) as failed_dir:
        raise ZeroDivisionError
    with storage.own_folder(spark, str(tmp_path)) as succeeded_dir:
        storage.write_bytes(spark, f"{succeeded_dir}/marker")
    assert list(tmp_path.iterdir()) == [Path(failed_dir)]
