"""Tests for workspace folder resolution and concurrent actions."""

from types import SimpleNamespace

import pytest

from climatally import workspace


def test_output_defaults_to_unique_folder_under_checkpoint_dir(
    spark, tmp_path, setting
):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", str(tmp_path))
    first_dir, second_dir = (
        workspace.resolve_output_folder(spark, None) for _ in range(2)
    )
    assert first_dir.startswith(f"{tmp_path}/") and first_dir != second_dir
    assert workspace.resolve_output_folder(spark, "chosen") == "chosen"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(4).count())]
        )
    assert results == [4]
