"""Tests for scratch directories and parallel Spark actions."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from chartmill.session import (
    CHECKPOINT_DIR,
    run_in_parallel,
    create_scratch_folder,
    get_shared_folder,
)
from tests.sessions import session_settings


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Path
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_folders_are_unique_and_under_configured_checkpoint_dir(
    spark, tmp_path
):
    get_shared_folder(spark)
    allow_core_confs = session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    with allow_core_confs, session_settings(spark, {CHECKPOINT_DIR: str(tmp_path)}):
        folders = {Path(create_scratch_folder(spark, "test")) for _ in range(2)}
    assert folders == set(tmp_path.iterdir()) and len(folders) == 2


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        get_shared_folder(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(make_session_without_checkpoint_dir("yarn"))


def test_checkpoints_are_deleted_on_application_exit(tmp_path):
    script = f"""if True:
        from pyspark.sql import SparkSession
        from chartmill.session import materialize
        settings = {{"{CHECKPOINT_DIR}": "{tmp_path}", "spark.ui.enabled": "false"}}
        spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
        assert materialize(spark.range(3)).count() == 3
        spark.stop()
    """
    command = [sys.executable, "-c", script]
    repo_root = Path(__file__).parents[1]
    subprocess.run(command, cwd=repo_root, capture_output=True, check=True, timeout=120)
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]
