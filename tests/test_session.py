"""The checkpoint folder of sessions with and without the setting, each in a process of its own."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
SCRIPT = """
import sys
from sondekit.session import build_session, checkpoint_root
spark = build_session("local[1]", checkpoint_dir=sys.argv[1] or None)
root = checkpoint_root(spark)
assert root == checkpoint_root(spark)
assert spark.range(3).checkpoint().count() == 3
print("folder", root)
"""
CLUSTER = """
from types import SimpleNamespace as Fake
from sondekit.session import checkpoint_root
context = Fake(master="spark://host:7077", getCheckpointDir=lambda: None)
checkpoint_root(Fake(sparkContext=context, conf=Fake(get=lambda key, default: default)))
"""


def run(tmp_path, script, *args):
    # An empty folder of settings, so that nothing but the script chooses the folder.
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(ROOT)}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    return subprocess.run([sys.executable, "-c", script, *args], env=env, capture_output=True, text=True, timeout=120)


@pytest.mark.parametrize("named", [False, True])
def test_a_local_session_checkpoints_with_or_without_the_setting(tmp_path, named):
    done = run(tmp_path, SCRIPT, str(tmp_path / "shared") if named else "")
    assert done.returncode == 0, done.stderr[-2000:]
    assert (str(tmp_path / "shared") in done.stdout) == named


def test_a_cluster_without_the_setting_is_told_so(tmp_path):
    done = run(tmp_path, CLUSTER)
    assert done.returncode != 0 and "spark.checkpoint.dir" in done.stderr
