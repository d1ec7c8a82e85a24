"""The checkpoint folder comes from the session when it names one."""

import os
import subprocess
import sys
import tempfile
import time
from pathlib import Path

import chainlens
from chainlens.session import checkpoint_root, scratch_path, table_path


def test_checkpoint_root_uses_the_configured_folder(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert table_path(spark, "x").startswith(root + "/x-")
    assert scratch_path(spark, "x").startswith(root + "/scratch-")
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_configured_folder_is_applied(spark):
    # A fresh SparkContext is not available inside one test session, so check the branch directly.
    folder = tempfile.mkdtemp(prefix="configured-ckpt-")
    sc = spark.sparkContext
    sc._conf.set("spark.checkpoint.dir", folder)
    try:
        assert checkpoint_root(spark) == folder
    finally:
        sc._conf._jconf.remove("spark.checkpoint.dir")


WRITES_TWO_TABLES = """
from chainlens.session import local_session, scratch_path, table_path
spark = local_session(cores=1)
for path in (scratch_path(spark, "a"), table_path(spark, "b")):
    spark.range(3).write.parquet(path)
    assert spark.read.parquet(path).count() == 3
    print("PATH", path)
spark.stop()
"""


def test_only_scratch_tables_go_when_the_session_ends():
    ran = subprocess.run([sys.executable, "-c", WRITES_TWO_TABLES], cwd=Path(chainlens.__file__).parents[1], capture_output=True, text=True, check=True)
    scratch, table = [line.split()[1] for line in ran.stdout.splitlines() if line.startswith("PATH")]
    for _ in range(60):  # the JVM ends a little after Python
        if not os.path.exists(os.path.dirname(scratch)):
            break
        time.sleep(0.5)
    assert not os.path.exists(os.path.dirname(scratch)) and os.path.exists(table)
