"""Session settings for chain workloads.

``tune`` applies SQL settings that the plans rely on.  ``checkpoint_root``
returns the shared folder for checkpoints and intermediate tables: the one the
cluster names in ``spark.checkpoint.dir``.  Only when that is unset (a local
test session) does it create a private folder of its own.  Below it,
``table_path`` names tables that stay and ``scratch_path`` intermediate ones,
which are deleted when the session's JVM ends.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every chainlens plan expects.  AQE re-plans joins and coalesces
# partitions at run time from real sizes; skew-join splitting handles the hot
# sender of a large exchange wallet; requireAllClusterKeysForCoPartition=false
# lets the ledger join reuse the hash partitioning of transactions on
# transaction_hash instead of shuffling the largest table a second time.
PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.filterPushdown": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in PLAN_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "chainlens") -> SparkSession:
    """A local session for tests and single-machine runs, UI off, tuned."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)


_OWN_ROOT: dict[str, str] = {}
_SCRATCH: dict[tuple[str, str], str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` from the session (the shared cluster folder).
    When it is unset, as in a local test session, a private folder is created
    once per session and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    app_id = sc.applicationId
    if app_id not in _OWN_ROOT:
        _OWN_ROOT[app_id] = tempfile.mkdtemp(prefix="chainlens-")
        sc.setCheckpointDir(os.path.join(_OWN_ROOT[app_id], "rdd"))
    return _OWN_ROOT[app_id]


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for a table that outlives the session."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def discard_at_exit(spark: SparkSession, folder: str) -> None:
    """Delete an existing folder, made by this session, when its JVM ends."""
    path, fs = hadoop_path(spark, folder)
    fs.deleteOnExit(path)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and the file system that it lies in."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for one intermediate table, deleted when the session's JVM ends."""
    key = spark.sparkContext.applicationId, checkpoint_root(spark)
    if key not in _SCRATCH:
        folder = table_path(spark, "scratch")
        path, fs = hadoop_path(spark, folder)
        fs.mkdirs(path)
        discard_at_exit(spark, folder)
        _SCRATCH[key] = folder
    return f"{_SCRATCH[key]}/{name}-{uuid.uuid4().hex[:12]}"
