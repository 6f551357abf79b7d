"""Session settings and storage locations.

The caller owns the SparkSession. Jobs read two settings from it:

- ``spark.bozor.lakeRoot``: where silver tables, bronze landings and reports
  are written. When unset, a ``bozor`` folder under ``spark.checkpoint.dir``
  is used, so the cluster's shared folder holds everything the jobs write.
- ``spark.checkpoint.dir``: the shared folder of the cluster. Only a local
  session that has neither setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

LAKE_ROOT_KEY = "spark.bozor.lakeRoot"
CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that suit the jobs at any scale: adaptive execution coalesces small
# shuffle partitions and splits skewed ones (one reseller account or one
# best-selling product can hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (the file names already taken) lives in RocksDB on local
    # disk with checkpointed changes, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "bozor", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings and no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update({"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"})
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a fresh scratch folder."""
    root = _conf(spark, CHECKPOINT_KEY)
    if not root:
        checkpoint_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if checkpoint_dir.isDefined():
            root = checkpoint_dir.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} (or {LAKE_ROOT_KEY}) to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="bozor-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Base folder of the bronze, silver and report tables."""
    root = _conf(spark, LAKE_ROOT_KEY)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/bozor"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_started_at() -> datetime:
    """The load time stamp of a run: one instant shared by every row written."""
    return datetime.now(timezone.utc)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be inspected with the os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with the scheme and authority of the file system it resolves to."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system so that any storage URI, and a
    scheme-less path on the cluster's default file system, resolve as Spark resolves them."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match `pattern` and hold a completely written table."""
    hadoop_path, fs = _hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [found.getPath().getParent().getName() for found in fs.globStatus(hadoop_path) or []]
