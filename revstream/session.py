"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Session time zone UTC keeps rendered
# times and date partitions in UTC; AQE coalesces small shuffles and splits
# skewed join partitions at run time; streaming state lives in RocksDB, off
# the JVM heap, with changelog checkpoints so each batch uploads only its
# changes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Work folders of sessions without spark.checkpoint.dir, by application.
_PRIVATE_ROOTS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "revstream",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables: the
    session's ``spark.checkpoint.dir``.

    Only a session whose tasks run in the calling process (master ``local`` or
    ``local[...]``) may leave it unset; it then gets a fresh private folder
    for its lifetime. On a cluster a missing setting is an error, since no
    folder of one machine would do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and every executor can reach")
    if context.applicationId not in _PRIVATE_ROOTS:
        _PRIVATE_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="revstream-")
        context.setCheckpointDir(_PRIVATE_ROOTS[context.applicationId])
    return _PRIVATE_ROOTS[context.applicationId]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A path under the work root that no other run uses; whoever writes there creates it."""
    return f"{work_root(spark)}/revstream/{job}/run-{uuid.uuid4().hex[:12]}"
