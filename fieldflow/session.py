"""Session settings and the shared output folder of the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings a cluster deployment should carry; get_session applies them locally.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "fieldflow", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; it is read from the
    session.  Only when nothing is set and the master is local does this pick a
    fresh folder of its own and register it as the checkpoint directory; on a
    cluster, where each executor would write to its own disk, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("fieldflow.local.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="fieldflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("fieldflow.local.checkpoint.dir", root)
    return root.rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the written outputs of jobs that read ``data_dir``.

    ``fieldflow.output.dir`` wins when set; otherwise outputs live under the
    checkpoint root, in a folder named after the input so that two inputs never
    overwrite each other's results.
    """
    base = spark.conf.get("fieldflow.output.dir", None) or f"{checkpoint_root(spark)}/outputs"
    tag = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"
