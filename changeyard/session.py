"""Session construction and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Defaults for a local session; on a cluster these come from the submit config.
LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "changeyard", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A local session for tests and benchmarks.

    ``checkpoint_dir`` is only applied when the session does not already name
    one; clusters set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder jobs write their tables, checkpoints and stream state to.

    It is ``spark.checkpoint.dir``, which must be visible to every executor
    (HDFS, an object store, a shared mount).  When a session names none and a
    folder is required, the session's SQL warehouse directory is used, since
    it is shared storage wherever tables are kept.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root and required:
        root = join(spark.conf.get("spark.sql.warehouse.dir"), "_changeyard_work")
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return join(checkpoint_root(spark), "changeyard", f"{name}-{uuid.uuid4().hex[:12]}")


def join(*parts: str) -> str:
    """Join path parts with '/', keeping any scheme prefix of the first part."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is on the local disk, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None
