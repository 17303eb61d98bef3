"""Spark session settings and shared working folders.

Jobs that write tables, checkpoint lineage or keep streaming state need a
folder every executor can reach. That is the cluster's
``spark.checkpoint.dir``; it is read from the session and only set here when
it is missing (a local session, as in tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "crease", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UTC session time zone."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none, one is set under the session's warehouse folder,
    which is where the session already writes managed tables.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_crease_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not context_dir:
        # DataFrame.checkpoint() writes under the context's folder: make it the same one.
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job`` inside the shared checkpoint folder.

    Whatever writes there creates the folder, so it appears on the file system
    that the path names, wherever that is.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
