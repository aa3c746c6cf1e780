"""Session settings and shared storage locations.

Operators never create a session; they take the caller's.  Two settings
matter for correct results: the session time zone (all event times are UTC
instants) and a shared checkpoint folder for cutting lineage and for
streaming state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, the zone of every input table."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path that every executor
    can reach.  Only when the session has none (a local run or a test) is a
    private folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="eventide-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def build_session(
    app: str = "eventide",
    master: str = "local[*]",
    shuffle_partitions: int = 8,
) -> SparkSession:
    """A session with the settings the operators expect, for scripts and tests."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark context.

    Jobs that run Python on the executors (sink clients in
    ``foreachPartition``, pandas functions) need the package there.  When it
    was not shipped with ``--py-files``, it is zipped into the checkpoint
    root and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_eventide_shipped", False):
        return
    if "eventide" in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        sc._eventide_shipped = True
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    target = tempfile.mkdtemp(prefix="eventide-pyfiles-")
    archive = os.path.join(target, "eventide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    sc._eventide_shipped = True
