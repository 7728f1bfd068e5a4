"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "gearshift") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``spark.sql.codegen.hugeMethodLimit`` is 8000, the JVM's own limit for
    compiling a method: the cleaning stage parses many text columns, and its
    fused method would grow past what HotSpot compiles and run interpreted.
    Above the limit Spark compiles operators one by one instead, which is
    several times faster here.

    On a cluster leave ``master`` unset so the launcher decides.  Without
    ``shuffle_partitions`` Spark's own setting holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of grouped-map stages.

    Zips the installed package once per application and adds it with
    ``addPyFile``; Spark copies it to every executor.  Harmless where the
    package is already installed on the cluster.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    import gearshift

    pkg_dir = os.path.dirname(os.path.abspath(gearshift.__file__))
    out_dir = tempfile.mkdtemp(prefix="gearshift-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "gearshift"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="gearshift")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster must be shared storage.  Only a local session without that
    setting gets a private temporary folder of its own."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="gearshift-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and stream checkpoints, under
    ``checkpoint_base``."""
    base = checkpoint_base(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
