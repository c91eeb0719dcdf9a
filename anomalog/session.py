"""Session settings and cluster plumbing the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings a session running these jobs should carry. Adaptive execution
# re-plans joins from measured shuffle sizes: it turns a join into a broadcast
# only when the side it measured is small, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.worker.reuse": "true",
    "spark.ui.enabled": "false",
}

_SHIPPED_FLAG = "anomalog.package.shipped"


def build_session(master: str = "local[*]", app_name: str = "anomalog", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    makes it the context's checkpoint folder so ``DataFrame.checkpoint`` works.
    A local session without either gets a temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] == "local":
        configured = tempfile.mkdtemp(prefix="anomalog-shared-")
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return configured


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Python functions that run inside tasks are imported by module name on the
    workers, so the package is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_FLAG, "") == "1" or getattr(sc, "_anomalog_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    out_dir = tempfile.mkdtemp(prefix="anomalog-pkg-")
    archive = os.path.join(out_dir, "anomalog.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._anomalog_shipped = True
