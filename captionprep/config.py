"""Session-level helpers: where jobs keep their output and checkpoints."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a fresh folder of its own; on a cluster a
    missing setting is an error, because a machine-local folder would not be seen
    by the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="captionprep-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder for job outputs "
        "and checkpoints"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers (once per context).

    Functions that run in Python workers (pandas UDFs, ``mapInPandas``) are
    imported there by module name.  On a cluster the package is installed on the
    executors like any other library, so nothing is shipped there.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="captionprep-pkg-")
    archive = shutil.make_archive(
        os.path.join(folder, "captionprep"), "zip", os.path.dirname(pkg), os.path.basename(pkg)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
