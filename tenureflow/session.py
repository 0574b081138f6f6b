"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (periods, patches, one-row choices) are broadcast only when
# a row count proves them at most this size; beyond it the join is left to
# the optimizer, which shuffles both sides.
BROADCAST_ROW_LIMIT = 100_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, which is then registered as its
    checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tenureflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a row count shows it is within ``limit``.

    Meant for dimension tables read from storage; the count is one cheap job.
    Larger inputs are returned unchanged so the join falls back to a shuffle.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Plans that run Python on executors (pandas UDFs, stateful functions)
    call this first. The package is zipped once per Spark application on the
    driver and handed to ``addPyFile``, which serves it to the executors.
    A cluster that installs the package on its nodes does not need it, and
    it is harmless there.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    handle, path = tempfile.mkstemp(prefix="tenureflow-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
