"""Session helpers: the shared scratch folder and the settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor can reach.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="jsonweave-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the path where it was found here.

    Needed where the package is not installed but lies in a folder, which then has to be
    present on all machines.
    """
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([PACKAGE_ROOT, *paths])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run's intermediate output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df):
    """Writes ``df`` once to the shared folder and returns a DataFrame reading it back.

    Used for small decoded projections that a job reads more than once, so the bodies are
    parsed a single time; the checkpoint lives in the shared folder and survives the loss
    of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
