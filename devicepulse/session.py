"""Session-level helpers: where jobs keep their state and scratch tables.

Jobs that write tables (daily output, commit logs, quarantines, streaming
checkpoints) place them under the shared folder the cluster names in
``spark.checkpoint.dir``. The folder must be visible to every executor, so
a machine-local temporary folder is never chosen here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set, a local-mode session (one JVM, so a local folder is
    shared by all its executors) gets a fresh scratch folder of its own; on a
    cluster the call fails, because a job that writes state must not guess a
    path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext; the server's setting rules.
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set on the server")
        return path.rstrip("/")
    if path and not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the SparkContext's folder.
        sc.setCheckpointDir(path)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="devicepulse-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/devicepulse/{job}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    return spark.read.parquet(table_path(sf_dir, name))


def read_log(spark: SparkSession, sf_dir: str, name: str = "activity_log"):
    """The topic log table of a folder."""
    return read_table(spark, sf_dir, name)


def materialize(df):
    """Checkpoint ``df`` to the shared folder and return the checkpointed frame.

    Used for intermediates that several branches of a job read (such as the
    distinct day/device pairs), so the scan and parse under them run once
    and the lineage is cut; a lost executor re-reads the checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
