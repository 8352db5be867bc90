"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach;
    jobs refuse to fall back to a machine-local folder there.  Only a local
    session (tests, a laptop) gets a fresh temporary folder when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder)"
            )
        # A core setting cannot change in a running session; the context's
        # checkpoint folder can, and later calls read it back.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flashframe-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/flashframe/{job}/{uuid.uuid4().hex}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (reliable checkpoint to shared storage)."""
    shared_root(spark)
