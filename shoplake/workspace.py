"""Shared working directory for jobs that persist tables, checkpoints or stream progress.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = _context_checkpoint_dir(spark)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return value.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder set on the SparkContext, when the session exposes one."""
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/shoplake/{label}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables of one job, in the session's warehouse directory.

    Tables outlive the run that wrote them, so they don't belong among checkpoints. But when executors run outside
    this process and nobody chose a warehouse directory, Spark's default may be on one machine only. Tables then go
    to the shared checkpoint folder, which every executor sees.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc = spark.sparkContext
    default = f"{sc._jvm.java.lang.System.getProperty('user.dir')}/spark-warehouse"
    in_process = re.fullmatch(r"local(\[.*\])?", sc.master)
    if not in_process and folder.removeprefix("file:").replace("//", "/") == default:
        return run_dir(spark, label)
    return f"{folder}/shoplake/{label}-{uuid.uuid4().hex[:12]}"
