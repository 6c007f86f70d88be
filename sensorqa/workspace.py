"""Scratch locations for jobs that write: always under the session's checkpoint folder.

On a cluster that folder is shared storage named by ``spark.checkpoint.dir``;
nothing is written to a machine-local temporary folder.  Every call gives a
new, uniquely named location, so runs never collide and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session's context."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        spark.sparkContext.setCheckpointDir(configured)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/sensorqa/{name}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, name: str = "sensorqa") -> str:
    """Creates a new database stored under the checkpoint folder and returns its name."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, f"warehouse-{db}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
