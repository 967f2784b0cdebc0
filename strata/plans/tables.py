"""Access to a folder of tables and to the job's shared work folder.

A table folder holds one Parquet table per name as ``<folder>/<name>.parquet``.
Jobs that store layers on their own take a work folder from the session's
``spark.checkpoint.dir``, the shared location the cluster names for durable
intermediate data; no machine-local temporary folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered trip records: 19 text columns plus ``source_file``."""
    return read_table(spark, tables_dir, "taxi_trips")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
