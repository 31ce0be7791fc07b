"""Reading the input tables and choosing where a job writes.

Input tables are Parquet files named ``<table>.parquet`` in one folder.  Jobs
write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
each run in a folder of its own, so runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    ``spark.checkpoint.dir``, or the context's checkpoint folder, or else the
    session's warehouse folder, which every executor can reach as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/roadstar/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
