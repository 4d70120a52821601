"""Loading the Parquet tables of a data folder, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CALL_TABLES = ("interactions", "interaction_updates", "legacy_interactions", "reps", "ivr_reasons")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name it, because executors cannot read each other's local disks. A
    session whose master is ``local`` gets a fresh folder of its own where it is unset.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder that all executors share"
            )
        configured = tempfile.mkdtemp(prefix="callguard-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/callguard/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared folder and read it back.

    Used where a plan branches: each branch then scans the written table, with column
    pruning, instead of recomputing everything upstream of it. A join with a written table
    can also be split where one key has very many rows, and Spark knows the table's size
    when it chooses between a broadcast and a shuffle.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
