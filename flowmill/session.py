"""Session setup, table loading and the shared work folder.

Every job in this library is a plain function over DataFrames. This module
holds the few things they share: a session builder with settings that suit
the jobs (UTC, adaptive execution, Arrow), a table loader that reads one
Parquet table from a folder, and the shared folder that streaming checkpoints,
written tables and lineage cuts go to.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "flowmill",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset so that the launcher decides, and
    set ``spark.checkpoint.dir`` to a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` when the cluster names one. Only a local
    session without that setting gets a fresh temporary folder of its own;
    a cluster session without it is an error, because a machine-local folder
    is not visible to the executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="flowmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the written table.

    The table survives the loss of executors (unlike a local checkpoint), is
    computed in a single pass (a reliable RDD checkpoint computes its input
    twice unless cached), and ends the lineage of everything before it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
