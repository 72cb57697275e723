"""Session settings and the shared work folder.

Jobs that store tables or cut lineage write under the folder that the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, S3, ...); it is read from the session and never guessed.
Only a local session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Start (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName("lexdex")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for a local session.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting.  A non-local session without either is an
    error: a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexdex-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` under the session's checkpoint folder, cutting its lineage.

    The data is written to the shared folder, so it survives the loss of the
    executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _under_root(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark).rstrip("/"), "lexdex", *parts])


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job's stored tables, under the checkpoint folder.

    Every run writes to a folder of its own, so no run ever removes or
    replaces the output of another; the newest run's folder is the current
    output.
    """
    return _under_root(spark, job, f"run-{uuid.uuid4().hex}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint folder."""
    return _under_root(spark, "scratch", f"{name}-{uuid.uuid4().hex}")


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
