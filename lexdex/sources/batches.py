"""Stored tables that grow by one folder for every batch of input.

A stream that was stopped may write its last batch again, with the same rows,
into the same folder.  Nothing is removed then, so whoever reads such a table
must count a row of a batch once, however often it is stored.  Every row names
its write, so :func:`read_batches_once` can leave out whole writes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed

#: Groups with rows in several writes that are told apart by a broadcast table of them, which so stays at a few MB.
MAX_BROADCAST_GROUPS = 50_000

_WRITE = "__write"


def add_batch(rows: DataFrame, path: str, batch: int | str) -> None:
    rows.withColumn(_WRITE, F.lit(uuid.uuid4().hex)).write.mode("append").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema``, which may name ``batch`` too, of all batches so far; no rows before the first batch."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(nothing.schema).parquet(path).select(*nothing.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing


def read_batches_once(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """As :func:`read_batches`, with one write of every batch: the one with most rows, as a stopped write may lack some.

    Only numbers of rows are compared, so the rows themselves are never shuffled.
    """
    stored = read_batches(spark, path, f"{schema}, batch string, {_WRITE} string")
    writes = stored.groupBy("batch", _WRITE).agg(F.count(F.lit(1)).alias("n"))
    kept = checkpointed(writes.groupBy("batch").agg(F.max_by(_WRITE, F.struct("n", _WRITE)).alias("kept")))
    # One row for every batch: a small table.
    return stored.join(F.broadcast(kept), "batch").where(F.col(_WRITE) == F.col("kept")).drop("batch", _WRITE, "kept")


def read_greatest(spark: SparkSession, path: str, schema: str, group: str, value: str) -> DataFrame:
    """As :func:`read_batches`, with the greatest ``value`` of rows that are equal in all other columns.

    A write must not have such rows itself.  So only groups that several writes have rows
    of are compared, and all other rows are read without a shuffle.
    """
    stored = read_batches(spark, path, f"{schema}, {_WRITE} string")
    writes = stored.select(F.col(group).alias("__group"), _WRITE).distinct().groupBy("__group").count()
    several = checkpointed(writes.where(F.col("count") > 1).select("__group"))
    n_several = several.count()
    rows = stored.drop(_WRITE)

    def greatest(some: DataFrame) -> DataFrame:
        return some.groupBy(*[c for c in rows.columns if c != value]).agg(F.max(value).alias(value))

    if n_several == 0:
        return rows
    if n_several > MAX_BROADCAST_GROUPS:
        return greatest(rows)
    among = F.col(group).eqNullSafe(F.col("__group"))
    alone = rows.join(F.broadcast(several), among, "left_anti")
    return alone.unionByName(greatest(rows.join(F.broadcast(several), among, "left_semi")))
