"""Exact global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order, sorted inside each partition and
numbered locally; a table with one row per partition (a proven, tiny size)
gives each partition its offset, and a broadcast join adds it.  The numbered
rows are checkpointed so the partition-local numbers are computed exactly once
and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, default_parallelism

#: Rows per range partition aimed for when numbering a large table.
ROWS_PER_PARTITION = 2_000_000


def with_global_rank(df: DataFrame, order: list[Column], n_rows: int, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, 3, ... following ``order``, which must be a total order.

    ``n_rows`` (the row count, already known to the caller) sizes the range
    partitioning.
    """
    spark = df.sparkSession
    n_parts = max(default_parallelism(spark), -(-n_rows // ROWS_PER_PARTITION))
    local = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id())
    )
    local = checkpointed(local)
    offsets = (
        local.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first"))
        .withColumn(
            "__before",
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
    )
    ranked = local.join(F.broadcast(offsets), "__part").withColumn(
        rank_col, (F.col("__before") + F.col("__local") - F.col("__first") + 1).cast("bigint")
    )
    return ranked.drop("__part", "__local", "__n", "__first", "__before")


def first_rows(df: DataFrame, order: list[Column], k: int, n_rows: int, limit_bound: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their rank, checkpointed.

    Up to ``limit_bound`` rows a top-k (partial heaps, then one merge of at
    most ``k`` rows per task) is cheapest; beyond it the exact distributed
    ranking is used and filtered.
    """
    if k <= 0:
        return with_rank_schema(df.limit(0), rank_col)
    if k <= limit_bound:
        top = checkpointed(df.orderBy(*order).limit(k))
        # k is bounded by limit_bound, so numbering these rows in one task is safe.
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return with_global_rank(df, order, n_rows, rank_col).where(F.col(rank_col) <= k)


def with_rank_schema(df: DataFrame, rank_col: str) -> DataFrame:
    return df.withColumn(rank_col, F.lit(None).cast("bigint"))
