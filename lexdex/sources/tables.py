"""Readers for the input tables, with repeated deliveries removed.

Each input may hold exact copies of a row (a file listed twice, a block
delivered twice, a retried request).  Copies share a natural key, so one row
per key is kept.  Removing them with ``dropDuplicates`` would shuffle every
column, including whole file texts.  Instead the keys alone are counted (a
hash aggregate over the key columns), and when the set of repeated keys is
small enough to broadcast, the storage location of one copy per repeated
key is chosen among the repeated rows only, and a broadcast join drops the
other copies in place, without moving the wide rows at all.  Beyond that
bound the plain shuffle is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, default_parallelism, table_path

#: Largest number of repeated keys that is broadcast to drop copies in place.
MAX_BROADCAST_REPEATS = 2_000_000

_ROW_LOCATION = "__row_location"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables; fails when it is missing."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_located(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data with each row's storage location as an extra column."""
    df = spark.read.parquet(path)
    return df.withColumn(
        _ROW_LOCATION, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def drop_copies(df: DataFrame, keys: list[str], max_broadcast: int = MAX_BROADCAST_REPEATS) -> DataFrame:
    """Keep one row per key, assuming rows with equal keys are copies.

    ``df`` should come from :func:`read_located`; otherwise this falls back to
    ``dropDuplicates``.
    """
    if _ROW_LOCATION not in df.columns:
        return df.dropDuplicates(keys)
    # Both small tables are stored, as every pass over the result would compute them again.
    repeated = checkpointed(
        df.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies")).where(F.col("__copies") > 1).select(*keys)
    )
    n_repeated = repeated.count()
    if n_repeated == 0:
        return df.drop(_ROW_LOCATION)
    if n_repeated <= max_broadcast:
        keep = checkpointed(
            df.select(*keys, _ROW_LOCATION)
            .join(F.broadcast(repeated), keys, "left_semi")
            .groupBy(*keys)
            .agg(F.min(_ROW_LOCATION).alias("__keep"))
        )
        joined = df.join(F.broadcast(keep), keys, "left")
        kept = F.col("__keep").isNull() | (F.col(_ROW_LOCATION) == F.col("__keep"))
        return joined.where(kept).select(*[c for c in df.columns if c != _ROW_LOCATION])
    return df.drop(_ROW_LOCATION).dropDuplicates(keys)


def spread(df: DataFrame, *keys: str, scan: DataFrame | None = None) -> DataFrame:
    """Hash-spread a small input over the cores before heavy per-row work.

    A large input already arrives in many scan splits and is left alone; a
    small one (a single Parquet row group, say) would otherwise be tokenized
    by one task.  Splits are counted on ``scan``, a plain read of the data that
    ``df`` comes from; counting them on a plan with shuffles would run it.
    """
    n = default_parallelism(df.sparkSession)
    if (df if scan is None else scan).rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, *keys)


def unique_rows(spark: SparkSession, tables_dir: str, name: str, keys: list[str]) -> DataFrame:
    """One row per natural key of an input table."""
    return drop_copies(read_located(spark, table_path(tables_dir, name)), keys)


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder listing: one row per distinct file_id."""
    return unique_rows(spark, tables_dir, "text_files", ["file_id"])


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines: one row per distinct (file_path, byte_offset)."""
    return unique_rows(spark, tables_dir, "file_lines", ["file_path", "byte_offset"])


def file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox change feed: one row per distinct change_id."""
    return unique_rows(spark, tables_dir, "file_changes", ["change_id"])


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests: one row per distinct request_id."""
    return unique_rows(spark, tables_dir, "search_log", ["request_id"])


def stored_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored-lines table (part_file, line_no, line); its rows are never repeated."""
    return read_table(spark, tables_dir, name).select("part_file", "line_no", "line")
