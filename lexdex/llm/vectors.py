"""Which rows hold a vector that can be worked with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there, has an entry, and all its entries are finite numbers."""
    entries = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.coalesce(entries & (F.size(vector) > 0), F.lit(False))


def common_width(vectors: DataFrame, vector: str) -> tuple[int, int]:
    """How many vectors have the most frequent length, and that length: the greatest, where several are; (0, 0) without rows."""
    common = vectors.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return (common["count"], common["width"]) if common else (0, 0)
