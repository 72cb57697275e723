"""Token totals for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

#: Neighbouring lengths whose sums are taken together before the totals of longer ones are added.
BAND = 1024


def _from_longest(band: str, order: str, column: str) -> Column:
    return F.sum(column).over(Window.partitionBy(band).orderBy(F.desc(order)))


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length: what a context limit of that many tokens means for the documents.

    - ``length``, ``n_documents``: documents of exactly this length
    - ``n_at_least``, ``tokens_at_least``: documents this long or longer, and their tokens
    - ``tokens_within``: tokens of all documents when each is cut to this length
    - ``share_up_to``: share of documents that fit, so the smallest length with at
      least share q is the q-quantile

    Rows with a null length are left out; without others the result is empty.
    """
    counts = lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("length")).agg(F.count(F.lit(1)).alias("n_documents"))
    counts = checkpointed(counts.withColumn("tokens", F.col("length") * F.col("n_documents")).withColumn("band", F.floor(F.col("length") / BAND)))
    bands = counts.groupBy("band").agg(F.sum("n_documents").alias("n"), F.sum("tokens").alias("t")).withColumn("all", F.lit(0))
    bands = bands.select("band", (_from_longest("all", "band", "n") - F.col("n")).alias("n_longer"), (_from_longest("all", "band", "t") - F.col("t")).alias("t_longer"))
    totals = counts.agg(F.sum("n_documents").alias("documents"), F.sum("tokens").alias("all_tokens")).first()
    n, tokens = (F.lit(x or 0).cast("long") for x in totals)
    return (
        counts.join(bands, "band")
        .withColumn("n_at_least", _from_longest("band", "length", "n_documents") + F.col("n_longer"))
        .withColumn("tokens_at_least", _from_longest("band", "length", "tokens") + F.col("t_longer"))
        .select(
            "length",
            "n_documents",
            "n_at_least",
            "tokens_at_least",
            (tokens - F.col("tokens_at_least") + F.col("length") * F.col("n_at_least")).alias("tokens_within"),
            ((n - F.col("n_at_least") + F.col("n_documents")) / n).alias("share_up_to"),
        )
    )


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens of all documents when each is cut to ``limit``, for any limit."""
    tokens = F.sum(F.least("length", F.lit(limit)) * F.col("n_documents"))
    return histogram.agg(tokens).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; None without documents."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("length")).first()[0]
