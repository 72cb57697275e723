"""Approximate vocabulary measures from mergeable sketches.

All three aggregate map-side into fixed-size sketches, so no count table of
the whole vocabulary is shuffled.  The estimates are for planning only; the
stop-list cutoff always uses the exact vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: HyperLogLog++ relative standard deviation (0.5%).
VOCAB_RSD = 0.005

#: Reporting band of the frequent-word summary, as shares of all tokens: every
#: word at or above REPORT_SHARE is reported, none below MIN_SHARE, and each
#: estimate lies within ERROR_SHARE of the true count.
REPORT_SHARE = 0.001
MIN_SHARE = 0.0005
ERROR_SHARE = 0.0005

#: Items tracked by each frequent-items sketch.  Its count error is at most
#: about 3.5 / SKETCH_ITEMS of all tokens, far inside ERROR_SHARE.
SKETCH_ITEMS = 65_536

#: Quantiles of posting-list length; the relative rank error is 1 / accuracy.
QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000


def vocabulary_estimate(tokens: DataFrame) -> DataFrame:
    """(n_tokens, vocab_estimate) in one aggregation."""
    return tokens.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tokens"),
        F.approx_count_distinct("word", VOCAB_RSD).cast("double").alias("vocab_estimate"),
    )


def top_words(tokens: DataFrame) -> DataFrame:
    """(word, est_freq) for the frequent words of a token table.

    At most 1 / MIN_SHARE words can reach MIN_SHARE of all tokens, so the
    sketch is asked for that many; words whose estimate reaches the middle of
    the reporting band are kept.
    """
    k = int(round(1 / MIN_SHARE))
    summary = tokens.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(word, {k}, {SKETCH_ITEMS})").alias("top"),
    )
    cut = (REPORT_SHARE + MIN_SHARE) / 2
    return (
        summary.select("n", F.explode("top").alias("t"))
        .select(F.col("t")["item"].alias("word"), F.col("t")["count"].cast("double").alias("est_freq"), "n")
        .where(F.col("est_freq") >= F.lit(cut) * F.col("n"))
        .select("word", "est_freq")
    )


def length_quantiles(lengths: DataFrame, column: str = "n_postings") -> DataFrame:
    """(q, length) for QUANTILES (approximate) and 1.0 (the exact maximum)."""
    row = lengths.agg(
        F.percentile_approx(column, QUANTILES, QUANTILE_ACCURACY).alias("qs"),
        F.max(column).alias("top"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES + [1.0]])
    return (
        row.select(qs.alias("qs_"), F.posexplode(F.concat("qs", F.array("top"))).alias("i", "length"))
        .select(F.col("qs_")[F.col("i")].cast("double").alias("q"), F.col("length").cast("bigint").alias("length"))
        .where(F.col("length").isNotNull())
    )
