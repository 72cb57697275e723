"""Pairs of words that share lines more often than chance explains."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

#: Score that independent words pass once in a thousand pairs.
CHANCE = 10.83
#: Different words of a line that one row pairs with others.
WORDS_AT_ONCE = 64
#: Pairs that one task makes and counts, so that it can hold the different ones in memory.
PAIRS_PER_TASK = 2_000_000


def pairs_in_lines(lines: DataFrame, n_pairs: int) -> DataFrame:
    """(word_a, word_b) for every two words of a line, ``n_pairs`` in all.

    Lines that have too many pairs for the tasks that read them are read by several tasks,
    each of which makes the pairs of other first words.  So the pairs are spread, but equal
    ones of the same lines still meet in one task.
    """
    parts = max(1, math.ceil(n_pairs / lines.rdd.getNumPartitions() / PAIRS_PER_TASK))
    numbers = lines.sparkSession.range(0, parts, 1, parts).withColumnRenamed("id", "part")
    # This kind of join has a task for every partition of lines and every part, and moves no rows.
    lines = lines.crossJoin(numbers.hint("shuffle_replicate_nl"))
    last = F.ceil(F.size("words") / WORDS_AT_ONCE).cast("int") - 1
    firsts = lines.select("words", "part", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    some = F.slice("words", F.col("block") * WORDS_AT_ONCE + 1, F.lit(WORDS_AT_ONCE))
    firsts = firsts.select("words", "part", "block", F.posexplode(some).alias("k", "word_a"))
    firsts = firsts.where(F.pmod(F.xxhash64("word_a"), F.lit(parts)) == F.col("part"))
    later = F.slice("words", F.col("block") * WORDS_AT_ONCE + F.col("k") + 2, F.size("words"))
    return firsts.select("word_a", F.explode(later).alias("word_b"))


def words_found_together(lines: DataFrame, least_shared: int = 2, least_score: float = CHANCE) -> DataFrame:
    """(word_a, word_b, n_both, n_a, n_b, score) for pairs whose shared lines are more than chance explains.

    ``lines`` has ``words``, the distinct words of a line, sorted.  The score is the log-likelihood
    ratio of the lines with both words, one of them and neither, against independent words.

    Pairs are counted where lines are read, so a pair of frequent words is one partial
    count a task.  A line of m different words has m * (m - 1) / 2 pairs; a long one is cut
    into blocks of words, each of which is paired with all later words in a row of its own.
    """
    lines = checkpointed(lines.where(F.size("words") > 0))
    size = F.size("words").cast("bigint")
    n_lines, twice = lines.agg(F.count(F.lit(1)), F.sum(size * (size - 1))).first()
    counts = checkpointed(lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    pairs = pairs_in_lines(lines, (twice or 0) // 2).groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n_both"))
    pairs = pairs.where(F.col("n_both") >= least_shared)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}")), f"word_{side}")

    a, b, both = F.col("n_a"), F.col("n_b"), F.col("n_both")

    def part(found: Column, one: Column, other: Column) -> Column:
        expected = one.cast("double") * other / n_lines
        return F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)

    n = F.lit(n_lines)
    score = 2 * (part(both, a, b) + part(a - both, a, n - b) + part(b - both, n - a, b) + part(n - a - b + both, n - a, n - b))
    likely = pairs.where(both > a.cast("double") * b / n_lines).withColumn("score", score)
    return likely.where(F.col("score") >= least_score).select("word_a", "word_b", "n_both", "n_a", "n_b", "score")
