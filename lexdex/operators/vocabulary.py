"""Word counts, the vocabulary and the stop list.

The stop list holds the first ``floor(V * percent / 100)`` words when the
vocabulary is ranked by frequency (descending) and then by word (ascending
code-point order), where V is the number of distinct words.  The cutoff is an
exact row count, so it can split a group of equally frequent words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import first_rows, with_global_rank

#: Most candidate words ranked with a plain top-k; more use exact ranking.
TOP_K_LIMIT = 200_000

#: Vocabulary size from which a stop list is found through the frequency
#: histogram.  Below it a top-k over the whole vocabulary is cheaper, and its
#: final merge holds at most this many rows.
HISTOGRAM_FROM = 2_000_000


def frequency_order():
    """freq descending, then word ascending (code-point order)."""
    return [F.col("freq").desc(), F.col("word").asc()]


def word_count(tokens: DataFrame) -> DataFrame:
    """(word, freq): occurrences per word, aggregated map-side before the shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def stop_count(vocab_size: int, percent: int) -> int:
    """floor(V * percent / 100) in integer arithmetic."""
    if not 0 <= percent <= 100:
        raise ValueError("percent must be an integer from 0 to 100")
    return vocab_size * percent // 100


@dataclass
class Vocabulary:
    """Stored word counts with their two totals."""

    word_counts: DataFrame
    vocab_size: int
    n_tokens: int

    @classmethod
    def of(cls, word_counts: DataFrame) -> "Vocabulary":
        """Checkpoint the counts (they feed several jobs) and read V and N in one pass."""
        return cls.of_stored(checkpointed(word_counts))

    @classmethod
    def of_stored(cls, stored: DataFrame) -> "Vocabulary":
        """Wrap counts that are already materialized (read from storage)."""
        row = stored.agg(F.count(F.lit(1)).alias("v"), F.sum("freq").alias("n")).first()
        return cls(stored, int(row["v"]), int(row["n"] or 0))

    def ranked(self) -> DataFrame:
        """(rank, word, freq) for the whole vocabulary."""
        return with_global_rank(self.word_counts, frequency_order(), self.vocab_size).select("rank", "word", "freq")

    def stop_words(self, percent: int = 1) -> DataFrame:
        """(rank, word, freq) of the stop list at ``percent``."""
        return most_frequent(self.word_counts, stop_count(self.vocab_size, percent), self.vocab_size)


def most_frequent(word_counts: DataFrame, k: int, vocab_size: int) -> DataFrame:
    """(rank, word, freq) of the first ``k`` words in frequency order.

    The frequency histogram gives the boundary frequency, the largest f such
    that at least ``k`` words occur f times or more.  Only the words at or
    above it (the first ``k`` and the ties at the boundary) are candidates,
    and they are filtered map-side.  Up to ``TOP_K_LIMIT`` candidates a top-k
    ranks them, whose final merge then sees only the candidates; more are
    ranked by the distributed ranking.  The vocabulary itself is never sorted.
    A vocabulary smaller than ``HISTOGRAM_FROM`` words goes straight to the
    top-k.
    """
    if k <= 0 or (vocab_size < HISTOGRAM_FROM and k <= TOP_K_LIMIT):
        return first_rows(word_counts, frequency_order(), k, vocab_size, TOP_K_LIMIT).select("rank", "word", "freq")
    boundary = boundary_frequency(word_counts, k)
    if boundary is None:
        candidates, n_candidates = word_counts, vocab_size
    else:
        freq, n_candidates, _ = boundary
        candidates = word_counts.where(F.col("freq") >= freq)
    top = first_rows(candidates, frequency_order(), min(k, n_candidates), n_candidates, TOP_K_LIMIT)
    return top.select("rank", "word", "freq")


def boundary_frequency(word_counts: DataFrame, k: int) -> tuple[int, int, int] | None:
    """(f, words with freq >= f, words with freq == f) for the largest f reached by ``k`` words.

    None when fewer than ``k`` words exist.

    The histogram has one row per distinct frequency.  Distinct frequencies
    f_1 < ... < f_m each belong to at least one word, so they sum to at most
    the token count N, which bounds m by sqrt(2 N): summing them in order in
    one task is safe.
    """
    hist = word_counts.groupBy("freq").agg(F.count(F.lit(1)).alias("n"))
    at_least = Window.orderBy(F.col("freq").desc()).rowsBetween(Window.unboundedPreceding, 0)
    row = (
        hist.withColumn("n_at_least", F.sum("n").over(at_least))
        .where(F.col("n_at_least") >= k)
        .orderBy(F.col("freq").desc())
        .select("freq", "n_at_least", "n")
        .first()
    )
    return None if row is None else (int(row["freq"]), int(row["n_at_least"]), int(row["n"]))


def sort_by_frequency(vocab: Vocabulary) -> DataFrame:
    """rank, word, freq for every word, freq descending then word ascending."""
    return vocab.ranked()


def vocabulary_size(vocab: Vocabulary, percent: int = 1) -> DataFrame:
    spark = vocab.word_counts.sparkSession
    return spark.createDataFrame(
        [(percent, vocab.n_tokens, vocab.vocab_size, stop_count(vocab.vocab_size, percent))],
        "percent int, n_tokens bigint, vocab_size bigint, stop_count bigint",
    )


def stop_words_at_percent(vocab: Vocabulary, percent: int = 1) -> DataFrame:
    k = stop_count(vocab.vocab_size, percent)
    return vocab.stop_words(percent).select("rank", "word", "freq", F.lit(k).cast("bigint").alias("stop_count"))


def stop_list_boundary(vocab: Vocabulary, percent: int = 1) -> DataFrame:
    """Cutoff frequency and how many equally frequent words fall on each side.

    The word ranked k has the boundary frequency f; all words more frequent
    are stopped, so the tied words stopped are k minus those.  The frequency
    histogram gives all three numbers without ranking any word.
    """
    spark = vocab.word_counts.sparkSession
    k = stop_count(vocab.vocab_size, percent)
    schema = "stop_count bigint, boundary_freq bigint, tied_stopped bigint, tied_indexed bigint"
    if k == 0:
        return spark.createDataFrame([(0, None, 0, 0)], schema)
    freq, n_at_least, n_tied = boundary_frequency(vocab.word_counts, k)
    tied_stopped = k - (n_at_least - n_tied)
    return spark.createDataFrame([(k, freq, tied_stopped, n_tied - tied_stopped)], schema)


def stop_rate_sweep(vocab: Vocabulary) -> DataFrame:
    """Stop-list size, stopped tokens, index size and longest list for percent 0..100.

    Words tied in frequency are interchangeable for these sums, so the
    frequency histogram is enough and the vocabulary is never ranked.  Going
    down the frequencies, each group of equally frequent words holds the ranks
    ``before + 1 .. before + n``.  The cutoff k of a percent lands in one group
    (stopped tokens = the tokens of all earlier groups plus ``k - before``
    times the group's frequency), and rank k + 1, the longest remaining list,
    in one group too.  Each group lists the percents whose cutoff it holds, so
    the 101 rows come from an explode and equi-joins on percent.
    """
    spark = vocab.word_counts.sparkSession
    v = vocab.vocab_size
    rates = spark.createDataFrame([(p, v * p // 100) for p in range(101)], "percent int, stop_count bigint")
    if v == 0:
        return rates.select(
            "percent", "stop_count", F.lit(0).cast("bigint").alias("stopped_tokens"),
            F.lit(0).cast("bigint").alias("n_postings"), F.lit(0).cast("bigint").alias("longest_list"),
        )
    hist = vocab.word_counts.groupBy("freq").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct frequency: at most sqrt(2 * n_tokens) rows (see boundary_frequency).
    earlier = Window.orderBy(F.col("freq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    groups = hist.select(
        "freq",
        "n",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.col("freq") * F.col("n")).over(earlier), F.lit(0)).alias("tokens_before"),
    )
    groups = checkpointed(groups)

    def ceil_div(numerator: str):
        """ceil(numerator / v) in integer arithmetic, for an SQL expression over the group's columns."""
        return F.expr(f"({numerator} + {v - 1}) div {v}")

    def percents(lo, hi):
        lo_c, hi_c = F.greatest(lo, F.lit(0)).cast("int"), F.least(hi, F.lit(100)).cast("int")
        return F.explode(F.when(lo_c <= hi_c, F.sequence(lo_c, hi_c)).otherwise(F.array().cast("array<int>")))

    # Percent p stops k = floor(v p / 100) words; k is in this group when before < k <= before + n.
    stopped = groups.select(
        percents(ceil_div("100 * (before + 1)"), ceil_div("100 * (before + n + 1)") - 1).alias("percent"),
        "freq", "before", "tokens_before",
    )
    # Rank k + 1 is in this group when before <= k <= before + n - 1.
    longest = groups.select(
        percents(ceil_div("100 * before"), ceil_div("100 * (before + n)") - 1).alias("percent"),
        F.col("freq").alias("longest_list"),
    )
    stopped_tokens = F.coalesce(
        F.col("tokens_before") + (F.col("stop_count") - F.col("before")) * F.col("freq"), F.lit(0)
    ).cast("bigint")
    return (
        rates.join(stopped, "percent", "left")
        .join(longest, "percent", "left")
        .select(
            "percent",
            "stop_count",
            stopped_tokens.alias("stopped_tokens"),
            (F.lit(vocab.n_tokens) - stopped_tokens).cast("bigint").alias("n_postings"),
            F.coalesce("longest_list", F.lit(0)).cast("bigint").alias("longest_list"),
        )
    )
