"""The index build: word counts, the stop list and positional postings.

The build reads its corpus twice, as the three stored jobs do: a cheap
pass that tokenizes whole texts for the word counts, and a second pass that
numbers lines and positions for the postings.  Tokens are never cached: they
are an order of magnitude larger than the text they come from.

Stored layout (all Parquet, written once into a new output folder):

* ``word_counts/``  (word, freq)
* ``stop_words/``   (rank, word, freq)
* ``postings/``     (word, doc, line_no, pos) in folders ``bucket=b``, where
  b is a hash of the word modulo a bucket count that grows with the index
  (recorded in ``postings/_layout``).  A lookup of one word lists and reads
  only its bucket's folder, however many files the whole index has, and
  inside it only the row groups whose min/max bounds hold the word, since
  every file is sorted by word.  A word with more postings than one task
  writes is spread over several tasks; the stored word counts say which words
  those are, so no sampling pass over the postings (which would tokenize the
  whole corpus a second time) is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.index import POSTING_COLUMNS, remove_stop_words
from ..operators.skew import KeyCounts, restrict_to_keys
from ..operators.text import corpus_token_positions, tokenize
from ..operators.vocabulary import Vocabulary, stop_count, word_count
from ..session import default_parallelism

#: Most postings in a stored file (about 50 MB of Parquet).
POSTINGS_PER_FILE = 5_000_000

#: Postings that one task sorts and writes, to several files: an index of 10^13
#: postings takes 100,000 tasks, which one job can keep track of.
POSTINGS_PER_TASK = 100_000_000

#: Postings per bucket folder aimed for (about 40 files).
POSTINGS_PER_BUCKET = 200_000_000

#: Most words spread over several tasks through a broadcast table of them.
#: Only words with more than POSTINGS_PER_TASK postings qualify, so there are
#: at most n_tokens / POSTINGS_PER_TASK of them.
MAX_SPREAD_WORDS = 1_000_000


@dataclass
class IndexParts:
    """A computed (not necessarily stored) index."""

    vocab: Vocabulary
    stop_words: DataFrame  # rank, word, freq
    stop_count: int
    postings: DataFrame  # word, doc, line_no, pos
    percent: int

    @property
    def n_stopped_tokens(self) -> int:
        row = self.stop_words.agg(F.sum("freq").alias("s")).first()
        return int(row["s"] or 0)


def index_parts(corpus: DataFrame, percent: int = 1, word_counts_path: str | None = None) -> IndexParts:
    """Compute the vocabulary, the stop list and a postings plan for a corpus (doc, text).

    When ``word_counts_path`` is given the counts are stored there and read
    back (that is the lineage cut); otherwise they are checkpointed.
    """
    return index_parts_of(
        tokenize(corpus, keep=()), corpus_token_positions(corpus, keep=("doc",)), percent, word_counts_path
    )


def index_parts_of(
    count_tokens: DataFrame, positions: DataFrame, percent: int = 1, word_counts_path: str | None = None
) -> IndexParts:
    """As :func:`index_parts`, from a token table (word) for counting and a positions table.

    The two inputs are separate plans over the same text: counting needs no
    line numbers, so it can skip the work that numbers them.
    """
    counts = word_count(count_tokens)
    if word_counts_path is None:
        vocab = Vocabulary.of(counts)
    else:
        counts.write.parquet(word_counts_path)
        vocab = Vocabulary.of_stored(counts.sparkSession.read.parquet(word_counts_path))
    k = stop_count(vocab.vocab_size, percent)
    stop = vocab.stop_words(percent)
    postings = remove_stop_words(positions, stop, k).select(*POSTING_COLUMNS)
    return IndexParts(vocab, stop, k, postings, percent)


def bucket_of(word, n_buckets: int):
    """The bucket folder of a word: a hash of it modulo ``n_buckets``."""
    return F.pmod(F.xxhash64(word), F.lit(n_buckets))


def write_postings(
    postings: DataFrame,
    path: str,
    n_rows: int,
    word_counts: DataFrame,
    per_task: int = POSTINGS_PER_TASK,
    per_bucket: int | None = None,
) -> DataFrame:
    """Store postings in word-hash bucket folders, each file sorted by word.

    Returns the stored table: the postings columns and their bucket.

    ``word_counts`` (word, freq) bounds each word's number of postings.  A word
    with more than ``per_task`` of them gets ``ceil(freq / per_task)`` tasks,
    chosen by a hash of (doc, line_no), so no task writes much more than its
    share however skewed the words are.  With several buckets, rows are
    partitioned on (bucket, task within the bucket), so a task writes the
    files of about one bucket.
    """
    spark = postings.sparkSession
    n_tasks = max(default_parallelism(spark), -(-n_rows // per_task))
    n_buckets = postings_buckets(n_rows, per_bucket)
    tasks_per_bucket = max(1, -(-n_tasks // n_buckets))
    spread = word_counts.where(F.col("freq") > per_task).select(
        "word", F.ceil(F.col("freq") / F.lit(per_task)).cast("int").alias("__tasks")
    )
    # With no more postings than one task writes, no word can need several tasks.
    n_spread = 0 if n_rows <= per_task else spread.count()
    if n_spread == 0:
        part = F.lit(0)
    else:
        spread = F.broadcast(spread) if n_spread <= MAX_SPREAD_WORDS else spread
        postings = postings.join(spread, "word", "left")
        part = F.coalesce(F.pmod(F.xxhash64("doc", "line_no"), F.col("__tasks")), F.lit(0))
    if n_buckets == 1:
        task_key = [F.col("word"), F.col("__part")]
    else:
        # Hash-assigned (bucket, task) keys keep each task to about one bucket's files.
        task_key = [F.col("bucket"), F.pmod(F.xxhash64("word", "__part"), F.lit(tasks_per_bucket))]
    (
        postings.withColumn("__part", part)
        .withColumn("bucket", bucket_of(F.col("word"), n_buckets))
        .repartition(n_tasks, *task_key)
        .sortWithinPartitions("bucket", *POSTING_COLUMNS)
        .select(*POSTING_COLUMNS, "bucket")
        .write.partitionBy("bucket")
        .option("maxRecordsPerFile", POSTINGS_PER_FILE)
        .parquet(path)
    )
    spark.createDataFrame([(n_buckets,)], "n_buckets bigint").write.parquet(f"{path}/_layout")
    return spark.read.parquet(path)


def postings_buckets(n_rows: int, per_bucket: int | None = None) -> int:
    """Number of bucket folders for ``n_rows`` postings."""
    return max(1, -(-n_rows // (per_bucket or POSTINGS_PER_BUCKET)))


def bucketed_lookup(table: DataFrame, n_buckets: int, term: str) -> DataFrame:
    """Every posting of ``lower(term)`` in a listed bucketed postings table (with its bucket column).

    The bucket of the folded literal is itself a constant, so Spark prunes
    the scan to that one folder before reading anything.
    """
    word = F.lower(F.lit(term))
    return table.where((F.col("bucket") == bucket_of(word, n_buckets)) & (F.col("word") == word)).select(
        *POSTING_COLUMNS
    )


def lookup(spark: SparkSession, path: str, term: str) -> DataFrame:
    """Every posting of ``lower(term)`` in postings stored by :func:`write_postings`.

    For a one-off lookup: only the folder of the word's bucket is listed and
    read, however many folders the index has.
    """
    n_buckets = int(spark.read.parquet(f"{path}/_layout").first()["n_buckets"])
    asked = spark.createDataFrame([(term,)], "term string").select(F.lower("term").alias("word"))
    row = asked.select("word", bucket_of(F.col("word"), n_buckets).alias("b")).first()
    try:
        stored_bucket = spark.read.parquet(f"{path}/bucket={row['b']}")
    except AnalysisException:
        return spark.createDataFrame([], "word string, doc string, line_no bigint, pos bigint")
    return stored_bucket.where(F.col("word") == F.lit(row["word"])).select(*POSTING_COLUMNS)


def postings_of_asked(spark: SparkSession, path: str) -> Callable[[KeyCounts], DataFrame]:
    """A postings source for searches of postings stored by :func:`write_postings`.

    Only the folders of the asked words' buckets are read; the driver gets their
    numbers, at most one per folder.
    """
    n_buckets = int(spark.read.parquet(f"{path}/_layout").first()["n_buckets"])

    def source(asked: KeyCounts) -> DataFrame:
        buckets = asked.counts.select(bucket_of(F.col(asked.key), n_buckets).alias("bucket")).distinct().collect()
        stored = spark.read.parquet(path).where(F.col("bucket").isin([r["bucket"] for r in buckets]))
        return restrict_to_keys(stored.select(*POSTING_COLUMNS), asked)

    return source


@dataclass
class StoredIndex:
    word_counts: DataFrame
    stop_words: DataFrame
    postings: DataFrame  # word, doc, line_no, pos
    vocab_size: int
    n_tokens: int
    stop_count: int
    postings_table: DataFrame  # the stored folders as listed once: postings and their bucket
    n_buckets: int

    def lookup(self, term: str) -> DataFrame:
        """Every posting of one word, ignoring its case, read from its bucket folder only."""
        return bucketed_lookup(self.postings_table, self.n_buckets, term)


def build_index(corpus: DataFrame, out_dir: str, percent: int = 1) -> StoredIndex:
    """Build and store word counts, the stop list and the postings of a corpus (doc, text).

    ``out_dir`` must not hold a build yet: tables are never replaced, so an
    earlier build stays intact and a rerun goes to a new folder, where it
    gives tables identical to the first run's.  A failing step raises.
    """
    return store_parts(
        lambda path: index_parts(corpus, percent, word_counts_path=path), out_dir
    )


def store_parts(compute, out_dir: str) -> StoredIndex:
    """Run ``compute(word_counts_path)`` and store its stop list and postings beside the counts."""
    parts = compute(f"{out_dir}/word_counts")
    spark = parts.postings.sparkSession
    parts.stop_words.write.parquet(f"{out_dir}/stop_words")
    stop = spark.read.parquet(f"{out_dir}/stop_words")
    n_postings = parts.vocab.n_tokens - parts.n_stopped_tokens
    table = write_postings(parts.postings, f"{out_dir}/postings", n_postings, parts.vocab.word_counts)
    return StoredIndex(
        parts.vocab.word_counts,
        stop,
        table.select(*POSTING_COLUMNS),
        parts.vocab.vocab_size,
        parts.vocab.n_tokens,
        parts.stop_count,
        table,
        postings_buckets(n_postings),
    )
