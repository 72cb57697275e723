"""Jobs over the inbox folder's change feed (the ``file_changes`` table).

:class:`InboxIndex` keeps an index current as batches of changes arrive and
ends exactly where a full rebuild over the current files would.  It stores, with
a new folder for every update:

* ``tokens``    (word, doc, line_no, pos, change_id): every token of the files
  put by the update, stop words included;
* ``counts``    (word, doc, change_id, freq): how often each file has each word;
* ``versions``  (path, changed_at, change_id, op, batch): which change now decides
  a path, and the update that holds its tokens.  It is written last.

A path's current version is its greatest (changed_at, change_id), so deletes
stay as tombstones and a late, older change never wins.  Only tokens that a
current version points to count.  So replaced files drop out, and so do those
of an update that stopped half way; applying its changes again completes it.
Only files that changed are ever tokenized, and an update reads versions alone.

The stop list follows from the counts of the current files, as a change can move
a word into or out of it, which changes postings of untouched files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as change_ops
from ..operators.index import POSTING_COLUMNS, remove_stop_words
from ..operators.text import corpus_token_positions
from ..operators.vocabulary import Vocabulary, stop_count
from ..session import checkpointed, scratch_dir, work_dir
from ..sources import tables
from ..sources.batches import add_batch, read_batches
from .build import build_index as store_index

#: Number of arrival-ordered batches the whole feed is replayed in.
REPLAY_BATCHES = 4


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "file_changes").select(
        "change_id", "path", "op", "text", "changed_at", "arrived_at"
    )


def current_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox folder's current files: path, doc, text, changed_at, change_id."""
    deciding = change_ops.deciding_changes(change_feed(spark, tables_dir), with_text=False)
    return change_ops.snapshot_rows(deciding, tables.file_changes(spark, tables_dir))


def corpus_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The inbox folder's current files; stored as a snapshot table keyed by path."""
    out = out_dir or work_dir(spark, "corpus_snapshot")
    current_files(spark, tables_dir).write.parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


def index_inbox_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the index of the inbox's current files (doc = path)."""
    out = out_dir or work_dir(spark, "index_inbox_snapshot")
    current_files(spark, tables_dir).write.parquet(f"{out}/snapshot")
    snapshot = spark.read.parquet(f"{out}/snapshot")
    docs = tables.spread(snapshot.select(F.col("path").alias("doc"), "text"), "doc")
    return store_index(docs, out, 1).postings


class InboxIndex:
    """An incrementally maintained index over a change feed, stored under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, percent: int = 1):
        self.spark = spark
        self.state_dir = state_dir
        self.percent = percent

    def current_versions(self) -> DataFrame:
        """(path, changed_at, change_id, op, batch): the change that decides each path, deletes included."""
        stored = read_batches(
            self.spark, f"{self.state_dir}/versions", "path string, changed_at timestamp, change_id bigint, op string, batch string"
        )
        latest = stored.groupBy("path").agg(F.max(F.struct("changed_at", "change_id", "op", "batch")).alias("c"))
        return latest.select("path", "c.*")

    def _of_current_files(self, part: str, schema: str) -> DataFrame:
        """Stored rows of current files; folders without any are not read where the list of files can be broadcast."""
        live = self.current_versions().where(F.col("op") == "put").select(F.col("path").alias("doc"), "change_id", "batch")
        stored = read_batches(self.spark, f"{self.state_dir}/{part}", f"{schema}, batch string")
        return stored.join(live, ["batch", "doc", "change_id"], "left_semi").drop("batch", "change_id")

    def apply(self, changes: DataFrame) -> int:
        """Apply one batch of changes; return the number of paths whose file changed."""
        candidates = change_ops.deciding_changes(changes)
        current = self.current_versions().drop("op", "batch")
        cur = current.select(*[F.col(c).alias(f"cur_{c}") for c in current.columns])
        joined = candidates.join(cur, F.col("path").eqNullSafe(F.col("cur_path")), "left")
        newer = F.col("cur_change_id").isNull() | (change_ops.version_key() > change_ops.version_key("cur_"))
        winners = checkpointed(joined.where(newer).select(*candidates.columns))
        changed = winners.count()
        if changed:
            update = f"update-{uuid.uuid4().hex}"
            puts = winners.where(F.col("op") == "put").select(F.col("path").alias("doc"), "text", "change_id")
            tokens = corpus_token_positions(puts, keep=("doc", "change_id")).select(*POSTING_COLUMNS, "change_id")
            add_batch(tokens, f"{self.state_dir}/tokens", update)
            stored = self.spark.read.parquet(f"{self.state_dir}/tokens/batch={update}")
            counts = stored.groupBy("word", "doc", "change_id").agg(F.count(F.lit(1)).alias("freq"))
            add_batch(counts, f"{self.state_dir}/counts", update)
            add_batch(winners.drop("text"), f"{self.state_dir}/versions", update)
        return changed

    def vocabulary(self) -> Vocabulary:
        """Word counts of the current files."""
        counts = self._of_current_files("counts", "word string, doc string, change_id bigint, freq bigint")
        return Vocabulary.of(counts.groupBy("word").agg(F.sum("freq").alias("freq")))

    def postings(self) -> DataFrame:
        """(word, doc, line_no, pos) of the current files, stop words removed."""
        tokens = self._of_current_files("tokens", "word string, doc string, line_no bigint, pos bigint, change_id bigint")
        vocab = self.vocabulary()
        k = stop_count(vocab.vocab_size, self.percent)
        return remove_stop_words(tokens, vocab.stop_words(self.percent), k).select(*POSTING_COLUMNS)


def arrival_batches(changes: DataFrame, n: int) -> list[DataFrame]:
    """Split a feed into ``n`` slices by arrival time (cut points from one approximate-quantile pass)."""
    if n <= 1:
        return [changes]
    arrived = F.unix_micros("arrived_at")
    probs = [i / n for i in range(1, n)]
    cuts = changes.agg(F.percentile_approx(arrived, probs, 10_000).alias("c")).first()["c"] or []
    bounds = [None, *sorted(set(cuts)), None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (arrived > F.lit(lo))
        if hi is not None:
            cond = cond & (arrived <= F.lit(hi))
        out.append(changes.where(cond))
    return out


def update_index_from_changes(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Apply the change feed in arrival-ordered batches to a stored index; return its postings.

    Without ``state_dir`` a fresh state folder is used, so the whole feed is
    replayed; with one, only changes not yet applied there are applied.
    """
    index = InboxIndex(spark, state_dir or scratch_dir(spark, "inbox-index"))
    for part in arrival_batches(change_feed(spark, tables_dir), batches):
        index.apply(part)
    return index.postings()
