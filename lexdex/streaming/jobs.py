"""Structured Streaming jobs: running counts, a live snapshot and live search.

Each job reads an input table as a stream of files, keeps its progress and
state in a streaming checkpoint, and publishes after every micro-batch.

``foreachBatch`` adds the rows that a batch changed to a stored table, in a folder
named by the batch (:mod:`lexdex.sources.batches`), and the result is a grouping
of that table.  State and offsets are kept by the engine's own checkpoint, so a
restart reads no input twice.  It may write its last batch again, which the
groupings are not affected by: counts only grow, so the greatest one is the
current one, and rows of one batch are counted once.

Repeated deliveries (a file listed twice, a block or a request sent again in
a later batch) are removed by streaming ``dropDuplicates`` on the natural
key, whose state keeps only the keys.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import lower_text, tokens_of
from ..operators import index as index_ops
from ..operators import search, skew
from ..operators.changes import snapshot_rows
from ..session import scratch_dir, table_path
from ..sources import tables
from ..sources.batches import add_batch, read_batches, read_batches_once, read_greatest

#: State store used when the session does not name one: RocksDB keeps large
#: state (every seen key, every word) on local disk instead of the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Files per micro-batch when a folder of many files is streamed.
FILES_PER_TRIGGER = 64


def _use_state_store(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, on whatever storage it lies."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(location).isFile()


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table (a file or a folder of files) read as a stream.

    The file source lists a folder; a single file is named by a one-entry
    glob (``folder/{name}``) so that its folder is the one listed.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
    if _is_file(spark, path):
        folder, name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = os.path.join(folder, "{" + name + "}")
    return reader.parquet(path)


def run_to_end(df: DataFrame, state_dir: str, output_mode: str, result: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run a streaming query over everything available now and store each batch, or what ``result`` makes of it."""

    def store(batch: DataFrame, batch_id: int) -> None:
        if result is None:
            add_batch(batch, f"{state_dir}/results", batch_id)
            return
        # A result takes several jobs; the stream's own work runs once.
        batch = batch.persist()
        try:
            add_batch(result(batch), f"{state_dir}/results", batch_id)
        finally:
            batch.unpersist()

    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- word counts


def stream_word_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running word counts while the folder listing streams in; each file_id counts once."""
    _use_state_store(spark)
    state = state_dir or scratch_dir(spark, "stream-word-counts")
    files = read_stream(spark, table_path(tables_dir, "text_files")).select("file_id", "text").dropDuplicates(["file_id"])
    counts = (
        files.select(F.explode(tokens_of("text")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    run_to_end(counts, state, "update")
    return read_batches(spark, f"{state}/results", "word string, freq bigint").groupBy("word").agg(F.max("freq").alias("freq"))


def stream_archive_word_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running word counts over archive lines as blocks arrive; each line counts once.

    Distinct counts are not available on a stream, so the state is kept per
    (word, file) and summed by word on reading: n_files is the
    number of files with a nonzero count.  Counts of a file that came in one
    batch are summed as they are stored.
    """
    _use_state_store(spark)
    state = state_dir or scratch_dir(spark, "stream-archive-counts")
    lines = read_stream(spark, table_path(tables_dir, "file_lines")).dropDuplicates(["file_path", "byte_offset"])
    per_file = (
        lines.select("file_path", F.explode(tokens_of("line")).alias("word"))
        .groupBy("word", "file_path")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    run_to_end(per_file, state, "update")
    counts = read_greatest(spark, f"{state}/results", "word string, file_path string, freq bigint", "file_path", "freq")
    return counts.groupBy("word").agg(
        F.sum("freq").cast("bigint").alias("freq"), F.count(F.lit(1)).cast("bigint").alias("n_files")
    )


# ------------------------------------------------------------- inbox snapshot


def stream_corpus_snapshot(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The inbox folder's current files, maintained from the change feed as a stream.

    The state per path is its deciding change so far; a late, older change
    cannot replace it, and a repeated delivery leaves the maximum unchanged.
    Neither the state nor the stored results hold texts: readers fetch those
    of the current files from the feed.
    """
    _use_state_store(spark)
    state = state_dir or scratch_dir(spark, "stream-snapshot")
    changes = read_stream(spark, table_path(tables_dir, "file_changes"))
    deciding = changes.groupBy("path").agg(F.max(F.struct("changed_at", "change_id", "op")).alias("c"))
    run_to_end(deciding, state, "update")
    stored = read_batches(spark, f"{state}/results", "path string, c struct<changed_at:timestamp,change_id:bigint,op:string>")
    latest = stored.groupBy("path").agg(F.max("c").alias("c")).select("path", "c.changed_at", "c.change_id", "c.op")
    return snapshot_rows(latest, tables.file_changes(spark, tables_dir))


# ------------------------------------------------------------------ live search


def stored_index_postings(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Postings of the stored text index, decoded once per run and kept as a table for the stream."""
    lines = tables.stored_lines(spark, tables_dir, "index_lines")
    path = f"{state_dir}/postings/run-{uuid.uuid4().hex}"
    index_ops.decode_postings(lines).write.parquet(path)
    return spark.read.parquet(path)


def unique_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, "search_log")).dropDuplicates(["request_id"])


def stream_search_log_hits(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Answer search requests as they arrive, against the stored text index.

    Each micro-batch of new requests is answered by the batch search
    (:func:`lexdex.operators.search.search_batch`), so postings are cut down
    to the batch's asked words map-side and a word asked in a large share of
    the batch is salted over several tasks.  Of a batch that was stored twice,
    one write is read.
    """
    _use_state_store(spark)
    state = state_dir or scratch_dir(spark, "stream-search")
    postings = stored_index_postings(spark, tables_dir, state)
    requests = unique_requests(spark, tables_dir).select("request_id", "query")

    run_to_end(requests, state, "append", lambda batch: search.search_batch(postings, batch))
    return read_batches_once(spark, f"{state}/results", "request_id bigint, word string, doc string, line_no bigint, pos bigint")


def stream_query_volume_hourly(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Requests, answered and unanswered requests and sessions per hour of issue.

    A request is found when its lower-cased query is a word of the stored
    index.  The stream keeps only the de-duplication state; each micro-batch
    looks its asked words up in the index's word table (cut down to the
    batch's words and broadcast, so a hot word never lands in one task) and
    stores its own counts per (hour, session).  The hourly table sums them
    over the batches, so a late row adds to the hour it was issued in.
    """
    _use_state_store(spark)
    state = state_dir or scratch_dir(spark, "stream-volume")
    words_path = f"{state}/words/run-{uuid.uuid4().hex}"
    stored_index_postings(spark, tables_dir, state).select("word").distinct().write.parquet(words_path)
    words = spark.read.parquet(words_path).withColumn("hit", F.lit(1))
    hour = F.expr("timestamp_seconds((unix_seconds(issued_at) div 3600) * 3600)")
    word = lower_text("query")
    requests = unique_requests(spark, tables_dir).select(
        "request_id", "session_id", hour.alias("hour_start"), F.when(word != F.lit(""), word).alias("word")
    )

    def counted(batch: DataFrame) -> DataFrame:
        keys = skew.count_keys(batch, "word")
        known = skew.restrict_to_keys(words, keys)
        flagged = skew.lookup_join(batch, known, "word", "left", F.col("request_id"), keys)
        return flagged.groupBy("hour_start", "session_id").agg(
            F.count(F.lit(1)).alias("n_requests"), F.sum(F.coalesce("hit", F.lit(0))).cast("bigint").alias("n_found")
        )

    run_to_end(requests, state, "append", counted)
    stored = read_batches(
        spark, f"{state}/results", "hour_start timestamp, session_id bigint, n_requests bigint, n_found bigint, batch bigint"
    )
    once = stored.groupBy("batch", "hour_start", "session_id").agg(F.max("n_requests").alias("n_requests"), F.max("n_found").alias("n_found"))
    sessions = once.groupBy("hour_start", "session_id").agg(F.sum("n_requests").alias("n_requests"), F.sum("n_found").alias("n_found"))
    return sessions.groupBy("hour_start").agg(
        F.sum("n_requests").cast("bigint").alias("n_requests"),
        F.sum("n_found").cast("bigint").alias("n_found"),
        (F.sum("n_requests") - F.sum("n_found")).cast("bigint").alias("n_not_found"),
        F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
    )
