"""Rebuilding an index where an earlier one stands.

Every build writes a run folder of its own below one place.  When all its tables
are complete, a row naming the run is added to ``committed``.  Readers are told
only the place: they take the newest committed run, so they never see a build
that stopped half way, nor tables of two runs together.  Earlier runs stay on
disk until their owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources import tables
from .build import build_index


@dataclass
class CurrentIndex:
    """The tables of one complete run."""

    word_counts: DataFrame
    stop_words: DataFrame
    postings: DataFrame


def current_run(spark: SparkSession, place: str) -> tuple[int, str] | None:
    """Number and folder name of the newest complete run; None before the first."""
    try:
        committed = spark.read.parquet(f"{place}/committed")
    except AnalysisException:
        return None
    row = committed.orderBy(F.desc("number"), "run").limit(1).first()
    return None if row is None else (row["number"], row["run"])


def rebuild_index(corpus: DataFrame, place: str, percent: int = 1) -> None:
    """Index a corpus (doc, text) and make that the current run of ``place`` once it is complete."""
    spark = corpus.sparkSession
    before = current_run(spark, place)
    run = f"run-{uuid.uuid4().hex}"
    build_index(corpus, f"{place}/{run}", percent)
    row = spark.range(1).select(F.lit(before[0] + 1 if before else 1).cast("long").alias("number"), F.lit(run).alias("run"))
    row.write.mode("append").parquet(f"{place}/committed")


def open_current(spark: SparkSession, place: str) -> CurrentIndex:
    """The tables of the newest complete run; an error before the first."""
    current = current_run(spark, place)
    if current is None:
        raise FileNotFoundError(f"no complete index at {place}")
    read = lambda name: spark.read.parquet(f"{place}/{current[1]}/{name}")
    return CurrentIndex(read("word_counts"), read("stop_words"), read("postings"))


def _words_found(index: CurrentIndex, run: int) -> DataFrame:
    stopped = index.stop_words.select("word", F.lit(True).alias("stopped"))
    listed = index.postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return index.word_counts.join(stopped, "word", "full").join(listed, "word", "full").select(
        F.lit(run).cast("long").alias("run"),
        "word",
        "freq",
        F.coalesce("stopped", F.lit(False)).alias("is_stop_word"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_postings"),
    )


def replace_index_run(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Index the shelf files, then the text files at the same place; what a reader finds after each run, by word."""
    place = place or work_dir(spark, "replace_index_run")
    found = []
    for run, name in enumerate(("shelf_files", "text_files"), 1):
        files = tables.unique_rows(spark, tables_dir, name, ["file_id"]).select("file_id", F.col("file_name").alias("doc"), "text")
        files = tables.spread(files, "file_id", scan=tables.read_table(spark, tables_dir, name))
        rebuild_index(files.select("doc", "text"), place)
        found.append(_words_found(open_current(spark, place), run))
    return found[0].unionByName(found[1])
