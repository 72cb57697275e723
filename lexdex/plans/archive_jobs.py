"""Jobs over large archive files read line by line (the ``file_lines`` table).

One omnibus file may hold a large share of all lines, so nothing here groups
or orders a whole file in one task: numbering works in bounded byte blocks
(:mod:`lexdex.operators.line_mode`), and counts aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens_of
from ..operators.line_mode import number_lines_line_mode as number_blocks
from ..operators.text import token_positions
from ..session import work_dir
from ..sources import tables
from .build import index_parts_of, store_parts


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (file_path, byte_offset), repeated deliveries dropped."""
    return tables.file_lines(spark, tables_dir).select("file_path", "byte_offset", "line")


def number_lines_line_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines numbered per file from 0 in byte order, across blocks: file_path, byte_offset, line, line_no."""
    raw = tables.read_table(spark, tables_dir, "file_lines")
    return number_blocks(raw)


def archive_tokens(lines: DataFrame) -> DataFrame:
    """(file_path, word) for every token of every line."""
    return lines.select("file_path", F.explode(tokens_of("line")).alias("word"))


def count_words_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word over all archive lines, and the number of files holding it."""
    tokens = archive_tokens(distinct_lines(spark, tables_dir))
    return tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("freq"), F.countDistinct("file_path").alias("n_files")
    )


def index_archive_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the index of the archive lines (doc = file_path); return the postings."""
    out = out_dir or work_dir(spark, "index_archive_lines")
    raw = tables.read_table(spark, tables_dir, "file_lines")

    def compute(word_counts_path: str):
        count_tokens = archive_tokens(distinct_lines(spark, tables_dir)).select("word")
        numbered = number_blocks(raw).select(F.col("file_path").alias("doc"), "line_no", "line")
        positions = token_positions(numbered, keep=("doc", "line_no"))
        return index_parts_of(count_tokens, positions, 1, word_counts_path)

    return store_parts(compute, out).postings
