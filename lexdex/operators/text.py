"""Corpus to lines and tokens.

A corpus is any DataFrame with a document name column ``doc`` and a ``text``
column holding a whole document.  Null and empty texts have no lines and no
tokens.  Line numbers count from 0 per document and positions from 1 per line,
and positions are the token ordinals, not character offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_text, lines_of, tokens_of


def number_lines(corpus: DataFrame, keep: tuple[str, ...] = ("file_id", "doc")) -> DataFrame:
    """One row per line: ``keep`` columns, line_no (from 0) and line.

    Each document is split whole, so numbering never restarts inside it.
    Blank, whitespace-only and punctuation-only lines take a number.
    """
    return corpus.where(has_text("text")).select(
        *keep, F.posexplode(lines_of("text")).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("bigint"))


def tokenize(corpus: DataFrame, keep: tuple[str, ...] = ("file_id", "doc")) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and word.

    The whole text is lower-cased and cut at the delimiters (CR and LF
    included), which gives the same tokens as cutting line by line.
    """
    return corpus.where(has_text("text")).select(*keep, F.explode(tokens_of("text")).alias("word"))


def token_positions(lines: DataFrame, keep: tuple[str, ...] = ("file_id", "doc", "line_no")) -> DataFrame:
    """One row per token of each line: ``keep`` columns, pos (from 1) and word."""
    return lines.select(*keep, F.posexplode(tokens_of("line")).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("bigint")
    )


def corpus_token_positions(corpus: DataFrame, keep: tuple[str, ...] = ("doc",)) -> DataFrame:
    """Lines and tokens in one pass: ``keep`` columns, line_no, pos and word."""
    lines = number_lines(corpus, keep)
    return token_positions(lines, (*keep, "line_no"))
