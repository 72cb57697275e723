"""Stop-word removal, posting lists and the stored text form of an index.

The canonical index is the flat table ``postings(word, doc, line_no, pos)``.
Nested posting lists and the ``word<TAB>doc,line,pos;...`` text are derived
from it, so neither building nor searching needs a row of unbounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.postings import (
    entry_doc,
    entry_is_valid,
    entry_number,
    has_tab,
    line_value,
    line_word,
    posting,
    postings_text,
)
from ..functions.text import unsafe_name_reason
from ..session import checkpointed

#: Largest stop list broadcast whole to every task of the anti-join.
MAX_BROADCAST_STOP_WORDS = 1_000_000

POSTING_COLUMNS = ["word", "doc", "line_no", "pos"]


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, k: int | None = None) -> DataFrame:
    """Drop tokens whose word is on the stop list; positions are kept as they are.

    ``stop_words`` has (rank, word).  The stop words are exactly the most
    frequent words, so they are the skewed keys: the first
    ``MAX_BROADCAST_STOP_WORDS`` of them are removed map-side by a broadcast
    anti-join.  Any further stop words (a very large vocabulary) are removed by
    a shuffled anti-join, which then only sees words no more frequent than the
    broadcast ones.
    """
    if k is not None and k == 0:
        return tokens
    hot = stop_words.where(F.col("rank") <= MAX_BROADCAST_STOP_WORDS).select("word")
    kept = tokens.join(F.broadcast(hot), "word", "left_anti")
    if k is None or k > MAX_BROADCAST_STOP_WORDS:
        rest = stop_words.where(F.col("rank") > MAX_BROADCAST_STOP_WORDS).select("word")
        kept = kept.join(rest, "word", "left_anti")
    return kept


def remove_words(tokens: DataFrame, words: DataFrame, n_words: int) -> DataFrame:
    """Drop tokens whose word is in ``words`` (``n_words`` distinct words with their ``freq``).

    The most frequent ones always go map-side, so a shuffle for the others never sees a hot word.
    """
    if n_words == 0:
        return tokens
    if n_words <= MAX_BROADCAST_STOP_WORDS:
        return tokens.join(F.broadcast(words.select("word")), "word", "left_anti")
    hot = checkpointed(words.orderBy(F.desc("freq"), "word").limit(MAX_BROADCAST_STOP_WORDS).select("word"))
    return tokens.join(F.broadcast(hot), "word", "left_anti").join(words.select("word"), "word", "left_anti")


def inverted_index(postings: DataFrame) -> DataFrame:
    """(word, postings, n_postings): one row per word, postings sorted by doc, line_no, pos."""
    return (
        postings.groupBy("word")
        .agg(F.sort_array(F.collect_list(posting())).alias("postings"))
        .withColumn("n_postings", F.size("postings").cast("bigint"))
    )


def encode_postings(index: DataFrame) -> DataFrame:
    """(word, postings_text, n_postings) from a nested index."""
    return index.select("word", postings_text(F.col("postings")).alias("postings_text"), "n_postings")


def posting_list_sizes(postings: DataFrame) -> DataFrame:
    """(word, n_postings, n_docs) per indexed word."""
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_postings"), F.countDistinct("doc").alias("n_docs")
    )


def exportable(postings: DataFrame) -> DataFrame:
    """Postings whose document name is safe in the text form."""
    return postings.where(unsafe_name_reason("doc").isNull())


# ---------------------------------------------------------------- stored text


def _split_stored_index(lines: DataFrame) -> DataFrame:
    """part_file, line_no (when ``lines`` has them), line, tabbed, word, value, pieces (distinct nonempty ';'-pieces)."""
    return lines.select(
        *[c for c in ("part_file", "line_no") if c in lines.columns],
        "line",
        has_tab("line").alias("tabbed"),
        line_word("line").alias("word"),
        line_value("line").alias("value"),
    ).withColumn(
        "pieces", F.array_distinct(F.filter(F.split("value", ";", -1), lambda p: p != F.lit("")))
    )


def decode_postings(lines: DataFrame) -> DataFrame:
    """Distinct typed postings of stored index lines (a ``line`` column; numbers are not needed).

    Lines without a tab, lines without a nonempty piece and malformed pieces
    give no postings (see :func:`index_rejects`).  A word stored on several
    lines or part files merges, and repeated entries count once.
    """
    pieces = (
        _split_stored_index(lines)
        .where("tabbed")
        .select("word", F.explode("pieces").alias("piece"))
        .where(entry_is_valid(F.col("piece")))
    )
    return pieces.select(
        "word",
        entry_doc(F.col("piece")).alias("doc"),
        entry_number(F.col("piece"), 2).alias("line_no"),
        entry_number(F.col("piece"), 3).alias("pos"),
    ).distinct()


def index_rejects(lines: DataFrame) -> DataFrame:
    """(part_file, line_no, kind, word, entry) for every malformed line or piece.

    kind 'no_tab': a line without a tab (blank lines too), entry = the line;
    'no_entries': a tab but no nonempty piece, entry = the value;
    'bad_entry': a piece that is not doc,line,pos with digit-only numbers
    fitting 64 bits, entry = the piece (once per line).
    """
    split = _split_stored_index(lines)
    no_tab = split.where(~F.col("tabbed")).select(
        "part_file", "line_no", F.lit("no_tab").alias("kind"), F.lit(None).cast("string").alias("word"),
        F.col("line").alias("entry"),
    )
    no_entries = split.where(F.col("tabbed") & (F.size("pieces") == 0)).select(
        "part_file", "line_no", F.lit("no_entries").alias("kind"), "word", F.col("value").alias("entry")
    )
    bad = (
        split.where("tabbed")
        .select("part_file", "line_no", "word", F.explode("pieces").alias("entry"))
        .where(~entry_is_valid(F.col("entry")))
        .select("part_file", "line_no", F.lit("bad_entry").alias("kind"), "word", "entry")
    )
    return no_tab.unionByName(no_entries).unionByName(bad)


def merge_index_parts(postings: DataFrame) -> DataFrame:
    """(word, postings, n_postings, n_docs) from distinct postings."""
    return inverted_index(postings).withColumn(
        "n_docs", F.size(F.array_distinct(F.transform("postings", lambda p: p["doc"]))).cast("bigint")
    )


def compact_text_index(postings: DataFrame) -> DataFrame:
    """(word, postings_text, n_postings) with one line per word, sorted, de-duplicated."""
    return encode_postings(inverted_index(postings.distinct()))
