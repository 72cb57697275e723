"""Lines of text around found words, and words found by their beginnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens_of
from ..session import checkpointed
from . import skew
from .index import remove_stop_words


def words_in_context(lines: DataFrame, asked: DataFrame, stop_words: DataFrame, n_stop_words: int) -> DataFrame:
    """(word, doc, line_no, line, positions, n_requests) for every asked word and line that holds it.

    ``lines`` has doc, line_no and line; ``asked`` has a non-null ``word`` for each request.
    Lines are filtered where they are read: each lists its different words once, and only
    those asked for go on, with the line.
    """
    keys = skew.count_keys(asked, "word")
    counts = checkpointed(asked.groupBy("word").agg(F.count(F.lit(1)).alias("n_requests")))
    listed = lines.withColumn("words", tokens_of("line")).select("*", F.explode(F.array_distinct("words")).alias("word"))
    found = remove_stop_words(skew.restrict_to_keys(listed, keys), stop_words, n_stop_words)
    places = F.filter(F.transform("words", lambda w, i: F.when(w == F.col("word"), (i + 1).cast("long"))), lambda p: p.isNotNull())
    found = found.select("word", "doc", "line_no", "line", places.alias("positions"))
    return skew.lookup_join(found, counts, "word", "inner", F.struct("doc", "line_no"), keys)


def search_beginnings(postings: DataFrame, vocabulary: DataFrame, beginnings: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """(beginning, and the columns of ``postings``) for every posting of a word that starts with a beginning.

    ``vocabulary`` has every indexed ``word`` once; ``beginnings`` has distinct non-empty ``beginning``.
    Words list all their beginnings, so the two meet in an ordinary join, before any posting is read.
    """
    starts = F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda n: F.substring("word", F.lit(1), n))
    pairs = checkpointed(vocabulary.select("word", F.explode(starts).alias("beginning")).join(beginnings, "beginning"))
    keys = skew.count_keys(pairs, "word")
    needed = checkpointed(skew.restrict_to_keys(postings, keys))
    return skew.product_join(pairs, needed, "word", ["beginning"], [c for c in needed.columns if c != "word"], keys, rows_per_task)
