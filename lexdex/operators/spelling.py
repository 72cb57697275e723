"""Words within two edits of misspelt ones, without comparing all pairs.

Two strings at most two edits apart become equal when up to two characters are left out
of each.  So both sides list all such shortened forms, and only strings that share one
are compared.  The number of forms grows with the square of the length.  Long words are
therefore found by their thirds: two edits leave at least one third as it was, moved by
two characters at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Characters up to which a word is found by its shortened forms.
SHORT_WORD = 24


def _one_left_out(text: Column) -> Column:
    """All forms of a text with one character less."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
    return F.when(F.char_length(text) > 0, F.transform(F.sequence(F.lit(1), F.char_length(text)), without)).otherwise(
        F.array().cast("array<string>")
    )


def _shortened(text: Column) -> Column:
    """A text and all its forms with one or two characters less."""
    once = _one_left_out(text)
    return F.array_distinct(F.flatten(F.array(F.array(text), once, F.flatten(F.transform(once, _one_left_out)))))


def _third(n_chars: Column, part: int) -> tuple[Column, Column]:
    """First character (from 1) and length of a third of a word."""
    start = F.floor(n_chars * part / 3)
    return (start + 1).cast("int"), (F.floor(n_chars * (part + 1) / 3) - start).cast("int")


def _thirds(word: Column) -> Column:
    """Keys of a long word: its length and each third with its number."""
    keys = []
    for part in range(3):
        start, length = _third(F.char_length(word), part)
        keys.append(F.concat_ws(" ", F.char_length(word), F.lit(part), F.substring(word, start, length)))
    return F.array(*keys)


def _possible_thirds(text: Column) -> Column:
    """Keys of all long words that the text may be, with each third up to two characters off its place."""
    shifts = range(-MAX_EDITS, MAX_EDITS + 1)
    keys = []
    for n_chars in (F.char_length(text) + s for s in shifts):
        for part in range(3):
            start, length = _third(n_chars, part)
            keys += [
                F.when(start + s > 0, F.concat_ws(" ", n_chars, F.lit(part), F.substring(text, start + s, length))) for s in shifts
            ]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def closest_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(text, word, distance): the word closest to each text, where one is within two edits.

    ``texts`` has distinct non-null ``text``; ``words`` has ``word`` and ``freq``.  An edit puts in,
    takes out or replaces one character.  Ties go to the more frequent word, then to the
    first in code-point order.
    """
    length = F.char_length("text")
    asked = texts.select("text", F.explode(_shortened(F.col("text"))).alias("form")).where(length <= SHORT_WORD + MAX_EDITS)
    held = words.where(F.char_length("word") <= SHORT_WORD).select("word", "freq", F.explode(_shortened(F.col("word"))).alias("form"))
    asked_long = texts.where(length > SHORT_WORD - MAX_EDITS).select("text", F.explode(_possible_thirds(F.col("text"))).alias("form"))
    held_long = words.where(F.char_length("word") > SHORT_WORD).select("word", "freq", F.explode(_thirds(F.col("word"))).alias("form"))

    def compared(asked: DataFrame, held: DataFrame) -> DataFrame:
        # Forms are compared by a hash; the distance decides.
        pairs = asked.withColumn("form", F.xxhash64("form")).join(held.withColumn("form", F.xxhash64("form")), "form")
        distance = F.levenshtein("text", "word", MAX_EDITS)
        return pairs.select("text", F.struct(distance.alias("distance"), (-F.col("freq")).alias("order"), "word").alias("near"))

    near = compared(asked, held).unionByName(compared(asked_long, held_long)).where("near.distance >= 0")
    return near.groupBy("text").agg(F.min("near").alias("near")).select("text", "near.word", F.col("near.distance").cast("long").alias("distance"))
