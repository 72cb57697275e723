"""Searches answered from the files as they stood when the request was made.

Each change of a file is valid until its next one.  It is kept in the one or two cells of
time that are about as long as it was valid, and a request looks into the cells of every
length that its own moment lies in, so finding the valid versions is an ordinary join, not
a comparison of every request with every version of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from . import skew
from .search import one_word_requests
from .text import corpus_token_positions
from .timeline import RADIX, cells_of_interval, cells_of_moment, rounded_interval, with_next

#: Levels of cells above the shortest ones.
LEVELS = 4
#: Steps that the time from the first to the last request is cut into, the shortest cells.
STEPS = RADIX**LEVELS


def _hot_slots(looking: DataFrame, held: DataFrame, versions: DataFrame, keys: skew.KeyCounts, rows_per_task: int | None) -> tuple[int, DataFrame]:
    """:func:`skew.hot_products` of the slots, which are counted only for words that put out that many rows in all slots together."""
    n_words, words = skew.hot_products(versions, keys, rows_per_task)
    if n_words == 0:
        return 0, words
    words = F.broadcast(words) if n_words <= skew.MAX_BROADCAST_KEYS else words
    looking, held = (side.join(words, F.col("slot.word") == F.col("word"), "left_semi") for side in (looking, held))
    return skew.hot_products(held, skew.count_keys(looking, "slot"), rows_per_task)


def search_as_of(changes: DataFrame, requests: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """(request_id, word, doc, line_no, pos, change_id) for every place of a request's word in the files of its time.

    ``changes`` has distinct change_id with path, op ('put' or 'delete'), text and
    changed_at; of changes at the same moment, the one with the greatest change_id counts.
    ``requests`` has request_id, query and issued_at.  All words can be found.
    """
    asked = one_word_requests(requests.where(F.col("request_id").isNotNull()), keep=("issued_at",))
    asked = checkpointed(asked.where(F.col("word").isNotNull()).select("request_id", "word", "issued_at"))
    keys = skew.count_keys(asked, "word")
    written = changes.where(F.col("op") == "put").select(F.col("change_id").alias("doc"), "text")
    places = skew.restrict_to_keys(corpus_token_positions(written, keep=("doc",)), keys)
    # A word's places in a version go along with it, so requests never look them up one by one.
    places = places.groupBy("word", F.col("doc").alias("change_id")).agg(F.collect_list(F.struct("line_no", "pos")).alias("places"))
    places = checkpointed(places)

    ends = asked.agg(F.min("issued_at").alias("first"), F.max("issued_at").alias("last"))
    first, last = ends.select(F.unix_micros("first"), F.unix_micros("last")).first()
    if first is None:
        nothing = places.select(F.lit(None).cast("long").alias("request_id"), "word", F.lit("").alias("doc"), "change_id", F.inline("places"))
        return nothing.select("request_id", "word", "doc", "line_no", "pos", "change_id").limit(0)
    step = (last - first) // STEPS + 1

    def steps(time: Column) -> Column:
        """Whole steps since the first request."""
        return F.floor((time - first) / step)

    narrow = changes.select("path", "change_id", "changed_at", "op")
    versions = with_next(narrow, "path", "changed_at", "change_id", F.unix_micros("changed_at"), "until")
    versions = versions.where(F.col("op") == "put").select(
        "change_id",
        "path",
        F.greatest(F.unix_micros("changed_at"), F.lit(first)).alias("since"),
        F.least(F.coalesce("until", F.lit(last + 1)), F.lit(last + 1)).alias("until"),
    )
    # Requests of the same cells before or after a version's own time are left out at the end.
    lasting = rounded_interval(steps(F.col("since")), steps(F.col("until") - 1), LEVELS)
    valid = versions.where(F.col("since") < F.col("until")).withColumn("time", F.explode(cells_of_interval(*lasting, LEVELS)))
    held = places.join(valid, "change_id")
    held = checkpointed(held.select(F.struct("word", "time").alias("slot"), "change_id", "path", "since", "until", "places"))

    moment = F.unix_micros("issued_at")
    looking = asked.select("request_id", moment.alias("moment"), "word", F.explode(cells_of_moment(steps(moment), LEVELS)).alias("time"))
    looking = looking.select("request_id", "moment", F.struct("word", "time").alias("slot"))
    hot = _hot_slots(looking, held, places, keys, rows_per_task)
    found = skew.product_join(looking, held, "slot", ["request_id"], ["change_id"], keys, hot_keys=hot)
    found = found.where((F.col("since") <= F.col("moment")) & (F.col("moment") < F.col("until")))
    found = found.select("request_id", "slot.word", F.col("path").alias("doc"), "change_id", F.inline("places"))
    return found.select("request_id", "word", "doc", "line_no", "pos", "change_id")
