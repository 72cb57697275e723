"""Judging URLs by a list of host and path rules.

The listed entries go into a blocked Bloom filter: an entry sets four bits of one
64-bit word, so a look at one word tells whether an entry may be listed.  For
every URL, only the entries that pass are joined with the exact list, which
removes the filter's false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most 64-bit words of the filter (8 MB).  Longer lists make more false hits, not other results.
MAX_WORDS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word_and_bits(entry: Column, words: int) -> tuple[Column, Column]:
    h = F.xxhash64(entry)
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(63)).cast("int")))
    return F.shiftrightunsigned(h, 24).bitwiseAND(F.lit(words - 1)).cast("int"), bits


def bloom_filter(entries: DataFrame, words: int) -> DataFrame:
    """One row with ``words``: the filter's 64-bit words over the column ``entry``."""
    word, bits = _word_and_bits(F.col("entry"), words)
    held = entries.select(word.alias("id"), bits.alias("bits")).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    every = entries.sparkSession.range(words).join(held, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(ordered, lambda w: w["bits"]).alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule holds for its host
    and all subdomains where the URL's path starts with the rule's; of several,
    the longest (host and path together) decides, and of one entry listed with
    several verdicts the alphabetically last.  URLs without a rule, null URLs
    among them, get a null rule and the verdict ``otherwise``.  Every row is
    kept, repeated rows too; columns named as the new ones are replaced.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rules = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    entries = rules.groupBy(F.concat("host", "path").alias("entry")).agg(F.max("verdict").alias("listed"))
    labels, length = F.size(F.split("host", r"\.")), F.length("path")
    # One for each pair of a number of host labels and a path length that occurs in the list.
    shapes = rules.select(F.struct(labels.alias("labels"), length.alias("length")).alias("shape")).agg(F.collect_set("shape")).scalar()
    words = min(MAX_WORDS, 1 << max(6, (entries.count() // 4).bit_length()))
    held = bloom_filter(entries, words).scalar()

    rows = pages.select(F.struct(*names).alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).withColumn("n", F.monotonically_increasing_id())

    def prefix(shape: Column) -> Column:
        """The host's last labels and the path's beginning, as long as those of a listed rule."""
        ending = F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"])
        fits = (labels >= shape["labels"]) & (length >= shape["length"])
        return F.when(fits, F.concat(ending, F.substring("path", F.lit(1), shape["length"])))

    prefixes = rows.withColumn("shapes", shapes).withColumn("prefixes", F.array_compact(F.transform("shapes", prefix)))
    # The null at the end keeps rows without a prefix that may be listed.
    hits = prefixes.select(*rows.columns, F.explode(F.array_append("prefixes", F.lit(None).cast("string"))).alias("entry"))
    word, bits = _word_and_bits(F.col("entry"), words)
    hits = hits.where(F.col("entry").isNull() | (F.get(held, word).bitwiseAND(bits) == bits))
    judged = hits.join(entries, "entry", "left").withColumn("found", F.when(F.col("listed").isNotNull(), F.struct(F.length("entry"), "entry", "listed")))
    best = judged.groupBy("n").agg(F.any_value("row").alias("row"), F.any_value("host").alias("host"), F.any_value("path").alias("path"), F.max("found").alias("found"))
    return best.select(
        *[F.col("row")[c].alias(c) for c in names], "host", "path", F.col("found.entry").alias("rule"), F.coalesce("found.listed", F.lit(otherwise)).alias("verdict")
    )
