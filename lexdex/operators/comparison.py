"""Comparing two indexes over the same corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import skew

_PLACE = ["doc", "line_no", "pos"]


def _checksums(postings: DataFrame, side: str) -> DataFrame:
    """Per word, a sum over its postings that doesn't depend on their order."""
    checksum = F.sum(F.xxhash64(*_PLACE).cast("decimal(20,0)"))
    return postings.groupBy("word").agg(F.struct(F.count(F.lit(1)), checksum).alias(side))


def differing_words(stored: DataFrame, built: DataFrame) -> DataFrame:
    """(word, n_stored, n_built, n_missing, n_extra) for every word whose sets of postings differ.

    Both tables have word, doc, line_no and pos, and repeated postings count once.  Missing
    ones are built but not stored, extra ones the reverse.  Posting lists are first compared
    by checksums, which are one row a word; only lists that differ in them are compared
    posting by posting.  Both tables are read twice, so they should be stored.
    """
    sums = _checksums(stored, "stored").join(_checksums(built, "built"), "word", "full")
    suspects = skew.count_keys(sums.where(~F.col("stored").eqNullSafe(F.col("built"))), "word")
    sides = [
        skew.restrict_to_keys(side, suspects).select("word", *_PLACE, F.lit(n == 0).alias("is_stored"), F.lit(n == 1).alias("is_built"))
        for n, side in enumerate((stored, built))
    ]
    places = sides[0].unionByName(sides[1]).groupBy("word", *_PLACE).agg(F.max("is_stored").alias("stored"), F.max("is_built").alias("built"))
    counted = places.groupBy("word").agg(
        F.count_if("stored").alias("n_stored"),
        F.count_if("built").alias("n_built"),
        F.count_if(~F.col("stored")).alias("n_missing"),
        F.count_if(~F.col("built")).alias("n_extra"),
    )
    return counted.where((F.col("n_missing") > 0) | (F.col("n_extra") > 0))
