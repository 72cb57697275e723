"""Fingerprints of documents as multisets of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each place modulo a power of two.  So the order
of paragraphs doesn't matter, and a paragraph is added or taken out by adding or
subtracting its vector.  The vector has two parts: two 32-bit hashes of the whole
paragraph, which tell texts apart, and 128 counters.  A counter counts those
neighbouring word pairs of the paragraph whose hash has a certain bit set, so the
counters of documents that share passages stay alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTERS = 128
_LOW = (1 << 32) - 1


def _bit_pairs(bits: str) -> list[Column]:
    """Counts of bits j and j + 32 in one sum each, for j from 0 to 31."""
    both = F.lit(1 | 1 << 32)
    return [F.sum(F.shiftrightunsigned(bits, j).bitwiseAND(both)) for j in range(32)]


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per key with ``n_pairs`` and ``vector``.

    Rows that share a key count as one document with the paragraphs of all of
    them, and null keys are a key like any other.  A null text counts as empty,
    which is one empty paragraph.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("paragraph"))
    words = paragraphs.select(*keys, F.xxhash64("paragraph").alias("whole"), F.split("paragraph", " ").alias("words"))
    pairs = F.transform("words", lambda word, i: F.struct(F.xxhash64(word, F.get("words", i + 1)).alias("one"), F.when(i == 0, F.col("whole")).alias("whole")))
    rows = words.select(*keys, F.inline(pairs)).withColumn("two", F.xxhash64("one"))
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(F.col("whole").bitwiseAND(F.lit(_LOW))).alias("low"),
        F.sum(F.shiftrightunsigned("whole", 32)).alias("high"),
        *[c.alias(f"s{k}") for k, c in enumerate(_bit_pairs("one") + _bit_pairs("two"))],
    )
    counters = [part(f"s{k}") for k in range(COUNTERS // 2) for part in (lambda s: F.col(s).bitwiseAND(F.lit(_LOW)), lambda s: F.shiftrightunsigned(s, 32))]
    return sums.select(*keys, "n_pairs", F.array(F.col("low").bitwiseAND(F.lit(_LOW)), F.col("high").bitwiseAND(F.lit(_LOW)), *counters).alias("vector"))


def combined(one: Column, other: Column, sign: int = 1) -> Column:
    """The vector of both documents' paragraphs together, or with ``sign`` -1 of the first without the second's."""
    return F.zip_with(one, other, lambda a, b: (a + sign * b).bitwiseAND(F.lit(_LOW)))


def fingerprint_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal digits: the paragraph hashes modulo 2^32, then the counters modulo 2^16."""
    digits = F.transform(vector, lambda x, i: F.when(i < 2, F.lpad(F.hex(x), 8, "0")).otherwise(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFF))), 4, "0")))
    return F.lower(F.array_join(digits, ""))


def likeness(one: Column, n_one: Column, other: Column, n_other: Column) -> Column:
    """From 0 to 1, how alike the word pairs of two documents are: the cosine of their counters, off by about 0.09; 1 for equal vectors."""

    def dot(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
        products = F.zip_with(F.slice(a, 3, COUNTERS), F.slice(b, 3, COUNTERS), lambda x, y: (2 * x - n_a).cast("double") * (2 * y - n_b))
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(dot(one, n_one, one, n_one) * dot(other, n_other, other, n_other))
    cosine = F.when(size > 0, dot(one, n_one, other, n_other) / size).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
