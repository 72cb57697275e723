"""Joins whose probing side can hold one key in a large share of its rows.

A search log may ask one word in a third of its requests.  A plain shuffle
join sends every row of that word to one task, which then emits all of that
word's hits alone.  Here the probing side's rows are counted per key first (a
partial aggregate, so a hot key costs one partial count per task), and every
key with more than ``rows_per_task`` rows is *salted*: its probing rows are
spread over ``ceil(rows / rows_per_task)`` salts by a hash of a row id, and
the other side's rows of that key are repeated once per salt.  Cold keys join
as usual.  The salt is a hash, never a random number, so a recomputed task
after an executor loss routes every row exactly as the first attempt did.

Hot keys are few by construction: at most ``rows / rows_per_task``, and where
that would pass ``MAX_HOT_KEYS``, tasks get more rows instead.  So the table of
them can always be broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

#: Probing rows per key above which the key is split over several tasks.
ROWS_PER_TASK = 1_000_000

#: Rows that one task of a :func:`product_join` puts out for a key.
OUTPUT_ROWS_PER_TASK = 20_000_000

#: Most hot keys salted through a broadcast table of them.  Only keys with more
#: than this part of all probing rows are hot, which keeps them below it.
MAX_HOT_KEYS = 200_000

#: Largest number of keys broadcast when one side has one row per key.
MAX_BROADCAST_KEYS = 1_000_000

_ROWS = "__rows"
_FANOUT = "__fanout"
_SALT = "__salt"


@dataclass
class KeyCounts:
    """Rows per key of a probing side, checkpointed, with the two numbers the joins need."""

    key: str
    counts: DataFrame  # key, __rows
    n_keys: int
    n_hot: int
    rows_per_task: int

    def hot(self) -> DataFrame:
        """(key, __fanout) of every key with more than ``rows_per_task`` rows."""
        fanout = F.ceil(F.col(_ROWS) / F.lit(self.rows_per_task)).cast("int")
        return self.counts.where(F.col(_ROWS) > self.rows_per_task).select(self.key, fanout.alias(_FANOUT))


def count_keys(df: DataFrame, key: str, rows_per_task: int | None = None) -> KeyCounts:
    """Rows per non-null key of ``df`` (a partial aggregate), checkpointed and summarized in one pass."""
    rows_per_task = rows_per_task or ROWS_PER_TASK
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(_ROWS))
    counts = checkpointed(counts)
    n_keys, n_rows, n_hot = counts.agg(F.count(F.lit(1)), F.sum(_ROWS), F.count_if(F.col(_ROWS) > rows_per_task)).first()
    if n_hot > MAX_HOT_KEYS:
        rows_per_task = -(-n_rows // MAX_HOT_KEYS)
        n_hot = counts.where(F.col(_ROWS) > rows_per_task).count()
    return KeyCounts(key, counts, n_keys, n_hot, rows_per_task)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    salt: Column,
    keys: KeyCounts | None = None,
    n_tasks: int = 0,
) -> DataFrame:
    """``left.join(right, key, how)`` with hot keys of ``left`` salted.

    ``how`` is 'inner' or 'left'.  ``salt`` is a column of ``left`` that
    differs between its rows of one key (a request id, say).  ``keys`` is
    :func:`count_keys` of ``left``; it is computed when not given.  With ``n_tasks``
    over 1, the rows are dealt by key to that many tasks, however small they are.
    """
    keys = count_keys(left, key) if keys is None else keys

    def dealt(side: DataFrame, *by: str) -> DataFrame:
        return side.repartition(n_tasks, *by) if n_tasks > 1 else side

    if keys.n_hot == 0:
        return dealt(left, key).join(dealt(right, key), key, how)
    hot = F.broadcast(keys.hot())
    salted_left = (
        left.join(hot, key, "left")
        .withColumn(_SALT, F.coalesce(F.pmod(F.xxhash64(salt), F.col(_FANOUT)), F.lit(0)).cast("int"))
        .drop(_FANOUT)
    )
    repeated_right = (
        right.join(hot, key, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_FANOUT), F.lit(1)) - 1)))
        .drop(_FANOUT)
    )
    return dealt(salted_left, key, _SALT).join(dealt(repeated_right, key, _SALT), [key, _SALT], how).drop(_SALT)


def hot_products(right: DataFrame, keys: KeyCounts, rows_per_task: int | None = None) -> tuple[int, DataFrame]:
    """Number and table of the keys whose join puts out more than ``rows_per_task`` rows, with the parts of either side.

    ``keys`` is :func:`count_keys` of the left side.  One call serves several joins of the same keys.
    """
    most = float(rows_per_task or OUTPUT_ROWS_PER_TASK)
    matches = right.groupBy(keys.key).agg(F.count(F.lit(1)).cast("double").alias("__matches"))
    rows, found = F.col(_ROWS).cast("double"), F.col("__matches")

    def parts(own: Column, other: Column) -> Column:
        return F.ceil(own / F.greatest(F.lit(math.sqrt(most)), F.lit(most) / other)).cast("int")

    hot = keys.counts.join(matches, keys.key).where(rows * found > most)
    hot = checkpointed(hot.select(keys.key, parts(rows, found).alias("__lefts"), parts(found, rows).alias("__rights")))
    return hot.count(), hot


def product_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: list[str],
    right_id: list[str],
    keys: KeyCounts,
    rows_per_task: int | None = None,
    hot_keys: tuple[int, DataFrame] | None = None,
) -> DataFrame:
    """Inner join of two sides that may both hold a key many times.

    A key's output is the product of its rows on either side, so few requests
    for a word with very many postings are as heavy as the reverse.  A key that
    puts out more than ``rows_per_task`` rows is cut into a grid: each side's
    rows are dealt to parts by a hash of their id columns and repeated once per
    part of the other side.  ``right`` is read more than once, so it should be a
    stored table.  ``keys`` is :func:`count_keys` of ``left``, and ``hot_keys`` is
    :func:`hot_products`, computed when not given.
    """
    n_hot, hot = hot_keys or hot_products(right, keys, rows_per_task)
    if n_hot == 0:
        return left.join(right, key)
    hot = F.broadcast(hot) if n_hot <= MAX_BROADCAST_KEYS else hot

    def dealt(side: DataFrame, ids: list[str], own: str, other: str) -> DataFrame:
        n_own, n_other = (F.coalesce(F.col(n), F.lit(1)) for n in (own, other))
        part, repeated = F.pmod(F.xxhash64(*ids), n_own).cast("int"), F.explode(F.sequence(F.lit(0), n_other - 1))
        return side.join(hot, key, "left").select(*side.columns, part.alias(f"{own}_part"), repeated.alias(f"{other}_part"))

    cells = ["__lefts_part", "__rights_part"]
    return dealt(left, left_id, "__lefts", "__rights").join(dealt(right, right_id, "__rights", "__lefts"), [key, *cells]).drop(*cells)


def lookup_join(left: DataFrame, right: DataFrame, key: str, how: str, salt: Column, keys: KeyCounts) -> DataFrame:
    """Join ``right`` (at most one row per key of ``keys``) to ``left``.

    A bounded ``right`` is broadcast, so the join runs map-side and no key
    of ``left`` is ever gathered; a larger one goes through :func:`skew_join`.
    """
    if keys.n_keys <= MAX_BROADCAST_KEYS:
        return left.join(F.broadcast(right), key, how)
    return skew_join(left, right, key, how, salt, keys)


def restrict_to_keys(df: DataFrame, keys: KeyCounts) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys``.

    A bounded key set is broadcast, so the large side is filtered map-side,
    before any shuffle; otherwise a shuffled semi-join is used.
    """
    wanted = keys.counts.select(keys.key)
    if keys.n_keys <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(wanted), keys.key, "left_semi")
    return df.join(wanted, keys.key, "left_semi")
