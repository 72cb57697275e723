"""Interleaving sources so that every stretch of the corpus has the target weights, by Pfair scheduling.

Each source's documents are laid end to end and cut into blocks of equal size.
One block of some source runs in each slot.  A source with share w of the total
may start its i-th block (from 0) at slot floor(i / w) and has to end it by slot
ceil((i + 1) / w); of the blocks that may start, the earliest deadline goes first.
So at any slot every source is less than one block away from its share.  The
order repeats after as many slots as there are shares, which makes the plan small
however many documents there are.  When a source runs out, the others go on with
their shares from there.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source whose sizes are added up by one task.
ADDED_TOGETHER = 10_000
#: Sum of the whole-number shares that weights are rounded to, if there are fewer than a tenth as many sources.
SHARES = 1000


def whole_shares(weights: dict, total: int = SHARES) -> dict:
    """Weights as whole numbers of at least 1 that sum to about ``total``; weights of 0 or less are left out."""
    weights = {k: w for k, w in weights.items() if w > 0}
    total = max(total, 10 * len(weights))
    return {k: max(1, round(total * w / sum(weights.values()))) for k, w in weights.items()}


def slots_in_period(shares: dict) -> dict:
    """For each source, the slots of its blocks within one period of sum(shares) slots."""
    period = sum(shares.values())
    slots: dict = {k: [] for k in shares}
    waiting = [(0, n, k) for n, k in enumerate(shares)]
    ready: list = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, n, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[k]) + 1) * period // shares[k]), n, k))
        _, n, k = heapq.heappop(ready)
        slots[k].append(slot)
        if len(slots[k]) < shares[k]:
            heapq.heappush(waiting, (len(slots[k]) * period // shares[k], n, k))
    return slots


def plan_phases(shares: dict, blocks: dict) -> list[tuple]:
    """Rows (source, first block, last block, first slot, share, period, slots in a period) that place every block.

    A phase lasts until one of its sources runs out.  Sources without a share
    follow when all others are done, in equal shares.
    """
    done = {k: 0 for k in blocks}
    rows, start = [], 0
    while left := {k for k in blocks if done[k] < blocks[k]}:
        active = {k: shares[k] for k in blocks if k in left and k in shares} or {k: 1 for k in blocks if k in left}
        slots, period = slots_in_period(active), sum(active.values())
        length = min((n := blocks[k] - done[k] - 1) // s * period + slots[k][n % s] + 1 for k, s in active.items())
        for k, s in active.items():
            n = length // period * s + sum(x < length % period for x in slots[k])
            if n:
                rows.append((k, done[k], done[k] + n - 1, start, s, period, slots[k]))
            done[k] += n
        start += length
    return rows


def smoothed_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict:
    """Target weights that follow the number of documents to a power below 1, so large sources don't crowd out small ones.

    The driver gets one row per source.
    """
    return {r[0]: r[1] ** power for r in docs.groupBy(source).count().collect()}


def mix_sources(docs: DataFrame, weights: dict, source: str = "source", text: str = "text", block_chars: int = 1 << 16) -> DataFrame:
    """``docs`` with ``block``, ``release``, ``deadline``, ``slot`` and ``place``; ordered by slot and place they are mixed.

    ``weights`` gives each source's part of the characters; null is a source like
    any other, and sources without a weight come last.  A document belongs to the
    block in which it begins, ``place`` characters from the block's start.
    ``release`` and ``deadline`` are slots too.  Every row is kept, repeated rows
    as well; columns named as the new ones are replaced.  A null text has no size.
    """
    names = [c for c in docs.columns if c not in ("block", "release", "deadline", "slot", "place")]
    size = F.coalesce(F.char_length(F.col(text)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*names).alias("row"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(*names).alias("hash"))
    most = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    rows = rows.withColumn("part", F.pmod("hash", F.lit(most // ADDED_TOGETHER + 1)))
    def earlier(*group: str, order: str) -> Column:
        sizes = F.sum("size").over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(sizes, F.lit(0))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("size"))
    totals = parts.groupBy("source").agg(F.sum("size").alias("size")).collect()
    phases = plan_phases(whole_shares(weights), {r["source"]: r["size"] // block_chars + 1 for r in totals})
    kind = rows.schema["source"].dataType.simpleString()
    names_of_plan = ["of", "first", "last", "start", "share", "period", "slots"]
    listed = json.dumps([dict(zip(names_of_plan, phase)) for phase in phases], default=str)
    plan = F.from_json(F.lit(listed), f"array<struct<of:{kind},first:bigint,last:bigint,start:bigint,share:bigint,period:bigint,slots:array<int>>>")
    plan = docs.sparkSession.range(1).select(F.inline(plan))
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("of_part"), earlier("source", order="part").alias("before"))
    rows = rows.withColumn("within", earlier("source", "part", order="hash"))
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))).drop("of", "of_part")
    begins = F.col("before") + F.col("within")
    rows = rows.select("row", "source", F.floor(begins / block_chars).alias("block"), (begins % block_chars).alias("place"))
    placed = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")) & F.col("block").between(F.col("first"), F.col("last")))
    i = F.col("block") - F.col("first")
    return placed.select(
        *[F.col("row")[c].alias(c) for c in names],
        "block",
        (F.col("start") + F.floor(i * F.col("period") / F.col("share"))).alias("release"),
        (F.col("start") + F.ceil((i + 1) * F.col("period") / F.col("share"))).alias("deadline"),
        (F.col("start") + F.floor(i / F.col("share")) * F.col("period") + F.get("slots", (i % F.col("share")).cast("int"))).alias("slot"),
        "place",
    )
