"""Packing token pieces into sequences of a fixed size, with as few sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at
most as many lengths as a sequence has tokens.  So the driver plans with that
small histogram, whatever the size of the corpus.  From the longest length down,
the gap that a piece leaves is looked up among the sums of one, two and three
lengths that still have pieces, and as many sequences as the availability of the
combination allows are filled exactly.  Pieces that no combination completes go
best-fit into the smallest gap that holds them.  Spark then numbers the pieces of
each length and reads each one's place off the plan.

Where the order of the documents matters, as it does once sources are mixed,
stretches of it are packed on their own.  Pieces then share a sequence with others
from nearby, and sequences follow the order of the documents.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import checkpointed

#: Pieces of one length that are numbered by one task.
NUMBERED_TOGETHER = 20_000
#: Documents of one stretch; enough of them to fill sequences as well as all documents together would.
STRETCH = 20_000


def token_pieces(docs: DataFrame, size: int, ids: str = "ids") -> DataFrame:
    """Cut each document's ids (bytes, four to an id) into pieces of ``size`` ids; only the first piece may be shorter.

    The columns of ``docs`` stay, but for ``ids``, which holds the piece's ids,
    and ``piece``, ``start`` and ``length``, which are set.  A document without
    ids has no pieces.
    """
    n = (F.octet_length(ids) / 4).cast("long")
    first = F.pmod(n - 1, F.lit(size)) + 1
    pieces = docs.where(n > 0).withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size))))
    start = F.greatest(first + (F.col("__piece") - 1) * size, F.lit(0).cast("long"))
    length = F.when(F.col("__piece") == 0, first).otherwise(F.lit(size).cast("long"))
    cut = F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int"))
    return pieces.withColumns({"piece": F.col("__piece"), "start": start, "length": length, ids: cut}).drop("__piece")


class _Sums:
    """Which lengths, and sums of two of them, can be had from the pieces left."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self.pairs: np.ndarray | None = None

    def take(self, lengths: tuple[int, ...], most: int) -> int:
        """Use up ``lengths`` together as often as they are available; how often that was."""
        times = min([most, *(int(self.left[a]) // n for a, n in Counter(lengths).items())])
        for a in lengths:
            self.left[a] -= times
            if times and self.left[a] == 0:
                self.pairs = None
        return times

    def pair(self, total: int) -> tuple[int, int] | None:
        a = np.arange(total // 2 + total % 2, total)
        ok = (self.left[a] > 0) & (self.left[total - a] > (a == total - a))
        return (int(a[k]), int(total - a[k])) if len(a) and ok[k := int(np.argmax(ok))] else None

    def triple(self, total: int) -> tuple[int, int, int] | None:
        if self.pairs is None:
            there = (self.left > 0).astype(np.float32)
            self.pairs = np.convolve(there, there)[: len(there)] > 0.5
        a = np.arange(1, total)
        for longest in a[(self.left[a] > 0) & self.pairs[total - a]][::-1]:
            self.left[longest] -= 1
            rest = self.pair(int(total - longest))
            self.left[longest] += 1
            if rest:
                return int(longest), *rest
        return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and the number of sequences filled with each; ``counts`` has the number of pieces by length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    sums, rest = _Sums(left), []
    for length in range(size - 1, 0, -1):
        while left[length]:
            gap = size - length
            left[length] -= 1
            found = (gap,) if left[gap] > 0 else sums.pair(gap) or sums.triple(gap)
            left[length] += 1
            if not found:
                rest.append((length, int(left[length])))
                left[length] = 0
                sums.pairs = None
                break
            plan.append(((length, *found), sums.take((length, *found), int(left[length]))))
    return plan + _best_fit(rest, size)


def _best_fit(rest: list[tuple[int, int]], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Place pieces, longest first, into the smallest gap that holds them; alike sequences are handled together."""
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, n in rest:
        while n:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                each = min(size // length, n)
                made, lengths = n // each, (length,) * each
                n -= made * each
            else:
                before, there = gaps[gap].pop()
                each = min(gap // length, n)
                made, lengths = min(there, n // each), before + (length,) * each
                n -= made * each
                if there > made:
                    gaps[gap].append((before, there - made))
                if not gaps[gap]:
                    del gaps[gap]
            gaps.setdefault(size - sum(lengths), []).append((lengths, made))
    return [entry for entries in gaps.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For runs of equally long pieces by number: length, first number, first sequence and offset."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, size: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most ``size`` tokens, without gaps from 0.

    Every row of ``pieces`` is placed once, repeated rows too; its other columns
    stay, and columns named as the two new ones are replaced.  Lengths have to
    be between 1 and ``size``; anything else is an error.
    """
    pieces = checkpointed(pieces.select(F.struct(*pieces.columns).alias("row"), F.col(length).cast("long").alias("length")))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy("length").limit(size + 2).collect()}
    if any(n is None or not 1 <= n <= size for n in counts):
        raise ValueError(f"a piece has no length between 1 and {size}")
    lengths, firsts, sequences, offsets = _places(plan_sequences(counts, size))
    starts = (lengths << 48) | firsts

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(starts, (length.to_numpy(zero_copy_only=False) << 48) | number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + number - firsts[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    parts = math.ceil(max(counts.values(), default=1) / NUMBERED_TOGETHER)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts_before = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(F.xxhash64("row"))) - 1
    numbered = pieces.withColumn("number", number).join(parts_before, ["length", "part"])
    placed = numbered.select("row", place("length", F.col("before") + F.col("number")).alias("place"))
    return placed.select(*[F.col("row")[c].alias(c) for c in pieces.schema["row"].dataType.names if c not in ("sequence_id", "offset")], "place.*")


def _in_stored_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``file`` and ``line``, which sort rows as they were written; rows from no Parquet file are taken as they come."""
    try:
        stored = docs.metadataColumn("_metadata")
        name, line = stored["file_path"], stored["row_index"]
        docs.select(name, line)
    except AnalysisException:
        name, line = F.spark_partition_id().cast("string"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # Part numbers get longer once they run out of digits.
    return docs.withColumns({"file": F.struct(F.length(name).alias("length"), name.alias("name")), "line": line})


def _match_in_order(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces in order: the piece that begins each one's sequence, and the offset; pieces of a sequence are near each other."""
    plan = plan_sequences(dict(Counter(lengths.tolist())), size)
    wanted, sequence = [], 0
    for k, (combination, times) in enumerate(plan):
        offsets = np.cumsum((0, *combination[:-1])).tolist()
        for i in range(times):
            # Alike sequences are spread evenly, and single ones over the whole stretch.
            at = (i + k * 0.618034 % 1) / times * len(lengths)
            wanted += [(length, at, sequence, offset) for length, offset in zip(combination, offsets)]
            sequence += 1
    length, at, sequences, offsets = np.array(wanted, float).reshape(-1, 4).T
    sequences, offsets = sequences.astype(np.int64), offsets.astype(np.int64)
    pieces = np.argsort(lengths, kind="stable")
    begins = np.zeros(sequence, np.int64)
    for _ in range(4):
        places = np.lexsort((at, length))
        begins[sequences[places[offsets[places] == 0]]] = pieces[offsets[places] == 0]
        at = begins[sequences]
    begin, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    begin[pieces], offset[pieces] = begins[sequences[places]], offsets[places]
    return begin, offset


def pack_in_order(docs: DataFrame, size: int, tokens: str = "n_tokens") -> DataFrame:
    """Pieces of ``docs`` as ``token_pieces`` cuts them, with ``sequence_id`` and ``offset``; sequences follow the order of ``docs``.

    The order is that of the Parquet files ``docs`` is read from.  Columns other
    than ``tokens`` stay.  Any stretch of sequences holds about what the same
    stretch of documents does, so the weights of mixed sources carry over.
    """
    names = [c for c in docs.columns if c not in (tokens, "piece", "start", "length", "sequence_id", "offset")]
    rows = docs.select(F.struct(*names).alias("row"), F.col(tokens).cast("long").alias("n"))
    rows = checkpointed(_in_stored_order(rows)).where("n > 0")

    def before(count: str, order: str) -> Column:
        return F.coalesce(F.sum(count).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    files = rows.groupBy("file").agg((F.max("line") + 1).alias("lines"))
    files = files.select("file", before("lines", "file").alias("first"), F.sum("lines").over(Window.partitionBy()).alias("total"))
    stretches = F.ceil(F.col("total") / STRETCH)
    position = F.col("first") + F.col("line")
    rows = rows.join(F.broadcast(files), "file").select("row", "n", position.alias("position"), F.floor(position * stretches / F.col("total")).alias("stretch"))

    def place(docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("position")
        n = docs.column("n").to_numpy()
        begin, offset = _match_in_order((n - 1) % size + 1, size)
        begins, full = (offset == 0).astype(np.int64), (n - 1) // size
        first = np.cumsum(begins + full) - begins - full
        found = {"sequence": first[begin], "offset": offset, "next": first + begins, "used": np.full(len(n), (begins + full).sum())}
        for name, values in found.items():
            docs = docs.append_column(name, pa.array(values, pa.int64()))
        return docs

    kinds = [StructField(c, LongType()) for c in ("sequence", "offset", "next", "used")]
    placed = checkpointed(rows.groupBy("stretch").applyInArrow(place, StructType([*rows.schema.fields, *kinds])))
    starts = placed.groupBy("stretch").agg(F.max("used").alias("used")).select("stretch", before("used", "stretch").alias("base"))
    pieces = placed.join(F.broadcast(starts), "stretch").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / size))))
    first, is_first = F.pmod(F.col("n") - 1, F.lit(size)) + 1, F.col("piece") == 0
    return pieces.select(
        *[F.col("row")[c].alias(c) for c in names],
        "piece",
        F.when(is_first, 0).otherwise(first + (F.col("piece") - 1) * size).cast("long").alias("start"),
        F.when(is_first, first).otherwise(size).cast("long").alias("length"),
        (F.col("base") + F.when(is_first, F.col("sequence")).otherwise(F.col("next") + F.col("piece") - 1)).alias("sequence_id"),
        F.when(is_first, F.col("offset")).otherwise(0).cast("long").alias("offset"),
    )
