"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits, and for each segment a table leads from a
value to the codes that have it.  A search looks up the query's own segment
values, then all values one bit away, then two, and so on.  Once all segments are
searched to radius r, every code within segments * (r + 1) - 1 bits of the query
has been seen, so the search ends when the k-th distance found is no larger.

Codes are spread over blocks that fit a task, and each block's tables are built and
stored once.  Groups of queries then visit all blocks, and the best of all are the answer.
Equal codes are searched for, and found, only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, default_parallelism, scratch_dir
from .shared_files import read_object, write_object

SEGMENT = 16
#: Different codes in a block, different queries that a task takes along, and the most blocks it visits.
BLOCK_CODES, BLOCK_QUERIES, BLOCKS = 500_000, 512, 16


def sign_code(vector: Column, dimensions: int) -> Column:
    """One bit for each dimension, set where the value is above 0; null for null vectors and those of another length."""
    if dimensions % SEGMENT:
        raise ValueError(f"dimensions have to be a multiple of {SEGMENT}")

    @F.arrow_udf("binary")
    def code(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        good = sizes == dimensions
        values = vectors.filter(pa.array(good)).flatten().fill_null(0).to_numpy(zero_copy_only=False)
        bits = iter(np.packbits(values.reshape(-1, dimensions) > 0, axis=1))
        return pa.array([next(bits).tobytes() if g else None for g in good], pa.binary())

    return code(vector)


@lru_cache(maxsize=None)
def _masks(radius: int) -> np.ndarray:
    """All 16-bit values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), radius)], np.uint16)


class SegmentIndex:
    """Tables from segment values to codes, for codes of equal length (one a row, as bytes)."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray):
        self.codes, self.weights = codes, weights
        self.segments = np.ascontiguousarray(codes).view(np.uint16)
        self.order = np.argsort(self.segments, axis=0, kind="stable")
        values = np.arange((1 << SEGMENT) + 1)
        self.starts = [np.searchsorted(s[o], values) for s, o in zip(self.segments.T, self.order.T)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the nearest codes and their distances, up to the distance of the k-th; a row counts ``weights`` times."""
        seen = np.zeros(len(self.codes), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            for value, order, starts in zip(query.view(np.uint16), self.order.T, self.starts):
                probes = value ^ _masks(radius)
                first, size = starts[probes], starts[probes.astype(np.int64) + 1] - starts[probes]
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                seen[order[at]] = True
            new = np.flatnonzero(seen)
            distances = np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)
            by_distance = np.argsort(distances, kind="stable")
            rows, distances = new[by_distance], distances[by_distance]
            enough = np.searchsorted(np.cumsum(self.weights[rows]), k)
            covered = self.segments.shape[1] * (radius + 1) - 1
            if enough < len(rows) and distances[enough] <= covered:
                keep = distances <= distances[enough]
                return rows[keep], distances[keep]
        return rows, distances


@lru_cache(maxsize=2)
def _index(folder: str, file: str) -> SegmentIndex:
    return read_object(folder, file)


def _matrix(table: pa.Table) -> np.ndarray:
    """The codes of a table, a row each."""
    return np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(table.num_rows, -1)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``: ``query_id``, ``rank``, ``id`` and ``distance``.

    Both tables have ``id`` and ``code`` (bytes, all equally long).  Ties go to the
    smaller id, and a row isn't its own neighbour, nor are rows with its id.  Rows
    with a null id or code are left out; a repeated row counts as often as it is
    there among the codes, and once among the queries.  With fewer than k others,
    all are returned.
    """
    present = F.col("id").isNotNull() & F.col("code").isNotNull()
    copies = codes.where(present).groupBy("code", "id").agg(F.count(F.lit(1)).alias("copies"))
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    listed = copies.withColumn("n", first).where(F.col("n") <= k + 1)
    listed = listed.groupBy("code").agg(F.collect_list(F.struct("id", "copies")).alias("ids"))
    queries = queries.where(present).select(F.col("id").alias("query_id"), "code").distinct()
    # An id takes one place for each of its codes, and a query's own places have to leave k for others.
    several = copies.groupBy("id").agg(F.count(F.lit(1)).alias("own")).where("own > 1")
    asked = queries.join(several, F.col("query_id") == F.col("id"), "left").groupBy("code").agg((F.coalesce(F.max("own"), F.lit(1)) + k).alias("wanted"))
    blocks, groups = math.ceil(listed.count() / BLOCK_CODES) or 1, math.ceil(asked.count() / BLOCK_QUERIES) or 1
    folder = scratch_dir(codes.sparkSession, "segment-indexes")

    def build(held: pa.Table) -> pa.Table:
        return pa.table({"file": [write_object(folder, SegmentIndex(_matrix(held), held.column("weight").to_numpy()))]})

    held = listed.select("code", F.size("ids").alias("weight"), F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"))
    # One name for each BLOCK_CODES codes.
    files = sorted(r["file"] for r in checkpointed(held.groupBy("block").applyInArrow(build, "file string")).collect())
    tasks = max(1, math.ceil(len(files) / BLOCKS), min(len(files), math.ceil(default_parallelism(codes.sparkSession) / groups)))
    shares = [files[i::tasks] for i in range(tasks)]
    wanted = asked.select(F.col("code").alias("asked"), "wanted")
    asked = asked.select("code", "wanted", F.pmod(F.xxhash64("code"), F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("share"))

    def search(asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        for file in shares[asked.column("share")[0].as_py()]:
            index = _index(folder, file)
            for query, most in zip(_matrix(asked), asked.column("wanted").to_pylist()):
                rows, distances = index.nearest(query, most)
                out += [(query.tobytes(), index.codes[r].tobytes(), int(d)) for r, d in zip(rows, distances)]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int64()))], ["asked", "code", "distance"])

    found = asked.groupBy("group", "share").applyInArrow(search, "asked binary, code binary, distance bigint")
    found = found.join(listed, "code").select("asked", "distance", F.inline("ids"))
    order = Window.partitionBy("asked").orderBy("distance", "id")
    best = found.withColumn("n", F.row_number().over(order)).join(wanted, "asked").where(F.col("n") <= F.col("wanted"))
    best = best.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("distance", "id", "copies"))).alias("best"))
    answers = queries.join(best, F.col("code") == F.col("asked"))
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    others = F.slice(F.flatten(F.transform(others, lambda b: F.array_repeat(b, F.least(b["copies"], F.lit(k)).cast("int")))), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("rank", "b")).select("query_id", (F.col("rank") + 1).alias("rank"), "b.id", "b.distance")
