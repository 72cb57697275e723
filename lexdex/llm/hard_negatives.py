"""Hard negatives: rows with another label that are almost as close to an anchor as a row with its own.

Closeness is the inner product.  Rows are dealt to blocks, and each block's cover tree is
built and stored once.  Then groups of anchors go from tree to tree, twice: for their
nearest rows of the same label, and for the rows of other labels in the windows that
these set.  Nodes that can't hold anything for an anchor are skipped.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, default_parallelism, scratch_dir
from .cover_tree import CoverTree, Windows
from .shared_files import read_object, write_object
from .vectors import common_width, finite

#: Rows in a tree, anchors that a task takes from tree to tree, and the most trees it visits.
TREE_ROWS, ANCHORS, TREES = 20_000, 512, 64


@lru_cache(maxsize=8)
def _tree(folder: str, file: str) -> CoverTree:
    return read_object(folder, file)


def _columns(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors (a row each) of a group."""
    vectors = group.column("vector").combine_chunks().flatten().to_numpy()
    return group.column("id").to_numpy(), group.column("label").to_numpy(), vectors.reshape(group.num_rows, -1)


class StoredTrees:
    """Cover trees over all rows (``id``, ``label``, ``vector``), each in a file of the shared checkpoint folder."""

    def __init__(self, rows: DataFrame, n: int):
        self.folder = folder = scratch_dir(rows.sparkSession, "cover-trees")

        def build(group: pa.Table) -> pa.Table:
            return pa.table({"file": [write_object(folder, CoverTree(*_columns(group)))]})

        block = F.pmod(F.xxhash64("id"), F.lit(math.ceil(n / TREE_ROWS)))
        files = checkpointed(rows.withColumn("block", block).groupBy("block").applyInArrow(build, "file string"))
        # One name for each TREE_ROWS rows.
        self.files = sorted(r["file"] for r in files.collect())

    def best(self, anchors: DataFrame, n: int, k: int, same_label: bool) -> DataFrame:
        """The ``k`` rows of greatest inner product in each window of each anchor: ``id``, ``window``, ``found``, ``score``.

        ``anchors`` has the columns of the rows and ``windows``, an array of structs of the
        lowest and highest inner product (``low``, ``high``).
        """
        folder, groups = self.folder, math.ceil(n / ANCHORS) or 1
        tasks = max(math.ceil(len(self.files) / TREES), min(len(self.files), math.ceil(default_parallelism(anchors.sparkSession) / groups)))
        shares = [self.files[i::tasks] for i in range(tasks)]

        def search(group: pa.Table) -> pa.Table:
            ids, labels, vectors = _columns(group)
            windows = group.column("windows").to_pylist()
            low = np.full((len(ids), max(map(len, windows))), np.inf)
            high = -low
            for i, own in enumerate(windows):
                low[i, : len(own)], high[i, : len(own)] = [w["low"] for w in own], [w["high"] for w in own]
            search = Windows(ids, labels, vectors, low, high, k, same_label)
            for file in shares[group.column("share")[0].as_py()]:
                search.search(_tree(folder, file))
            row, window, place = np.nonzero(search.scores > -np.inf)
            at = row, window, place
            return pa.table({"id": ids[row], "window": window, "found": search.found[at], "score": search.scores[at].astype(np.int64)})

        spread = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("share"))
        found = spread.groupBy("group", "share").applyInArrow(search, "id bigint, window bigint, found bigint, score bigint")
        order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that aren't closer than the positive.

    ``rows`` has ``id`` and ``label`` (whole numbers) and ``vector`` (an array of whole
    numbers, with inner products below 2**53); ``is_anchor`` is a condition on them.  An
    anchor's positives are the ``positives`` closest other rows of its label.  A negative's
    inner product is at least ``percent`` % of the positive's and at most equal to it.
    Ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or entry are left out, and vectors of another length
    than most.  Of rows with the same id, the one with the least label and vector counts.
    """
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<bigint>"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))
    rows = checkpointed(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    n, width = common_width(rows, "vector")
    rows = rows.where(F.size("vector") == width)
    anchors = rows.where(is_anchor)
    n_anchors = anchors.count()
    if n_anchors == 0:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    trees = StoredTrees(rows, n)

    anything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = checkpointed(trees.best(anchors.withColumn("windows", anything), n_anchors, positives, True))
    near = near.select("id", (F.col("place") - 1).cast("long").alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    window = F.struct("window", F.ceil(F.col("positive_score") * percent / 100).cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"))
    windows = near.groupBy("id").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    found = trees.best(anchors.join(windows, "id"), n_anchors, negatives, False)
    return near.join(found, ["id", "window"]).select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        F.col("place").cast("int").alias("rank"),
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
