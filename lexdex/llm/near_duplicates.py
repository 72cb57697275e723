"""Near-duplicate texts by b-bit MinHash.

A text is the set of its distinct word shingles.  Two texts are linked when
intersection / union of their sets reaches the threshold, and texts that are
connected by links form a class.  The steps:

1. Every text gets minima of its set under fixed permutations.  Groups of six
   minima are hashed to bands; of each minimum only the lowest two bits stay,
   packed into a signature.
2. Texts that share a band are compared by the equal bits of their signatures,
   corrected for bits that agree by chance.  Pairs well below the threshold are
   discarded, the others form candidate groups.
3. Each candidate group is gathered once, with texts, and its links are
   confirmed on the full sets.

Equal sets are merged first, so exact copies cost nothing after step 1.  No
step writes out the pairs of a group.  The chance to miss a link right at the
threshold is below 1 in 100,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .components import connected_components
from .row_groups import groups_of
from .words import mixed, shingle_set, word_hashes

BAND_ROWS = 6
#: Texts of one band that are compared with each other; a larger band makes one candidate group.
MAX_BAND_TEXTS = 2048
#: Shingles that one task holds at once (8 bytes each); larger groups are compared in pairs of blocks.
BLOCK_SHINGLES = 4_000_000
_MISS = 1e-5


def band_count(threshold: float) -> int:
    """Bands needed so that texts at the threshold share none with a chance of at most 1 in 100,000."""
    return 2 * math.ceil(math.log(_MISS) / math.log(1 - threshold**BAND_ROWS) / 2)


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    values = mixed(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    values = (values >> np.uint64(32)).astype(np.uint32)
    return values[:n] | np.uint32(1), values[n:]


def _minima(shingles: np.ndarray, scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    least = np.full(len(scale), 0xFFFFFFFF, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for i in range(0, len(low), 512):
        block = low[i : i + 512] * scale
        block += shift
        np.minimum(least, block.min(axis=0), out=least)
    return least


def sketches(text: Column, shingle_words: int, threshold: float) -> Column:
    """Per text: ``n_shingles``, ``set_id`` (equal for equal sets), ``signature`` and ``bands``; a text without words has no bands."""
    n_bands = band_count(threshold)
    scale, shift = _permutations(n_bands * BAND_ROWS)

    @F.arrow_udf("struct<n_shingles:bigint,set_id:binary,signature:binary,bands:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, ids, signatures, bands = [], [], [], []
        salt = np.arange(1, n_bands + 1, dtype=np.uint64)
        for words, bounds in word_hashes(texts):
            for i, j in zip(bounds[:-1], bounds[1:]):
                shingles = shingle_set(words[i:j], shingle_words)
                sizes.append(len(shingles))
                ids.append(np.array([shingles.sum(), mixed(shingles).sum()], np.uint64).tobytes())
                if len(shingles) == 0:
                    signatures.append(None)
                    bands.append(None)
                    continue
                minima = _minima(shingles, scale, shift)
                bits = (minima & np.uint32(3)).astype(np.uint8).reshape(-1, 4)
                signatures.append((bits << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes())
                keys = salt.copy()
                for column in minima.reshape(n_bands, BAND_ROWS).T:
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(keys.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "set_id", "signature", "bands"],
        )

    return sketch(text)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to each of the others: the share of equal 2-bit minima, less the quarter that agrees by chance."""
    unequal = one ^ others
    unequal = np.bitwise_count((unequal | (unequal >> 1)) & np.uint8(0x55)).sum(axis=-1, dtype=np.int32)
    return 1 - unequal / (4 * one.shape[-1]) / 0.75


def _least_estimate(threshold: float) -> float:
    """Five standard deviations of the estimate below the threshold."""
    equal = threshold + (1 - threshold) / 4
    return threshold - 5 * math.sqrt(equal * (1 - equal) / (band_count(threshold) * BAND_ROWS)) / 0.75


def _merge(labels: np.ndarray, i: int, others: np.ndarray) -> None:
    """Give row i, the other rows and all rows merged with them before one label."""
    old = np.unique(labels[np.append(others, i)])
    if len(old) > 1:
        labels[np.isin(labels, old)] = old[0]


def _stars(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch | None:
    """A link from every row to the first row of its label."""
    other = np.flatnonzero(labels != np.arange(len(labels)))
    if len(other) == 0:
        return None
    return pa.record_batch([pa.array(ids[other], pa.binary()), pa.array(ids[labels[other]], pa.binary())], ["a", "b"])


def _signature_rows(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between set_ids that share a band and whose signatures are alike enough."""
    least = _least_estimate(threshold)
    rows = sets.select("set_id", "signature", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first")).where("n > 1")
    crowded = F.col("n") > MAX_BAND_TEXTS
    rows = rows.join(shared, "band").select(
        F.when(crowded, F.xxhash64("set_id")).otherwise(F.col("band")).alias("band"),
        "set_id",
        "signature",
        F.when(crowded, F.col("first")).alias("first"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "band"):
            first = group.column("first")
            if first.null_count < len(first):
                alone = group.filter(first.is_valid())
                yield from alone.select(["set_id", "first"]).rename_columns(["a", "b"]).to_batches()
                group = group.filter(first.is_null())
            if group.num_rows < 2:
                continue
            signatures = _signature_rows(group.column("signature"))
            labels = np.arange(len(signatures))
            for i in range(len(signatures) - 1):
                alike = np.flatnonzero(estimated_similarity(signatures[i], signatures[i + 1 :]) >= least) + i + 1
                alike = alike[labels[alike] != labels[i]]
                if len(alike):
                    _merge(labels, i, alike)
            if (links := _stars(np.array(group.column("set_id").to_pylist(), object), labels)) is not None:
                yield links

    return rows.repartition("band").sortWithinPartitions("band").mapInArrow(compare, "a binary, b binary")


def _confirmed(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Links between texts of one ``block`` whose full sets reach the threshold."""
    least, percent = _least_estimate(threshold), round(100 * threshold)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "block"):
            signatures = _signature_rows(group.column("signature"))
            sets = [
                shingle_set(words[i:j], shingle_words)
                for words, bounds in word_hashes(group.column("text").combine_chunks())
                for i, j in zip(bounds[:-1], bounds[1:])
            ]
            sizes = np.array([len(s) for s in sets])
            _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            ends = np.cumsum(sizes)
            marked = np.zeros(numbers.max(initial=0) + 1, bool)
            labels = np.arange(len(sets))
            for i in range(len(sets) - 1):
                near = np.flatnonzero(estimated_similarity(signatures[i], signatures[i + 1 :]) >= least) + i + 1
                near = near[labels[near] != labels[i]]
                if len(near) == 0:
                    continue
                own = numbers[ends[i] - sizes[i] : ends[i]]
                marked[own] = True
                common = np.array([np.count_nonzero(marked[numbers[ends[j] - sizes[j] : ends[j]]]) for j in near])
                marked[own] = False
                linked = near[100 * common >= percent * (sizes[i] + sizes[near] - common)]
                if len(linked):
                    _merge(labels, i, linked)
            if (links := _stars(np.array(group.column("set_id").to_pylist(), object), labels)) is not None:
                yield links

    return texts.mapInArrow(confirm, "a binary, b binary")


def _in_blocks(groups: DataFrame) -> DataFrame:
    """Rows of ``groups`` with a ``block`` each is compared in.

    A group that fits one task is one block.  A larger one is cut into parts by
    hash, and every pair of parts is a block, so each two rows meet somewhere.
    """
    sizes = groups.groupBy("component").agg(F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    sizes = sizes.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    return (
        groups.join(sizes, "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64("component", F.least(part, "other"), F.greatest(part, "other")))
        .drop("component", "parts", "other")
    )


def row_key(id_column: str, text: str) -> Column:
    """A hash that only rows with equal id and text share."""
    return F.xxhash64(F.col(id_column), F.col(text))


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per input row: its id, ``row_key``, ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the smallest id in the class.  ``class_id`` names the
    class also where ids are null; it is null for texts without words (null,
    empty or blank), which are linked with nothing and keep their own id.
    Equal texts are always linked.  Rows may repeat, and ids may repeat or be
    null.  Only the two named columns are read.  Links are exact at whole
    percents of similarity.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    rows = checkpointed(source.select("id", row_key("id", "text").alias("row_key"), sketches(F.col("text"), shingle_words, threshold).alias("s")).select("id", "row_key", "s.*"))
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min_by(F.struct("row_key", "n_shingles", "signature", "bands"), "row_key").alias("s")
    ).select("set_id", "s.*")
    groups = connected_components(_candidates(sets, threshold))
    groups = sets.drop("bands").join(groups.withColumnRenamed("node", "set_id"), "set_id")
    blocks = _in_blocks(groups)
    texts = source.select(row_key("id", "text").alias("row_key"), "text").join(blocks, "row_key").repartition("block").sortWithinPartitions("block")
    classes = connected_components(_confirmed(texts.select("block", "set_id", "signature", "text"), shingle_words, threshold))
    found = rows.select("id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    found = found.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("class_id", F.coalesce("component", "set_id"))
    least = found.where("class_id IS NOT NULL").groupBy("class_id").agg(F.min("id").alias("least"))
    return found.join(least, "class_id", "left").select(
        F.col("id").alias(id_column), "row_key", "n_shingles", F.when(F.col("class_id").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"), "class_id"
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each class (the smallest id, nulls last); texts without words all stay."""
    found = near_duplicate_classes(docs, id_column, text, **options)
    first = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), "row_key")
    kept = found.where("class_id IS NOT NULL").groupBy("class_id").agg(F.min(first).getField("row_key").alias("__key"))
    kept = checkpointed(kept.select("__key", F.lit(True).alias("__copies")).union(found.where("class_id IS NULL").select("row_key", F.lit(False)).distinct()))
    repeated = found.where("class_id IS NOT NULL").groupBy("row_key").count().where("count > 1").join(kept, F.col("row_key") == F.col("__key"), "left_semi")
    keyed = docs.withColumn("__key", row_key(id_column, text)).join(kept, "__key")
    if repeated.isEmpty():
        return keyed.select(*[keyed[c] for c in docs.columns])
    copies = keyed.where("__copies").dropDuplicates(["__key"])
    return copies.unionByName(keyed.where("NOT __copies")).select(*docs.columns)
