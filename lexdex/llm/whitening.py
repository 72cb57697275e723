"""Whitening of vectors: new coordinates without correlation, each with variance 1.

Centred rows are packed into blocks of an MLlib BlockMatrix.  Their transpose times
themselves is the scatter matrix, whose eigenvectors are found on the driver (its size
is that of one vector squared).  A second product turns the rows into the new coordinates.

BlockMatrix deals blocks to tasks by their place in a grid, and uses all tasks only where
results fill a square, so blocks are laid out in squares rather than in one column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ..session import checkpointed, default_parallelism
from .vectors import common_width, finite

#: Values in a block of rows (half a megabyte).
BLOCK_VALUES = 1 << 16
#: Part of the largest eigenvalue up to which a component counts as having no variance.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What was found on the vectors, and their rows with the new coordinates."""

    n: int  # vectors that took part
    sums: list  # of all vectors, per dimension; exact for whole numbers
    explained: list[float]  # each component's share of all variance
    identity_error: float | None  # largest absolute entry of the new coordinates' covariance less the identity
    rows: DataFrame  # the columns given and ``whitened``: a coordinate for each component


def _packed(vectors: DataFrame, vector: str, mean: list[float]) -> DataFrame:
    """Blocks of equally many centred rows (``values``), and their other columns (``rows``).

    Zeros fill up a block; centred, they add nothing to any product.
    """
    size = max(1, BLOCK_VALUES // len(mean))
    centre = np.array(mean)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                block = np.zeros((size, len(centre)))
                block[: part.num_rows] = part.column("__vector").flatten().to_numpy().reshape(-1, len(centre)) - centre
                others = part.select([c for c in part.schema.names if c != "__vector"])
                stream = pa.BufferOutputStream()
                with pa.ipc.new_stream(stream, others.schema) as writer:
                    writer.write_batch(others)
                yield pa.record_batch([[stream.getvalue().to_pybytes()], [block.tobytes()]], ["rows", "values"])

    whole = vectors.withColumn("__vector", F.col(vector).cast("array<double>"))
    return whole.mapInArrow(pack, "rows binary, values binary")


def _matrix(blocks: DataFrame, at: Column, rows: int, width: int) -> BlockMatrix:
    """A matrix of the blocks (``block``, ``values``) at the places (row, column) that ``at`` gives.

    BlockMatrix takes an RDD from Python, which makes an object of every number.  Its own way
    in, a table of matrices, is filled with whole blocks here.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in zip(batch.column("at"), batch.column("values")):
                numbers = pa.ListArray.from_arrays([0, rows * width], pa.Array.from_buffers(pa.float64(), rows * width, [None, values.as_buffer()]))
                none, size = pa.nulls(1, pa.list_(pa.int32())), [pa.array([n], pa.int32()) for n in (rows, width)]
                parts = [pa.array([1], pa.int8()), *size, none, none, numbers, pa.array([True])]
                matrix = pa.StructArray.from_arrays(parts, MatrixUDT.sqlType().names)
                yield pa.record_batch([pa.array([at.as_py()], batch.column("at").type), matrix], ["at", "matrix"])

    placed = blocks.select(at.alias("at"), "values")
    table = placed.mapInArrow(place, StructType([placed.schema["at"], StructField("matrix", MatrixUDT())]))
    return BlockMatrix(callMLlibFunc("createBlockMatrix", table, rows, width, 0, 0), rows, width)


def _at(row: Column, column: Column) -> Column:
    return F.struct(row.cast("long").alias("row"), column.cast("long").alias("column"))


def _scatter(blocks: DataFrame, n_blocks: int, rows: int, width: int) -> np.ndarray:
    """Sum over all blocks of the transposed block times the block.

    Each block stands in one of ``side`` bands of columns on either side of the product.
    All pairs of bands occur, so the partial sums fill a square that all tasks share.
    """
    side, k = math.isqrt(min(n_blocks, default_parallelism(blocks.sparkSession))), F.col("block")
    left = _matrix(blocks, _at(k, k % side), rows, width)
    right = _matrix(blocks, _at(k, F.floor(k / side) % side), rows, width)
    return left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)


def _times(blocks: DataFrame, n_blocks: int, rows: int, factor: np.ndarray) -> DataFrame:
    """Each block times ``factor``: the blocks form a square, and the factor stands on the diagonal of its own."""
    side, k = math.isqrt(n_blocks - 1) + 1, F.col("block")
    width, out = factor.shape
    diagonal = blocks.sparkSession.range(side).select(F.col("id").alias("block"), F.lit(factor.tobytes()).alias("values"))
    square = _matrix(blocks, _at(F.floor(k / side), k % side), rows, width)
    product = square.multiply(_matrix(diagonal, _at(k, k), width, out))
    found = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("at", "matrix")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, matrix in zip(batch.column("block"), batch.column("matrix")):
                values = matrix["values"].values.to_numpy().reshape(rows, out, order="C" if matrix["isTransposed"].as_py() else "F")
                yield pa.record_batch([[block.as_py()], [values.tobytes()]], ["block", "values"])

    number = (F.col("at._1") * side + F.col("at._2")).cast("long")
    return found.select(number.alias("block"), F.unwrap_udt("matrix").alias("matrix")).mapInArrow(read, "block bigint, values binary")


def whiten(vectors: DataFrame, vector: str, components: int) -> Whitening:
    """Whiten the column ``vector`` (an array of numbers) and keep the ``components`` of greatest variance.

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so
    are those of another length than most (the longest, where several lengths are equally
    frequent).  A repeated row counts as often as it is there.  Components without variance
    are left out, so a single vector or equal vectors have no coordinates.
    """
    schema = StructType([*vectors.drop("whitened").schema.fields, StructField("whitened", ArrayType(DoubleType()))])
    vectors = vectors.drop("whitened").where(finite(F.col(vector)))
    n, width = common_width(vectors, vector)
    if n == 0:
        return Whitening(0, [], [], None, vectors.sparkSession.createDataFrame([], schema))
    vectors = vectors.where(F.size(vector) == width)
    sums = list(vectors.agg(*[F.sum(F.col(vector)[i]).alias(str(i)) for i in range(width)]).first())

    packed = checkpointed(_packed(vectors, vector, [s / n for s in sums]))
    n_blocks, rows = packed.count(), max(1, BLOCK_VALUES // width)
    numbered = packed.rdd.zipWithIndex().map(lambda b: (b[1], *b[0])).toDF("block bigint, rows binary, values binary")
    values, axes = np.linalg.eigh(_scatter(numbered, n_blocks, rows, width) / n)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int(np.count_nonzero(values > max(values[0], 0) * NO_VARIANCE)))
    if kept == 0:
        return Whitening(n, sums, [], None, vectors.withColumn("whitened", F.array().cast("array<double>")))
    turned = checkpointed(_times(numbered, n_blocks, rows, axes[:, :kept] / np.sqrt(values[:kept])))
    covariance = _scatter(turned, n_blocks, rows, kept) / n

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for others, whitened in zip(batch.column("rows").to_pylist(), batch.column("values").to_pylist()):
                (part,) = pa.ipc.open_stream(others)
                used = np.frombuffer(whitened)[: part.num_rows * kept]
                yield part.append_column("whitened", pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * kept, used))

    found = numbered.select("block", "rows").join(turned, "block").select("rows", "values").mapInArrow(unpack, schema)
    return Whitening(
        n, sums, (values[:kept] / values.sum()).tolist(), float(np.abs(covariance - np.eye(kept)).max()), found
    )
