"""Line numbers for files that arrive as separate lines (large archive files).

A file too large to read whole arrives as rows (file_path, byte_offset, line),
in blocks, in any order, possibly delivered twice.  A line's number is the
count of distinct lines of the same file with a smaller byte offset.

A window over whole files would put one huge file (a third of all lines,
say) into a single task.  Instead each file is cut into numbering blocks of
``block_bytes`` of byte offsets:

1. rows are partitioned by (file_path, block) and sorted by byte_offset; a
   ``dense_rank`` numbers the distinct lines inside the block and a ``lag``
   drops repeated deliveries, which sort next to each other;
2. a small table with one row per block counts its lines, and a running sum
   per file gives each block its first line number (one row per block, so even
   the largest file contributes only bytes / block_bytes rows);
3. the block start is joined back on (file_path, block), the partitioning the
   lines already have.

Each block holds at most ``block_bytes`` lines, so no task holds more than a
bounded slice of any file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of a numbering block in bytes of file offsets.
BLOCK_BYTES = 1 << 22


def number_lines_line_mode(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file_path, byte_offset, line, line_no) for every distinct (file_path, byte_offset)."""
    block = F.expr(f"byte_offset div {int(block_bytes)}")
    in_block = Window.partitionBy("file_path", "block").orderBy("byte_offset")
    ranked = (
        lines.select("file_path", "byte_offset", "line")
        .withColumn("block", block)
        .withColumn("in_block", F.dense_rank().over(in_block) - 1)
        .withColumn("previous", F.lag("byte_offset").over(in_block))
        .where(F.col("previous").isNull() | (F.col("previous") != F.col("byte_offset")))
        .drop("previous")
    )
    per_file = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranked.groupBy("file_path", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("start", F.coalesce(F.sum("n").over(per_file), F.lit(0)))
        .select("file_path", "block", "start")
    )
    return ranked.join(starts, ["file_path", "block"]).select(
        "file_path", "byte_offset", "line", (F.col("start") + F.col("in_block")).cast("bigint").alias("line_no")
    )
