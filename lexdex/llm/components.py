"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node ``a``, its smallest neighbour, beside every link of the node.

    The minimum is combined before the shuffle and stored before it is joined
    back.  So nothing stands between the join and its shuffles, and adaptive
    execution can split the links of a node that has very many.
    """
    return links.join(checkpointed(links.groupBy("a").agg(F.min("b").alias("least"))), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` has two columns of one type, a link each row in either direction;
    links with a null end and links from a node to itself are ignored.  Each
    round hangs the larger neighbours of every node, then the smaller ones, on
    the smallest node known nearby; the number of rounds grows with the
    logarithm of the longest path.  Links stay in the shared checkpoint folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = checkpointed(links.where("a != b").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = checkpointed(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = _to_smallest(larger)
        links = checkpointed(
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
