"""Change-feed semantics: which change decides each path.

For each path the deciding change is the one with the greatest changed_at,
ties broken by the greater change_id.  Arrival order never matters, so a late
row applies by its changed_at.  A deciding 'delete' removes the path; a
deciding 'put' makes its text the file's content.

The decision is a max over a struct (changed_at, change_id, ...), which Spark
aggregates partially on each task before the shuffle: a path that receives a
large share of all changes (a shared ledger file) is reduced map-side
instead of being gathered into one task.  Texts have no part in the decision,
so a snapshot fetches them afterwards, by the ids of the deciding changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_name


def version_key(prefix: str = "") -> Column:
    """The order of changes to one path: changed_at, then change_id."""
    return F.struct(F.col(f"{prefix}changed_at").alias("changed_at"), F.col(f"{prefix}change_id").alias("change_id"))


def deciding_changes(changes: DataFrame, with_text: bool = True) -> DataFrame:
    """(path, changed_at, change_id, op[, text]): the latest change of every path.

    Repeated deliveries of a change are identical rows, so they cannot change
    the maximum and need no separate removal.
    """
    fields = ["changed_at", "change_id", "op"] + (["text"] if with_text else [])
    latest = changes.groupBy("path").agg(F.max(F.struct(*fields)).alias("c"))
    return latest.select("path", *[F.col(f"c.{f}").alias(f) for f in fields])


def snapshot_rows(deciding: DataFrame, changes: DataFrame) -> DataFrame:
    """(path, doc, text, changed_at, change_id) for every path whose deciding change is a put.

    ``deciding`` needs no texts; they come from ``changes``, which holds every
    change once.
    """
    puts = deciding.where(F.col("op") == "put").select("path", "changed_at", "change_id")
    return puts.join(changes.select("change_id", "text"), "change_id").select(
        "path", base_name("path").alias("doc"), "text", "changed_at", "change_id"
    )


def corpus_snapshot(changes: DataFrame) -> DataFrame:
    """The folder's current files after applying the whole feed, which may repeat changes."""
    return snapshot_rows(deciding_changes(changes, with_text=False), changes.dropDuplicates(["change_id"]))
