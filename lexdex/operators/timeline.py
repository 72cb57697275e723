"""Reading groups in order of time, also groups that hold a large part of all rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the next level that one cell covers.
RADIX = 8


def with_next(rows: DataFrame, group: str, time: str, order: str, value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the first non-null ``value`` after each row in its group, by ``time``, then ``order``.

    A group is read an hour at a time.  Rows that nothing follows within their hour take
    the first value of a later one, so no task sees more than an hour of a group, or one
    row for each of its hours.
    """
    rows = rows.withColumn("__hour", F.date_trunc("hour", time)).withColumn("__value", value)
    # Backwards, a row sees the values after it, the nearest one last.
    backwards = Window.partitionBy(group, "__hour").orderBy(F.desc(time), F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("__next", F.last("__value", ignorenulls=True).over(backwards))
    first = F.min(F.when(F.col("__value").isNotNull(), F.struct(time, order, "__value")))
    hours = rows.groupBy(group, "__hour").agg(first["__value"].alias("__first"))
    later = Window.partitionBy(group).orderBy(F.desc("__hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(group, "__hour", F.last("__first", ignorenulls=True).over(later).alias("__later"))
    found = within.join(hours, [group, "__hour"]).withColumn(name, F.coalesce("__next", "__later"))
    return found.drop("__hour", "__value", "__next", "__later")


def rounded_interval(first: Column, last: Column, levels: int) -> tuple[Column, Column]:
    """The interval widened to whole cells of the level whose cells are nearest to it in length.

    It then takes about two cells, not several of each level.  Of intervals that don't
    overlap, few reach into the same cell, as all of them are about as long as it.
    """
    level = F.round(F.log(last - first + 1) / math.log(RADIX))
    size = F.pow(F.lit(RADIX), F.least(level, F.lit(levels)))
    return F.floor(first / size) * size, (F.floor(last / size) + 1) * size - 1


def cells_of_interval(first: Column, last: Column, levels: int) -> Column:
    """Cells (level, number) that cover all moments from ``first`` to ``last`` exactly once; none if ``last`` is before ``first``.

    Moments are whole numbers.  A cell of level n covers RADIX to the n moments, so a
    long interval takes few cells.
    """

    def at(level: Column) -> Column:
        size = F.pow(F.lit(RADIX), level)
        start, end = F.ceil(first / size), F.floor((last + 1) / size)
        left = F.least(end, F.ceil(start / RADIX) * RADIX)
        right = F.greatest(left, F.floor(end / RADIX) * RADIX)
        run = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(F.concat(run(start, left), run(right, end)), lambda c: F.struct(level.alias("level"), c.alias("cell")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at))


def cells_of_moment(moment: Column, levels: int) -> Column:
    """The cells of all levels that a moment lies in; an interval that holds it has exactly one of them."""
    cell = lambda level: F.struct(level.alias("level"), F.floor(moment / F.pow(F.lit(RADIX), level)).alias("cell"))
    return F.transform(F.sequence(F.lit(0), F.lit(levels)), cell)
