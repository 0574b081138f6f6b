"""Running totals over an order that is too long for one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_ranges(df: DataFrame, order: str, ranges: int | None = None) -> DataFrame:
    """``df`` dealt over tasks by ranges of ``order``, each numbered in ``_range``.

    Spark chooses how many unless ``ranges`` says so.

    The result is checkpointed: ranges come from a sample, and the totals that are built
    on them must all see the same ones.
    """
    dealt = df.repartitionByRange(ranges, order) if ranges else df.repartitionByRange(order)
    return dealt.withColumn("_range", F.spark_partition_id()).checkpoint()


def running(ranges: DataFrame, order: str, total: Callable[[Column], Column], value: Column, name: str) -> DataFrame:
    """Add the running sum or maximum of ``value`` as ``name``, in two passes.

    ``total`` is ``F.sum`` or ``F.max``. The first pass has one total per range; the
    totals of the ranges before its own are then put in front of each range. Only that
    short list is ordered in one task. ``order`` has no ties.
    """
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = ranges.groupBy("_range").agg(total(value).alias("_whole"))
    heads = whole.select("_range", total(F.col("_whole")).over(before).alias("_before"))
    own = total(value).over(Window.partitionBy("_range").orderBy(order))
    joined = ranges.withColumn("_own", own).join(F.broadcast(heads), "_range")  # a row per range
    both = F.array_compact(F.array("_before", "_own"))
    added = F.coalesce("_before", F.lit(0)) + F.col("_own") if total is F.sum else F.array_max(both)
    return joined.withColumn(name, added).drop("_own", "_before")
