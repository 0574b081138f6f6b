"""Stock and flow of validity intervals over a regular grid of periods.

A period grid has periods ``k = 0 .. size-1`` starting at years
``first + width * k``. An interval is a start year ``s`` and an end year ``e``
(NULL while still open). Three questions are asked of each period ``y``:

* serving during it (any overlap): ``s < y + width and (e >= y or e is NULL)``;
* serving at its start (point in time): ``s <= y and (e > y or e is NULL)``;
* started in it: ``y <= s < y + width``; and ended in the one before it:
  ``y - width <= e < y``.

A literal range join of intervals against the grid has only the category as
an equality key, so it would send all work to a handful of tasks. Instead each
interval is mapped to at most four events on period indexes (+1 where it
starts serving, -1 after it stops, one start and one end), the events are
summed per (category, period) with partial aggregation, and a running sum over
the small aggregate gives the serving counts. The facts are scanned once and
never joined; the only shuffle carries already-aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PeriodGrid:
    """Regular periods from ``first`` to ``last`` (inclusive) of ``width`` years."""

    first: int = 1901
    last: int = 2019
    width: int = 2

    @property
    def size(self) -> int:
        return (self.last - self.first) // self.width + 1

    def floor_index(self, year: Column) -> Column:
        """Index of the period containing ``year`` (may fall outside the grid)."""
        return F.floor((year - F.lit(self.first)) / F.lit(self.width)).cast("int")

    def ceil_index(self, year: Column) -> Column:
        """Index of the first period starting at or after ``year``."""
        return F.ceil((year - F.lit(self.first)) / F.lit(self.width)).cast("int")

    def year(self, index: Column) -> Column:
        return (F.lit(self.first) + F.lit(self.width) * index).cast("int")

    def index_of_year(self, year: int) -> int:
        return (year - self.first) // self.width

    def years(self) -> list[int]:
        return list(range(self.first, self.last + 1, self.width))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per period: ``k`` and ``year``."""
        return spark.range(self.size).select(
            F.col("id").cast("int").alias("k"), self.year(F.col("id")).alias("year"))


DEFAULT_GRID = PeriodGrid()

_EVENT = "struct<k:int,d_serving:int,appointed:int,terminated:int>"


def _event(cond: Column, k: Column, d_serving: int, appointed: int, terminated: int) -> Column:
    ev = F.struct(k.alias("k"), F.lit(d_serving).alias("d_serving"),
                  F.lit(appointed).alias("appointed"), F.lit(terminated).alias("terminated"))
    return F.when(cond, ev)


def _in_grid(grid: PeriodGrid, k: Column) -> Column:
    return (k >= F.lit(0)) & (k <= F.lit(grid.size - 1))


def period_events(df: DataFrame, by: list[str], grid: PeriodGrid = DEFAULT_GRID,
                  start: str = "start_year", end: str = "end_year",
                  point_in_time: bool = False) -> DataFrame:
    """Per (``by``, period index ``k``): the change in serving count and the flows.

    Columns: ``by``, ``k``, ``d_serving``, ``appointed``, ``terminated``. Rows
    with a NULL start are ignored. Serving uses overlap by default, or
    presence at the period's start with ``point_in_time``. Intervals whose end
    precedes their start still count as starts and ends but never as serving.
    """
    s, e = F.col(start), F.col(end)
    last = F.lit(grid.size - 1)
    if point_in_time:
        lo = F.greatest(grid.ceil_index(s), F.lit(0))
        hi = F.when(e.isNull(), last).otherwise(F.least(grid.ceil_index(e) - 1, last))
    else:
        lo = F.greatest(grid.floor_index(s), F.lit(0))
        hi = F.when(e.isNull(), last).otherwise(F.least(grid.floor_index(e), last))
    serving = lo <= hi
    started = grid.floor_index(s)
    ended = grid.floor_index(e) + 1
    events = F.array(
        _event(serving, lo, 1, 0, 0),
        _event(serving & (hi < last), hi + 1, -1, 0, 0),
        _event(_in_grid(grid, started), started, 0, 1, 0),
        _event(e.isNotNull() & _in_grid(grid, ended), ended, 0, 0, 1),
    )
    exploded = (
        df.where(s.isNotNull())
        .select(*by, F.inline(F.filter(events, lambda ev: ev.isNotNull())))
    )
    return exploded.groupBy(*by, "k").agg(
        F.sum("d_serving").alias("d_serving"),
        F.sum("appointed").alias("appointed"),
        F.sum("terminated").alias("terminated"),
    )


def dense_counts(events: DataFrame, cells: DataFrame, by: list[str],
                 grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Counts for every (cell, period): ``year``, ``by``, ``serving``, ``appointed``, ``terminated``.

    ``cells`` lists the category combinations to show (one row each, columns
    ``by``); each is crossed with every period by a generator, so a cell
    without events still gets a full series of zeros. ``events`` comes from
    :func:`period_events` and holds at most ``cells x periods`` rows, which
    bounds the join.
    """
    full = cells.select(*by, F.explode(F.sequence(F.lit(0), F.lit(grid.size - 1))).alias("k"))
    joined = full.join(events, [*by, "k"], "left").na.fill(0, ["d_serving", "appointed", "terminated"])
    w = Window.partitionBy(*by).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow) \
        if by else Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        grid.year(F.col("k")).alias("year"),
        *by,
        F.sum("d_serving").over(w).cast("bigint").alias("serving"),
        F.col("appointed").cast("bigint").alias("appointed"),
        F.col("terminated").cast("bigint").alias("terminated"),
    )


def sparse_counts(events: DataFrame, by: list[str], grid: PeriodGrid = DEFAULT_GRID) -> DataFrame:
    """Counts only where at least one of them is non-zero, for many categories.

    The serving count is a step function that changes only at event periods;
    each event row is expanded over the periods until the next event of its
    category. Work is bounded by the output size, not by categories x periods.
    Events may be differences between two series; counts are negative then.
    """
    w = Window.partitionBy(*by).orderBy("k")
    run = events.select(
        *by, "k", "appointed", "terminated",
        F.sum("d_serving").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("serving"),
        F.coalesce(F.lead("k").over(w), F.lit(grid.size)).alias("next_k"),
    )
    span = F.when(F.col("serving") != 0, F.sequence(F.col("k"), F.col("next_k") - 1)).otherwise(F.array(F.col("k")))
    expanded = run.select(*by, "k", "appointed", "terminated", "serving", F.explode(span).alias("j"))
    first = F.col("j") == F.col("k")
    out = expanded.select(
        grid.year(F.col("j")).alias("year"),
        *by,
        F.col("serving").cast("bigint").alias("serving"),
        F.when(first, F.col("appointed")).otherwise(0).cast("bigint").alias("appointed"),
        F.when(first, F.col("terminated")).otherwise(0).cast("bigint").alias("terminated"),
    )
    return out.where((F.col("serving") != 0) | (F.col("appointed") != 0) | (F.col("terminated") != 0))


def period_members(df: DataFrame, carry: list[str], grid: PeriodGrid = DEFAULT_GRID,
                   start: str = "start_year", end: str = "end_year") -> DataFrame:
    """One row per (interval, period it overlaps): ``year`` plus ``carry`` columns.

    Each interval is expanded over at most ``grid.size`` periods by a
    generator; no join is involved.
    """
    s, e = F.col(start), F.col(end)
    last = F.lit(grid.size - 1)
    lo = F.greatest(grid.floor_index(s), F.lit(0))
    hi = F.when(e.isNull(), last).otherwise(F.least(grid.floor_index(e), last))
    ks = F.when(s.isNotNull() & (lo <= hi), F.sequence(lo, hi))
    return df.select(*carry, F.explode(ks).alias("k")).select(grid.year(F.col("k")).alias("year"), *carry)
