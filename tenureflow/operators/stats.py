"""Exact and approximate distribution statistics of grouped values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box-plot statistics per group, exact.

    Quartiles interpolate linearly at zero-based position ``(n - 1) p``
    (Spark's exact ``percentile``, which keeps a value-to-count map per group:
    small for whole days). Fences are ``q1 - 1.5 iqr`` and ``q3 + 1.5 iqr``
    clamped to the observed range.
    """
    v = F.col(value).cast("double")
    agg = df.groupBy(*keys).agg(
        F.avg(v).alias("mean"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    return agg.select(
        *keys, "mean", med.alias("median"), q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
        "min", "max",
        F.greatest(F.col("min"), q1 - F.lit(1.5) * iqr).alias("lower_fence"),
        F.least(F.col("max"), q3 + F.lit(1.5) * iqr).alias("upper_fence"),
    )


def discrete_median(value: str):
    """The lower middle observed value: position ``ceil(n / 2)`` of the sorted values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)").cast("int")


def approx_quartiles(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Observed values near each quartile, from a bounded-memory sketch.

    ``accuracy`` bounds the rank error at ``n / accuracy``; memory per group is
    bounded whatever the group size.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))
