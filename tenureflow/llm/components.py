"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import join_spread, stored


def _pointed(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction: nodes point at the smallest node of a neighbourhood.

    With ``larger`` each node sends its larger neighbours there, else its smaller
    ones and itself. A hub's neighbours are dealt over many tasks.
    """
    if larger:
        sides = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        found = join_spread(sides.filter("b > a"), least, ["a"], ["b"], "inner").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = join_spread(edges, least, ["a"], ["b"], "inner")
        found = joined.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
    return found.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two long columns).

    ``component`` is the smallest node reachable. Links to a node itself, repeated
    links and links with a NULL end are ignored; nodes without any link to another
    node are not returned. Each round is written to the checkpoint folder; the
    number of rounds grows with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .filter(a.isNotNull() & b.isNotNull()).filter("a > b").distinct())
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before = state(edges)
    while before[0]:
        edges = stored(_pointed(_pointed(edges, larger=True), larger=False))
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
