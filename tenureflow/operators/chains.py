"""Place every element of linked lists, however long, by doubling the steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_places(links: DataFrame) -> DataFrame:
    """``(id, chain_id, position, length)`` for every element of the chains that ``links`` form.

    ``links`` has id and before, and no element follows or is followed by more than one.
    Each round looks twice as far back as the last one, so the number of rounds grows
    with the logarithm of the longest chain. Each is checkpointed. Links that form a
    ring have no first element and are left out.
    """
    heads = links.select(F.col("before").alias("id")).join(links.select("id"), "id", "left_anti")
    found = heads.select("id", F.col("id").alias("chain_id"), F.lit(1).alias("position")).checkpoint()
    jumps, step = links.select("id", F.col("before").alias("back")).checkpoint(), 1
    while True:
        reached = jumps.join(found.withColumnRenamed("id", "back"), "back").select(
            "id", "chain_id", (F.col("position") + step).alias("position")).checkpoint()
        if reached.isEmpty():
            break
        found = found.unionByName(reached)
        further = jumps.select(F.col("id").alias("back"), F.col("back").alias("_back"))
        jumps = jumps.join(further, "back").select("id", F.col("_back").alias("back")).checkpoint()
        step *= 2
    lengths = found.groupBy("chain_id").agg(F.max("position").alias("length"))
    return found.join(lengths, "chain_id").select("id", "chain_id", "position", "length")
