"""Pick the newest version of each keyed record from repeated export runs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenureflow.functions.text import sql_name
from tenureflow.operators.reshape import pack_text, unpack_text
from tenureflow.session import broadcast_if_small, work_root


def row_fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """Two independent hashes of a whole row (64 and 32 bits).

    Each value is hashed together with its NULL flag, so a NULL moving from
    one column to another still changes the hash.
    """
    values = ", ".join(f"{c}, {c} IS NULL" for c in map(sql_name, columns))  # as text: one call instead of several per column
    return F.expr(f"xxhash64({values})"), F.expr(f"hash({values})")


@dataclass
class Versions:
    """Result of :func:`latest_versions`.

    ``kept`` has one row per key whose newest rows all agree, with the input
    columns. ``conflicts`` has one row per key whose newest rows disagree:
    the key and the newest run.
    """

    kept: DataFrame
    conflicts: DataFrame


# Rows that a task gets to sort at most, as far as the number of partitions allows: about 80 MB of packed export rows.
ROWS_PER_TASK = 50_000


def _deal_out(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled by ``key`` into partitions whose number grows with its rows.

    A session may have few shuffle partitions, whatever the size of an export. Its rows are
    then counted and go to as many partitions as they need, so that no task has to sort a
    fixed share of all of them. Counting reads no columns of a stored table.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions (200 by default), a task
    writes each row straight to its partition. With more, it first gathers its output in
    memory, and an input file may be of any size. So there are never more than the
    threshold; raise it, and the session's partitions, where an export needs more.
    """
    conf = df.sparkSession.conf
    most = max(200, int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")))
    wanted = int(conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or conf.get("spark.sql.shuffle.partitions"))
    needed = wanted if wanted >= most else max(wanted, math.ceil(df.count() / ROWS_PER_TASK))
    return df.repartition(key) if needed == wanted <= most else df.repartition(min(needed, most), key)


def _packed_newest(df: DataFrame, key: str, order: str, payload: list | None) -> tuple[DataFrame, T.StructType]:
    """:func:`newest_rows` with ``row`` still packed, and the fields that it unpacks to."""
    h64, h32 = row_fingerprint(df.columns)
    hashed = df.select(F.col(key).alias("_key"), F.col(order).alias("at"), h64.alias("h64"), h32.alias("h32"),
                       F.struct(*(df.columns if payload is None else payload)).alias("_row"))
    fields = hashed.schema["_row"].dataType
    dealt = _deal_out(hashed.withColumn("_row", pack_text("_row", fields)), "_key")
    hi = F.struct("at", "h64", "h32")
    lo = F.struct("at", F.bitwise_not("h64").alias("h64"), F.bitwise_not("h32").alias("h32"))
    newest = dealt.groupBy("_key").agg(F.max(hi).alias("hi"), F.max(lo).alias("lo"), F.max_by("_row", hi).alias("row"))
    agrees = (F.col("hi.h64") == F.bitwise_not("lo.h64")) & (F.col("hi.h32") == F.bitwise_not("lo.h32"))
    return newest.select(F.col("_key").alias(key), F.col("hi.at").alias(order), agrees.alias("agrees"), "row"), fields


def newest_rows(df: DataFrame, key: str, order: str, payload: list | None = None) -> DataFrame:
    """``(key, order, agrees, row)``: each key's newest row, and whether all of its newest rows are equal.

    One shuffle by key, then one aggregation. Aggregating needs the rows sorted by key, so
    they are dealt out first: a task then sorts its share of the shuffle, and not a whole
    input file or split, whose size nothing here bounds. Where the session has few shuffle
    partitions, this counts the rows of ``df`` at once, so ``df`` should be a stored table
    or near to one. Rows are shuffled and sorted with
    their text packed, as a wide record is mostly empty. The rows of one key meet in one
    task, where a sort that outgrows memory goes on from disk.

    ``payload`` (columns or named expressions) is what ``row`` carries; by
    default every column. The fingerprint always covers the whole row, so
    narrowing the payload changes what is shuffled, not what is compared.
    """
    newest, fields = _packed_newest(df, key, order, payload)
    return newest.withColumn("row", unpack_text("row", fields))


def latest_versions(df: DataFrame, key: str, order: str, payload: list | None = None,
                    materialize: bool = False) -> Versions:
    """Newest row per ``key`` by ``order``, with exact repeats counted once.

    Arrival order does not matter: a late row of an older run loses to the
    newer run. Two newest rows that differ in any column make the key a
    conflict. ``payload`` is what ``kept`` carries, see :func:`newest_rows`.

    With ``materialize`` the aggregate is checkpointed to the session's
    checkpoint folder once, so callers that derive several tables from it
    do not repeat the scan and shuffle, and a lost executor does not replay them.
    """
    newest, fields = _packed_newest(df, key, order, payload)
    if materialize:
        newest = newest.checkpoint()
    kept = newest.where("agrees").select(unpack_text("row", fields).alias("row")).select("row.*")
    return Versions(kept=kept, conflicts=newest.where("not agrees").select(key, order))


def conflicting_rows(df: DataFrame, conflicts: DataFrame, key: str, order: str) -> DataFrame:
    """The distinct newest rows of conflicting keys, for a quarantine table.

    Conflicts are found first and checkpointed. Few of them go to every task, so the wide
    rows of ``df`` are filtered where they are read. Many are joined by a shuffle that keeps
    the conflicts in memory and lets the wide rows pass unsorted.
    """
    work_root(df.sparkSession)
    found = conflicts.checkpoint().hint("shuffle_hash")
    return df.join(broadcast_if_small(found), [key, order], "left_semi").distinct()
