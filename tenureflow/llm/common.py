"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenureflow.session import BROADCAST_ROW_LIMIT, broadcast_if_small, work_root

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut.

    Later uses read the files, so a lost executor costs only the tasks it ran.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def one_space(text: Column) -> Column:
    """Every run of white space replaced by one space; single spaces are left untouched."""
    return F.regexp_replace(text, rf"[\x09-\x0D][{SPACES}]*|\x20[{SPACES}]+", " ")


def join_spread(rows: DataFrame, groups: DataFrame, on: list[str], by: list[str],
                how: str = "left", spread: int = 16) -> DataFrame:
    """Join many ``rows`` to one row per key in ``groups`` without gathering a hot key in one task.

    Rows of a key are dealt over ``spread`` tasks by a hash of the columns ``by``;
    each group row is copied to all of them. The copies are always shuffled: size
    estimates don't know of them and could choose a broadcast far over its limit.
    """
    dealt = rows.withColumn("_spread", F.pmod(F.xxhash64(*by), F.lit(spread)))
    copies = groups.withColumn("_spread", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    return dealt.join(copies.hint("merge"), [*on, "_spread"], how).drop("_spread")


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], by: list[str], how: str = "left") -> DataFrame:
    """Like :func:`join_spread`, but wide ``rows`` stay where they are if a count shows ``groups`` to be few."""
    groups = stored(groups)
    if groups.count() <= BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(groups), on, how)
    return join_spread(rows, groups, on, by, how)


def row_identity(*more: str) -> Column:
    """What tells rows apart that share a doc_id or have none: the doc_id with a hash of the text and the columns ``more``."""
    return F.struct("doc_id", F.xxhash64("text", *more).alias("content"))


def without_dropped(docs: DataFrame, decisions: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` except those that every decision (doc_id, kept) drops.

    The doc_id of ``decisions`` is the :func:`row_identity` of the rows. The list of
    dropped rows goes to the documents while it is short enough to be broadcast.
    With ``once``, one of the rows equal in both doc_id and text stays, else all do.
    """
    votes = stored(decisions.groupBy(F.col("doc_id").alias("_identity")).agg(F.bool_or("kept").alias("any"), F.count("*").alias("times"))
                   .filter("not any or times > 1"))
    listed = lambda rule: broadcast_if_small(votes.filter(rule).select("_identity"))
    marked = docs.withColumn("_identity", row_identity())
    kept = marked.join(listed("not any"), "_identity", "left_anti")
    if once and not votes.filter("any").isEmpty():
        repeated = listed("any")
        first = kept.join(repeated, "_identity", "left_semi").dropDuplicates(["_identity"])
        kept = kept.join(repeated, "_identity", "left_anti").unionByName(first)
    return kept.select(*docs.columns)
