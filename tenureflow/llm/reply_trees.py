"""Chat formatting of reply trees: every chosen root-to-leaf path becomes one conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenureflow.llm.common import stored

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    """Lengthen every ``<|``, ``<\\|``, ``<\\\\|`` ... by one backslash, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(leaf, node, up)``: every message on the way from a leaf to its root, ``up`` steps above the leaf.

    ``messages`` holds node and parent. Self-joins double the distance each time, so
    their number is the logarithm of the longest path. A message whose parent is
    NULL or missing is a root. Messages that form a cycle have no leaf of their own.
    """
    nodes = messages.select("node", "parent")
    known = nodes.select(F.col("node").alias("known"))
    jumps = stored(nodes.join(known, nodes["parent"] == known["known"]).select("node", F.col("parent").alias("to")))
    inner = jumps.select(F.col("to").alias("node")).distinct()
    paths = nodes.join(inner, "node", "left_anti").select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    limit, step = nodes.count(), 1
    while step <= limit and not jumps.isEmpty():
        paths = stored(paths.union(paths.join(jumps, "node").select("leaf", F.col("to").alias("node"), F.col("up") + step)))
        onward = jumps.select(F.col("node").alias("to"), F.col("to").alias("end"))
        jumps = stored(jumps.join(onward, "to").select("node", F.col("end").alias("to")))
        step *= 2
    return paths


def format_replies(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the best ``branches`` paths of each tree, or all of them.

    ``messages`` holds tree, node (unique), parent, role, text and score. Paths are
    ranked by the mean score of their messages, missing scores counting as zero and
    ties going to the smaller leaf. Returns tree, leaf, rank, ``chat`` (the formatted
    conversation) and ``learn``, the (start, length) of each assistant text in it, in
    code points. NULL roles and texts count as empty. Control strings inside roles
    and texts are escaped; :func:`read_chat` restores them.
    """
    paths = reply_paths(messages)
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    turns = messages.select("tree", "node", (F.coalesce("role", F.lit("")) == "assistant").alias("answer"),
                            F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                            escape(F.coalesce("text", F.lit(""))).alias("body"), F.coalesce("score", F.lit(0.0)).alias("score"))
    best = paths.join(turns.select("tree", "node", "score"), "node").groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
    best = best.withColumn("rank", F.row_number().over(order))
    if branches is not None:
        best = best.filter(F.col("rank") <= branches)
    paths = paths.join(best.select("leaf", "rank"), "leaf")
    before = Window.partitionBy("leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    written = F.char_length("head") + F.char_length("body") + len(END)
    placed = paths.join(turns, "node").withColumn("start", F.coalesce(F.sum(written).over(before), F.lit(0)) + F.char_length("head"))
    turn = F.struct((-F.col("up")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"),
                    "answer", "start", F.char_length("body").cast("long").alias("length"))
    chats = placed.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select("tree", "leaf", "rank", F.array_join("turns.turn", "").alias("chat"), F.transform(
        F.filter("turns", lambda t: t["answer"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("learn"))


def read_chat(chat: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.filter(F.split(chat, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substr(role(p), F.lit(len(START) + 1)), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.char_length(role(p)) + 2)).alias("text")))


def read_learned(chat: Column, learn: Column) -> Column:
    """The texts under the loss mask, joined."""
    return F.array_join(F.transform(learn, lambda s: unescape(
        F.substr(chat, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
