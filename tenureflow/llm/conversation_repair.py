"""Repair of damaged conversations by the cheapest edits to a well-formed order of roles."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import join_groups, stored
from tenureflow.session import ship_package

# Grammar: an optional system turn, then pairs of a user and an assistant turn, or nothing at all.
START, TOLD, ASKED, ANSWERED = range(4)
KEEP = {"s": {START: TOLD}, "u": {START: ASKED, TOLD: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
# The only role that an inserted or renamed turn can take in each state, and the state after it.
FILL = {START: ("user", ASKED), TOLD: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
DROP = "x"  # the signature of a turn that has to go

Node = list[tuple[int, str, int]]
TURNS = "array<struct<role:string,text:string>>"


def _with_inserts(options: list[list[tuple[int, str, int]]]) -> Node:
    """The cheapest option of each state once turns may be inserted first; ties go to the smaller letter.

    Options that tie begin with different letters, so the first letter decides between
    whole edit strings.
    """
    best = [min(o, default=(1 << 60, "", 0)) for o in options]
    for _ in FILL:  # an insertion may be followed by others
        best = [min([*o, (INSERT + best[FILL[s][1]][0], "I", FILL[s][1])]) for s, o in enumerate(options)]
    return best


def end_node() -> Node:
    """The automaton's last node: nothing is left to edit."""
    return _with_inserts([[(0, "", s)] if s in (START, ANSWERED) else [] for s in range(4)])


def node_before(turn: str, onward: Node) -> Node:
    """Cost-to-go, first edit and next state for every grammar state, with ``turn`` in front of ``onward``."""
    options: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        found = [(DELETE + onward[state][0], "D", state)]
        if turn != DROP:
            extra = TRUNCATED if turn.isupper() else 0
            kept = KEEP.get(turn.lower(), {}).get(state)
            if kept is not None:
                found.append((extra + onward[kept][0], "K", kept))
            after = FILL[state][1]
            found.append((RENAME + extra + onward[after][0], "R", after))
        options.append(found)
    return _with_inserts(options)


def cheapest_edits(endings: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """``(signature, cost, edits)`` for signatures that are given backwards and sorted.

    Neighbours share the longest endings, so the path of the last signature holds every
    node that the next one has in common with any before it, and each node is made once.
    """
    path, last = [end_node()], ""
    for ending in endings:
        shared = next((i for i, (a, b) in enumerate(zip(ending, last)) if a != b), min(len(ending), len(last)))
        del path[shared + 1:]
        for turn in ending[shared:]:
            path.append(node_before(turn, path[-1]))
        last, edits, state, at = ending, [], START, len(path) - 1
        while edit := path[at][state][1]:
            edits.append(edit)
            state, at = path[at][state][2], at - (edit != "I")
        yield ending[::-1], path[-1][START][0], "".join(edits)


def examine(turns: list[dict]) -> tuple[str, int, int, int, int]:
    """The signature of a conversation, its blank, duplicate and truncated turns, and its wrong neighbours."""
    seen, signature, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn["role"], turn["text"]
        said = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        signature.append(DROP if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    pairs = zip(turns, turns[1:])
    illegal = sum(a["role"][:1] + b["role"][:1] not in ("su", "ua", "au") for a, b in pairs)
    return "".join(signature), *faults.values(), illegal


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The turns after edits that :func:`cheapest_edits` chose for them."""
    result, state, rest = [], START, iter(turns)
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(rest)
        if edit == "K":
            result.append(turn)
            state = KEEP[turn["role"][0]][state]
        elif edit != "D":
            role, state = FILL[state]
            result.append({"role": role, "text": turn["text"]})
    return result


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Bring every conversation into the order system, user, assistant, user, assistant at the least cost.

    ``messages`` has conv_id, turn, role and text; turns of one number are taken by role
    and text, those without a number first. A turn is blank, else a duplicate of an
    earlier one, else truncated if its last character ends no sentence. Blank and
    duplicate turns are deleted. Keeping a turn is free, renaming its role costs 3,
    deleting it 4, inserting an empty one 3, and each truncated turn that stays 3. Of
    equally cheap edits, the string of their initials that sorts first is taken.

    Conversations are reduced to signatures of roles and faults. An automaton over all
    distinct signatures, joined where they end alike, holds the cheapest edits from each
    node and state of the grammar on, so common endings are worked out once.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow one another), cost,
    edits and ``turns``, the repaired conversation. NULL roles and texts count as empty,
    and rows without a conv_id are one conversation. ``conversations`` may list conv_ids
    to report even if they have no messages: zeros and nothing else. Other columns are
    ignored. A conversation must fit into a task's memory, as it does in the result.
    """
    ship_package(messages.sparkSession)
    rows = messages.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("message"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    whole = whole.select("conv_id", F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    counts = ["blank", "duplicate", "truncated", "illegal"]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*[examine(turns) for turns in batch.column(2).to_pylist()])) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found[0], pa.string()), *(pa.array(x, pa.int64()) for x in found[1:])],
                names=["conv_id", "gaps", "turns", "signature", *counts])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = (ending for batch in batches for ending in batch.column(0).to_pylist())
        held: list[tuple[str, int, str]] = []
        for plan in cheapest_edits(endings):
            held.append(plan)
            if len(held) == 10_000:
                yield _plans(held)
                held = []
        yield _plans(held)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [apply_edits(t, e) for t, e in zip(batch.column("turns").to_pylist(), batch.column("edits").to_pylist())]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield batch.set_column(batch.schema.get_field_index("turns"), "turns", pa.array(turns, kind))

    key = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, gaps long"
    numbers = ", ".join(f"{c} long" for c in counts)
    examined = stored(whole.mapInArrow(look, f"{key}, turns {TURNS}, signature string, {numbers}"))
    endings = examined.select(F.reverse("signature").alias("ending")).distinct()
    plans = endings.repartitionByRange("ending").sortWithinPartitions("ending").mapInArrow(
        decide, "signature string, cost long, edits string")
    planned = join_groups(examined, plans, ["signature"], ["conv_id"], "inner")
    return planned.select("conv_id", "gaps", *counts, "cost", "edits", "turns").mapInArrow(
        mend, f"{key}, {numbers}, cost long, edits string, turns {TURNS}")


def _plans(rows: list[tuple[str, int, str]]) -> pa.RecordBatch:
    signature, cost, edits = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(signature, pa.string()), pa.array(cost, pa.int64()), pa.array(edits, pa.string())],
                                      names=["signature", "cost", "edits"])
