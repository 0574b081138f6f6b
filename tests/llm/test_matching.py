"""Decontamination, hard negatives and conversation repair against brute-force versions, over made-up rows with odd cases."""

import itertools
import random
import re

import numpy as np
import pytest

from tenureflow.llm import hard_negatives as mining
from tenureflow.llm.conversation_repair import apply_edits, cheapest_edits, examine, repair_conversations
from tenureflow.llm.decontamination import contaminated_words


def words(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def overlaps(docs, items, window=10):
    """The rule taken literally: every window of every item at every place of every document."""
    result = []
    for doc_id, text in docs:
        doc, hit, owners = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for i in range(max(len(item) - window, 0) + 1 if item else 0):
                part = item[i:i + window]
                for at in range(len(doc) - len(part) + 1):
                    if doc[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        owners |= {str(item_id)} - {"None"}
        result.append((doc_id, len(doc), len(hit), sorted(owners)))
    return result


def test_contaminated_words_match_brute_force(spark):
    rnd = random.Random(5)
    prose = lambda n: " ".join(rnd.choice(["Stein", "Über", "über", "river", "RIVER", "a", "b", "İx", "c-3"]) for _ in range(n))
    items = [(i, prose(rnd.choice([3, 9, 10, 11, 30]))) for i in range(25)]
    items += [(3, prose(15)), (None, "an item without an id has quite a few words in it too"), (40, None), (41, " .,"), (42, "solo"), (43, items[4][1])]
    docs = [(i, prose(rnd.randint(0, 40))) for i in range(40)]
    for i in range(40, 80):
        own = items[rnd.randrange(len(items))][1] or ""
        docs.append((i, f"{prose(rnd.randint(0, 9))} {own.upper() if rnd.random() < .3 else own}, {prose(5)} {own[3:]}"))
    docs += [(90, None), (91, ""), (92, "solo"), (92, "solo"), (92, "Solo solo"), (None, items[4][1]), (93, prose(20_000) + items[5][1])]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_words int, shingle string").repartition(4)
    bench = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, at int")
    got = sorted(map(tuple, contaminated_words(frame, bench).collect()), key=str)
    assert got == sorted(overlaps(docs, items), key=str)
    without = contaminated_words(frame, bench.limit(0)).collect()
    assert len(without) == len(docs) and not any(r.n_hit or r.item_ids for r in without)
    assert contaminated_words(frame.limit(0), bench).count() == 0


def brute_negatives(rows, scale=256, k=5):
    """All scores of every anchor, sorted."""
    good = [(i, l, np.floor(np.array(v, float) * scale)) for i, l, v in rows
            if None not in (i, l, v) and all(x is not None and np.isfinite(x) for x in v)]
    result = []
    for a, (anchor, label, v) in enumerate(good):
        if anchor % 10:
            continue
        scored = sorted((-int(v @ w), i, l) for b, (i, l, w) in enumerate(good) if b != a)
        for score, positive, _ in [x for x in scored if x[2] == label][:k]:
            near = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:k]
            result += [(anchor, positive, r, n, -score, -s) for r, (s, n, _) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("scale", [256, 2 ** 23])
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "STEP", 32)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(400):
        v = centres[i % 6] + rng.normal(size=8) * rng.choice([.1, .6])
        rows.append((i, int(rng.integers(3)), (v / np.linalg.norm(v)).round(2 if i % 2 else 6).tolist()))
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(30)]  # equal vectors tie
    rows += [(500, 1, None), (510, None, rows[0][2]), (520, 1, [None] * 8), (530, 1, [float("nan")] * 8), (540, 1, [float("inf")] + [0.0] * 7),
             (550, 2, [0.0] * 8), (560, 9, rows[1][2]), (None, 1, rows[0][2])]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, embedding array<double>, row int").repartition(3)
    got = mining.hard_negatives(frame, "vec_id % 10 = 0", scale=scale, cluster_rows=8, block_rows=16, shard_rows=100)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, scale)
    assert mining.hard_negatives(frame.limit(0), "vec_id % 10 = 0").count() == 0


def test_bounds_hold_and_end_the_walk_early():
    rng = np.random.default_rng(1)
    members = rng.normal(size=8) * 100 + rng.normal(size=(20, 8)) * 5
    pool = rng.normal(size=(3000, 8)) * rng.uniform(1, 200, (3000, 1))
    bounds = mining.upper_bounds(members, pool)
    assert ((members @ pool.T).max(axis=0) <= bounds).all()
    worst = np.sort(members @ pool.T, axis=1)[:, -5].min()
    assert (bounds >= worst).sum() < 600


def brute_repair(turns):
    """Every edit string up to a few insertions; the cheapest, then the one that sorts first."""
    signature = examine(turns)[0]
    best = None
    for inserts in range(4):
        for edits in itertools.product("DIKR", repeat=len(turns) + inserts):
            if edits.count("I") != inserts:
                continue
            left, roles, cost = iter(signature), "", 0
            for e in edits:
                turn = "" if e == "I" else next(left)
                if turn == "x" and e != "D":
                    break
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[e] + (3 if turn.isupper() and e != "D" else 0)
                roles += {"D": "", "K": turn.lower()}.get(e, "?")
            else:
                for fill in itertools.product("ua", repeat=roles.count("?")):
                    spare = iter(fill)
                    if re.fullmatch("(s?(ua)+)?", re.sub(r"\?", lambda _: next(spare), roles)):
                        best = min(best or (cost, "".join(edits)), (cost, "".join(edits)))
    return best


def test_edits_are_the_cheapest(spark):
    # Made-up chat turns, some of them empty, cut short, repeated or with a role of their own.
    rnd = random.Random(8)
    talks = [[{"role": rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), "text": rnd.choice(["Yes.", "No!", "Well", " ", "So? \n", "Ok."])}
              for _ in range(rnd.randint(0, 4))] for _ in range(120)]
    endings = sorted({examine(t)[0][::-1] for t in talks})
    plans = {signature: (cost, edits) for signature, cost, edits in cheapest_edits(iter(endings))}
    for turns in talks:
        cost, edits = plans[examine(turns)[0]]
        assert (cost, edits) == brute_repair(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in apply_edits(turns, edits)))

    rows = [(i, n, t["role"] or None, t["text"], "x") for i, turns in enumerate(talks) for n, t in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, signature string").repartition(3)
    got = {r.conv_id: r for r in repair_conversations(frame, spark.range(len(talks) + 1).toDF("conv_id")).collect()}
    assert len(got) == len(talks) + 1 and got[len(talks)].turns == [] and got[len(talks)].cost == 0
    for i, turns in enumerate(talks):
        assert (got[i].cost, got[i].edits) == plans[examine(turns)[0]]
        assert [t.asDict() for t in got[i].turns] == apply_edits(turns, got[i].edits)
    assert repair_conversations(frame.limit(0)).count() == 0
