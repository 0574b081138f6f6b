"""Operators on documents against brute-force versions, over made-up rows with odd cases."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenureflow.llm import mixing
from tenureflow.llm.exact_dedup import exact_duplicates
from tenureflow.llm.language import codewords, identify, learn_languages
from tenureflow.llm.packing import best_two_fit, encoding, pack_documents, token_ids
from tenureflow.llm.personal_data import find_spans, personal_data
from tenureflow.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, first string, bits int"
WORDS = {
    "aa": "the and of that with thing stone river house light under over never along".split(),
    "bb": "der die das und nicht ein stein fluss haus unter über immer niemals entlang".split(),
    "cc": "le la les et dans une pierre rivière maison lumière sous jamais avec pour".split(),
}


def made_rows(seed=3, n=150):
    """Random texts with copies, near copies, blanks, NULLs, a long text and repeated rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rnd.choice(sorted(WORDS))
        text = " ".join(rnd.choice(WORDS[lang]) + str(rnd.randint(0, 99)) * rnd.randint(0, 1) for _ in range(rnd.randint(1, 120)))
        rows.append((i, text, lang, f"s{min(rnd.randint(0, 6), 3)}"))
    for i in range(n, n + 60):
        _, text, lang, source = rows[rnd.randrange(n)]
        change = rnd.randint(0, 3)
        text = [text, text.replace(" ", "\n \t", 3), text + " again", text.upper()][change]
        rows.append((i, text, lang, source))
    long = " ".join(rnd.choice(WORDS["aa"]) + rnd.choice([",", ".", "", ""]) for _ in range(30_000))
    x = n + 60
    rows += [(x, None, "aa", "s0"), (x + 1, "", None, None), (x + 2, " \n", "bb", None), (x + 3, "123 !?", "cc", "s9"),
             (x + 4, long, "aa", "s0"), (x + 5, long + "x", "aa", "s0"), (x + 6, long, "aa", "s1"), (x + 6, long, "aa", "s1"), (None, "no id", "aa", None)]
    return [(*r, None, 1, "clash", 2) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return made_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(docs, rows, empty):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[squeeze(r[1])].append(r[0])
    low = lambda ids: min(ids, key=lambda i: (i is not None, i))
    want = sorted((str(i), str(low(ids)), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    got = exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates(empty).count() == 0


def test_chunks_do_not_depend_on_their_limits(docs):
    plain = lambda df: sorted(map(str, df.select("doc_id", "keep_id", "group_size").collect()))
    assert plain(exact_duplicates(docs, low=5, high=9)) == plain(exact_duplicates(docs))


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()))
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids, near):
    """Smallest id that links lead to, by repeated passes over all pairs."""
    low = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in near:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_near_duplicates(spark, rows, empty):
    rows = [r for r in rows if r[0] is not None][:-1]
    prints = {r[0]: simhash(r[1]) for r in rows}
    ids = sorted(prints)
    near = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    low = reachable(ids, near)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", low[i]) for i in ids}
    assert sum(r.kept for r in got) == len(set(low.values())) < len(got)
    assert near_duplicates(empty).count() == 0


def test_language_is_recognised_on_held_out_texts(spark, docs, empty):
    model = learn_languages(docs.filter("doc_id % 3 != 0"))
    found = identify(docs.filter("doc_id % 3 = 0 and length(text) > 40").select("doc_id", "lang", "text"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) > 30
    assert all(0 <= r.score <= 1 for r in found)
    odd = identify(docs.filter("text is null or text in ('', ' \n', '123 !?')").select("doc_id", "text"), model).collect()
    assert [r.lang_pred for r in odd] == ["und"] * 4
    assert learn_languages(empty) is None
    assert {r.lang_pred for r in identify(docs.select("doc_id", "text"), None).collect()} == {"und"}
    one = learn_languages(docs.filter("lang = 'aa'"))
    assert identify(docs.filter("doc_id = 0").select("text"), one).first().lang_pred == "aa"


@pytest.mark.parametrize("n", [2, 3, 4, 9, 40])
def test_codewords_are_far_apart(n):
    code = codewords(n)
    assert {int((a != b).sum()) for i, a in enumerate(code) for b in code[:i]} == {(code.shape[1] + 1) // 2}


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packing_places_every_token_once(docs, rows, empty):

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = pack_documents(docs, rank_file(), 2048).collect()
    want, pieces = collections.Counter(), 0
    for r in rows:
        ids = np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        start = 0
        for size in ([len(ids) % 2048] if len(ids) % 2048 else []) + [2048] * (len(ids) // 2048):
            want[r[0], start, size, zlib.crc32(ids[start:start + size].tobytes())] += 1
            start += size
    assert collections.Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(r.length for r in got) // 2048) + 1
    assert pack_documents(empty, rank_file()).count() == 0


def test_control_string_in_a_text_is_one_token():
    with open(rank_file(), "rb") as f:
        assert encoding(f.read()).encode("a<|endoftext|>", allowed_special="all") == [64, 50256]


@pytest.mark.parametrize("seed", range(5))
def test_best_two_fit_uses_all_items_within_capacity(seed):
    rnd = np.random.default_rng(seed)
    items = rnd.integers(1, 101, 5000) if seed else np.array([60, 60, 40, 35, 5, 20])
    counts = np.bincount(items, minlength=101)
    used, bins = np.zeros(101, int), 0
    for times, lengths in best_two_fit(counts):
        assert sum(lengths) <= 100
        used += times * np.bincount(lengths, minlength=101)
        bins += times
    assert (used == counts).all()
    assert bins <= 1.01 * items.sum() / 100 + 1


# Made-up contact and payment details.
PRIVATE = [
    ("mail a.b+c@x-1.example.org, or a@b.c@d.e", [("email", 5, 26), ("email", 31, 36)]),
    ("from 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8", [("ip", 5, 15), ("ip", 32, 39), ("ip", 40, 47)]),
    ("card 4539 1488 0343 6467 not 4539 1488 0343 6468", [("card", 5, 24)]),
    ("é +1 (017) 555-7713) or +12 34", [("phone", 2, 19)]),
    ("IBAN DE89 3704 0044 0532 0130 00 IS GOOD", [("iban", 5, 32)]),
    ("BE68539007547034 BE71096123456769", [("iban", 0, 16), ("iban", 17, 33)]),
    ("AB12 GB82WEST12345698765432", [("iban", 5, 27)]),
    ("GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00", [("iban", 0, 27), ("iban", 28, 55)]),
    ("ssn 078-05-1120", [("identity", 4, 15)]),
    ("part 078-05-1120", []),
    ("@ @@ a@b x@y. +", []),
]


@pytest.mark.parametrize("text,spans", PRIVATE)
def test_personal_data_spans(text, spans):
    assert [s[:3] for s in find_spans(text)] == spans


def base_spans(text):
    """The base patterns, tried literally from left to right."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(d) <= 19 and sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(d)) % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_personal_data_matches_the_patterns_on_random_marks():
    rnd = random.Random(1)
    for _ in range(3000):
        text = "".join(rnd.choice("0123456789..@@-+ ()aé_") for _ in range(rnd.randint(0, 60)))
        assert [s[:3] for s in find_spans(text) if s[0] in ("email", "ip", "card", "phone")] == base_spans(text), text


def test_personal_data_of_odd_documents(docs, rows, empty):
    got = personal_data(docs.withColumn("text", F.when(F.col("doc_id") == 1, "me@a.example.org").otherwise(F.col("text")))).collect()
    assert len(got) == len(rows) and [s.kind for r in got if r.doc_id == 1 for s in r.spans] == ["email"]
    assert personal_data(empty).count() == 0


def test_mix_reaches_its_targets(docs, rows, empty):
    known, mixed = mixing.mix(docs, block_words=16)
    known, mixed = known.collect(), mixed.collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:  # share out by weight, fixing whatever is above its ceiling
        rest = 1.5 * sum(sizes.values()) - sum(target.values())
        over = {s for s in open_ if rest * weight[s] / sum(weight[x] for x in open_) > 2 * sizes[s]}
        if not over:
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        open_ -= over
    target |= {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
    taken = collections.Counter()
    for r in mixed:
        taken[r.row] += r.words
    assert len(known) == len(rows)
    by_source = collections.Counter()
    for r in known:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert taken[r.row] <= 2 * r.size
        by_source[r.source] += taken[r.row]
    for s in order:
        assert abs(by_source[s] - target[s]) <= 32
    again = mixing.mix(docs, block_words=16)[1].collect()
    assert sorted((r.number, r.slot, r.first, r.words) for r in again) == sorted((r.number, r.slot, r.first, r.words) for r in mixed)
    assert mixing.mix(empty)[1].count() == 0


def test_mixed_texts_are_the_words_read(docs, rows):
    got = mixing.mixed_documents(docs, block_words=16)
    assert got.columns == docs.columns
    texts = collections.defaultdict(set)
    for r in rows:
        texts[r[0]].add(r[1])
    total = 0
    for r in got.collect():
        assert r.text in texts[r.doc_id] or set(r.text.split()) <= {w for t in texts[r.doc_id] for w in t.split()}
        assert r.n_chars == len(r.text)
        total += len(r.text.split())
    assert total == pytest.approx(1.5 * sum(len((r[1] or "").split()) for r in rows), rel=0.02)


def test_mixed_texts_run_on_over_no_gap(spark):
    rnd = random.Random(4)
    texts = {i: " \n" * (i % 2) + "".join(f"w{i}x{j}" + rnd.choice([" ", "\n\n", "\t "]) for j in range(10 * i + 1)) for i in range(12)}
    docs = spark.createDataFrame([(i, "s", t) for i, t in texts.items()], "doc_id long, source string, text string")
    spans = collections.defaultdict(list)
    for r in mixing.mixed_documents(docs, share=0.5, block_words=4).collect():
        at = texts[r.doc_id].index(r.text)
        spans[r.doc_id].append((at, at + len(r.text)))
    assert max(map(len, spans.values())) > 2
    for found in map(sorted, spans.values()):
        assert all(end < start for (_, end), (start, _) in zip(found, found[1:]))
    assert sum(len(texts[i][a:b].split()) for i, s in spans.items() for a, b in s) == pytest.approx(336, abs=8)
    whole = mixing.mixed_documents(docs, share=1.0, block_words=4).collect()
    assert sorted((r.doc_id, r.text) for r in whole) == sorted(texts.items())


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_shuffled_is_a_permutation(spark, size):
    got = spark.range(size).select(mixing.shuffled(F.col("id"), F.lit(size), F.lit(5)).alias("to")).collect()
    assert sorted(r.to for r in got) == list(range(size))
    assert size < 100 or [r.to for r in got] != list(range(size))


def test_long_white_space_has_the_ids_of_the_tokenizer():
    """Runs that would exhaust a splitter that looks ahead from each of their places."""
    folder, rnd = os.environ["TOKENIZER_DIR"], random.Random(3)
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as f:
        bpe = encoding(f.read())
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    mixed = "".join(rnd.choice(" \n\t\xa0\u3000") for _ in range(50_000))
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, f"a {mixed}b{mixed}\x1c{mixed}", " " * 10_000):
        assert token_ids(bpe, text) == plain.encode(text, add_special_tokens=False).ids
