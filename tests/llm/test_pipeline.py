"""Stages of the corpus pipeline on made-up documents that repeat, share ids or have none."""

import collections
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tenureflow.llm.packing import encoding
from tenureflow.llm.queries import rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, n=80):
    rnd = random.Random(seed)
    return " ".join(f"{rnd.choice('stone river house light under over'.split())}{rnd.randint(0, 99)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    one, two, three = prose(1), prose(2), prose(3)
    rows = [(5, one), (5, one), (5, two), (3, two), (None, three), (None, three), (7, three.replace(" ", "\n")), (8, None), (8, "12 34"), (9, prose(9))]
    return spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def texts(df):
    return collections.Counter((r.doc_id, r.text and " ".join(r.text.split())) for r in df.collect())


def test_language_stage_drops_only_what_has_no_language(spark, docs):
    got = corpus_pipeline.language_id(spark, docs, "")
    assert got.columns == docs.columns
    assert texts(got) == collections.Counter({k: n for k, n in texts(docs).items() if k[0] != 8})


def test_language_stage_keeps_unlabelled_texts(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.language_id(spark, unlabelled, "")
    assert texts(got) == collections.Counter({k: n for k, n in texts(docs).items() if k[0] != 8})


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_dedup, corpus_pipeline.simhash_dedup])
def test_one_row_of_each_text_stays(spark, docs, stage):
    legible = docs.filter("doc_id is null or doc_id != 8")
    got = stage(spark, legible, "")
    assert got.columns == docs.columns
    assert sorted(t for _, t in texts(got).elements()) == sorted(map(prose, (1, 2, 3, 9)))
    assert (3, prose(2)) in texts(got) and (5, prose(1)) in texts(got)


def test_mix_takes_documents_without_an_id(spark, docs):
    got = corpus_pipeline.mix_sources(spark, docs.filter("doc_id is null or doc_id = 9"), "")
    assert {r.doc_id for r in got.collect()} == {None, 9}


def test_stages_take_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_language_stage_corrects_labels(spark):
    rnd = random.Random(4)
    words = {"en": "the and of river stone with".split(), "de": "der und nicht über fluss ein".split()}
    talk = lambda lang: " ".join(rnd.choice(words[lang]) for _ in range(40))
    rows = [(i, talk(lang), lang, "s", 1) for i in range(200) for lang in [("en", "de")[i % 2]]]
    rows += [(200, talk("de"), None, "s", 1), (201, talk("en"), "de", "s", 1)]
    got = {r.doc_id: r.lang for r in corpus_pipeline.language_id(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert got == {i: ("en", "de")[i % 2] for i in range(200)} | {200: "de", 201: "en"}


def test_run_gives_whole_sequences(spark, tmp_path):
    """The result alone is enough to rebuild every sequence, and each row's tokens are a run of some document."""
    rows = [(i, f"{prose(i, 20 + 90 * (i % 40))}\n" if i % 9 else prose(1), "aa", f"s{i % 3}", 1) for i in range(150)] + [(150, None, None, None, 0), (151, prose(151, 6000), "aa", "s1", 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sequences, texts_by_row = collections.defaultdict(list), collections.defaultdict(list)
    for r in result:
        sequences[r.sequence_id].append((r.offset, r.ids))
        texts_by_row[r.row, r.doc_id].append((r.start, r.ids))
    for pieces in sequences.values():
        whole = []
        for offset, ids in sorted(pieces):
            assert offset == len(whole)
            whole += ids
        assert len(whole) <= 2048
    with open(rank_file(), "rb") as f:
        bpe = encoding(f.read())
    given = {i: text for i, text, *_ in rows}
    for (_, doc_id), pieces in texts_by_row.items():
        ids = [x for _, part in sorted(pieces) for x in part]
        assert ids[-1] == 0 and bpe.decode(ids[:-1]) in given[doc_id]
    assert len(texts_by_row) > 100
