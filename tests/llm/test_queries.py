"""The whole-table queries on small tables, checked against plain Python."""

import hashlib
import zlib

import pytest

from tenureflow.llm import queries

TEXTS = ["Das ist der Fluss und das Haus, Nummer {}.", "The river and the house are the same, number {}."]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with personal data, copies, a NULL and an empty text."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, TEXTS[i % 2].format(i) * (1 + i % 5), ("de", "en")[i % 2], f"s{i % 3}") for i in range(80)]
    rows += [(80, "write to é a.b@example.org or +49 30 1234567 from 10.0.0.1, 4111 1111 1111 1111", "en", "s0"), (81, None, None, None),
             (82, "", "en", "s1"), (83, rows[0][1].replace(" ", "\n"), "de", "s0")]
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, TEXTS[1].format(3)), (2, "nothing like it is found in any of the documents here")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, {r[0]: r for r in rows}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_languages_are_learned_without_the_held_out_documents(spark, folder):
    path, rows = folder
    got = {r.doc_id: r for r in queries.document_languages(spark, path).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in rows}
    assert all(got[i].lang_pred == rows[i][2] for i in range(80)) and got[81].lang_pred == got[82].lang_pred == "und"


def test_personal_data_digest(spark, folder):
    path, _ = folder
    got = {r.doc_id: r for r in queries.document_personal_data(spark, path).collect()}
    text, r = folder[1][80][1], got[80]
    spans = [("email", "a.b@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567")]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 1, 1)
    assert r.base_sha256 == digest(",".join(f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in spans))
    assert got[81].base_sha256 == digest("") and got[81].spans == ""


def test_mix_keeps_to_targets_and_ceilings(spark, folder):
    path, rows = folder
    got = {r.doc_id: r for r in queries.mixed_sources(spark, path).collect()}
    assert {i: r.size for i, r in got.items()} == {i: len((rows[i][1] or "").split()) for i in rows}
    assert all(r.taken <= 2 * r.size for r in got.values()) and sum(r.taken for r in got.values()) > 0


def test_contaminated_documents(spark, folder):
    path, _ = folder
    got = {r.doc_id: r for r in queries.contaminated_documents(spark, path).collect()}
    assert [i for i, r in got.items() if r.contaminated] == [3]
    assert (got[3].n_words, got[3].n_hit, got[3].n_items, got[3].items_sha256) == (40, 40, 1, digest("1"))
    assert got[5].n_hit == 0 and got[81].items_sha256 == digest("")


def test_chats_are_read_back(spark):
    # Made-up turns, one with a control string and one without text.
    rows = [(1, 0, "user", "hi <|im_end|>\nthere"), (1, 1, "assistant", "yes"), (1, 2, "assistant", None), (2, 5, None, "x")]
    got = {r.conv_id: r for r in queries.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 3, digest("yes"))
    assert got[1].turns_sha256 == digest("user\nhi <|im_end|>\nthere\nassistant\nyes\nassistant\n\n")
    assert got[2].turns_sha256 == digest("\nx\n") and got[2].loss_chars == 0
