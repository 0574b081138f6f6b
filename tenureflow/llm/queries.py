"""The training-data operators applied to whole tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenureflow.llm.common import stored
from tenureflow.llm.decontamination import contaminated_words
from tenureflow.llm.exact_dedup import exact_duplicates
from tenureflow.llm.language import identify, learn_languages
from tenureflow.llm.mixing import mix
from tenureflow.llm.packing import pack_documents
from tenureflow.llm.personal_data import personal_data
from tenureflow.llm.reply_trees import format_replies, read_chat, read_learned
from tenureflow.llm.simhash import near_duplicates
from tenureflow.llm.url_filter import filter_urls
from tenureflow.llm.vector_join import similar_vectors
from tenureflow.llm.warc import read_archives, write_archives

URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal up to white space, and which of them stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return similar_vectors(_table(spark, folder, "embeddings"), least=0.9)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), rank_file(), 2048)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations written as chats and read back from them; every row answers the one before it.

    ``rows`` holds conv_id, turn, role and text. Rows of one turn follow one another by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = lambda n: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), n.cast("string"))
    # Stored, since each use would order the texts again.
    messages = stored(rows.withColumn("place", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"), name(F.col("place")).alias("node"),
        F.when(F.col("place") > 1, name(F.col("place") - 1)).alias("parent"), "role", "text", F.lit(0.0).alias("score")))
    told = format_replies(messages).withColumn("turns", read_chat(F.col("chat"))).withColumn("learned", read_learned(F.col("chat"), F.col("learn")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("chat").cast("long").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return near_duplicates(_table(spark, folder, "documents"), words_per_shingle=4, limit=4)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, allowed or blocked by rule or by learned features."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return read_archives(write_archives(_table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources to their target weights takes."""
    known, mixed = mix(_table(spark, folder, "documents"))
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"))
    return known.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of ten words from benchmark items, and how much of each."""
    found = contaminated_words(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
