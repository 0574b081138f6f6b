"""A training corpus from raw documents: five stages, each written and read again before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenureflow.llm.common import row_identity, without_dropped
from tenureflow.llm.exact_dedup import exact_duplicates
from tenureflow.llm.language import identify, learn_languages
from tenureflow.llm.mixing import mixed_documents
from tenureflow.llm.packing import pack_documents
from tenureflow.llm.queries import rank_file
from tenureflow.llm.simhash import near_duplicates
from tenureflow.session import fresh_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's ``lang`` to the language of its text and drop those that have none.

    Labels are often missing or wrong; they serve to learn the languages, and the text
    then decides. When no document says its language there is nothing to learn from:
    only texts that are NULL or have no letter are dropped, and ``lang`` stays.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify(docs.withColumn("_text", F.col("text")), model).filter("lang_pred != 'und'")
    return found.withColumn("lang", F.col("lang_pred")).withColumnRenamed("_text", "text").select(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal up to white space."""
    return without_dropped(docs, exact_duplicates(docs.select(row_identity().alias("doc_id"), "text")), once=True)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = near_duplicates(docs.select(row_identity().alias("doc_id"), "text"), words_per_shingle=4, limit=4)
    return without_dropped(docs, found, once=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece, with its token ids, its place in a sequence."""
    return pack_documents(docs, rank_file(), tokens=True)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's result is written as Parquet to a new folder under the session's
    checkpoint folder and read again, so a lost executor never repeats earlier stages.
    """
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
