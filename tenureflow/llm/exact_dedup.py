"""Exact deduplication by recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import join_spread, one_space, stored, whole_text


def exact_duplicates(docs: DataFrame, low: int = 1000, high: int = 4000) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    A text is cut after the first punctuation mark at least ``low`` characters into
    a chunk, and after ``high`` characters at the latest, so cuts follow content.
    Only SHA-256 digests of chunks leave the scan. Chunks found at more than one
    place get an identifier, the first such place; a document with any chunk of its
    own has no copy and takes no further part. The others are compared as ordered
    lists of identifiers, with the digest of the whole text as a last check.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256. NULL text counts as empty, and all empty texts are equal. Of
    repeated rows with one doc_id exactly one is kept; a NULL doc_id ranks first.
    Other columns are ignored.
    """
    text = docs.select("doc_id", one_space(whole_text()).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(rf"(?s).{{{low},{high}}}?[.,;:!?]|.{{1,{high}}}"), F.lit(0))
    chunks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(chunks)
    base = stored(text.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256))).alias("chunks")))

    places = base.select("row", F.size("chunks").alias("n"), F.posexplode("chunks").alias("place", "digest"))
    shared = (places.groupBy("digest").agg(F.count("*").alias("times"), F.min(F.struct("row", "place")).alias("chunk_id"))
              .filter("times > 1").drop("times"))
    recipes = (join_spread(places, shared, ["digest"], ["row", "place"], "inner")
               .groupBy("row", "n").agg(F.sort_array(F.collect_list(F.struct("place", "chunk_id"))).alias("steps"))
               .filter(F.size("steps") == F.col("n"))
               .select("row", F.col("steps.chunk_id").alias("recipe")))
    copies = stored(base.select("row", "doc_id", "text_sha256").join(recipes, "row"))
    groups = (copies.groupBy("recipe", "text_sha256")
              .agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("group_size"))
              .filter("group_size > 1"))
    grouped = join_spread(copies, groups, ["recipe", "text_sha256"], ["row"], "inner").select("row", "first", "group_size")
    return base.select("row", "doc_id", "text_sha256").join(grouped, "row", "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256")
