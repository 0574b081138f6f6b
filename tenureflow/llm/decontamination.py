"""Which words of documents repeat passages of benchmark items, by a prefix-filtered set join."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import join_groups, row_identity, stored, whole_text

# A word is a run of letters and digits; every character beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# So many benchmark shingles of eight bytes each are sent to every task; more are joined by a shuffle.
SENT_SHINGLES = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z in lower case and other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _shingle(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(length)])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``(words, item_ids)``: each distinct run of ``window`` words of the items, and whose it is.

    An item of fewer words is one window, one without words none.
    """
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("all") - window, F.lit(0)) + 1),
                       lambda i: F.slice("all", i, window))
    spread = items.select("item_id", words_of(whole_text()).alias("all")).filter(F.size("all") > 0)
    return spread.select("item_id", F.explode(runs).alias("words")).groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))


def _found_shingles(docs: DataFrame, windows: DataFrame, window: int, shingle: int) -> DataFrame:
    """Every place in a document where a shingle of some window stands, with the words around it.

    Columns: doc, at, n_words, shingle, first (place of the first word in ``near``), near.
    The texts are split once, and only matching places leave the scan.
    """
    lengths = [r["n"] for r in windows.select(F.least(F.size("words"), F.lit(shingle)).alias("n")).distinct().collect()]
    known = stored(_window_shingles(windows, shingle).select("shingle").distinct())
    # The outer form keeps Spark from splitting the text a second time to skip empty ones.
    places = docs.select(row_identity().alias("doc"), words_of(whole_text()).alias("all")).select(
        "doc", "all", F.size("all").alias("n_words"), F.posexplode_outer("all").alias("at", "_word"))
    hashes = F.array(*[F.when(F.col("at") + n <= F.col("n_words"), _shingle(F.col("all"), F.col("at"), n)) for n in sorted(lengths)])
    first = F.greatest(F.col("at") - (window - 1), F.lit(0))
    near = F.slice("all", first + 1, F.col("at") - first + window)
    marked = places.select("doc", "at", "n_words", "all", F.explode(hashes).alias("shingle")).filter("shingle is not null").select(
        "doc", "at", "n_words", "shingle", first.alias("first"), near.alias("near"))
    few = known.count() <= SENT_SHINGLES
    return stored(marked.join(F.broadcast(known) if few else known, "shingle", "left_semi"))


def _window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """``(words, offset, shingle)`` for every shingle of every window; short windows are one shingle."""
    size, at = F.size("words"), F.col("offset")
    hashed = reduce(lambda rest, n: F.when(size == n, _shingle(F.col("words"), at, n)).otherwise(rest),
                    range(1, shingle), _shingle(F.col("words"), at, shingle))
    places = F.sequence(F.lit(0), F.greatest(size - shingle, F.lit(0)))
    return windows.select("words", F.explode(places).alias("offset")).select("words", "offset", hashed.alias("shingle"))


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """Count the words of each document that lie inside a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or a shorter item as a whole.
    A document that holds all of a passage's shingles holds its rarest one, so only that
    prefix of each passage, in order of the shingles' frequency over all documents, is
    joined. Passages with a shingle that no document has are left out. Of the rest, those
    that would start before the document or end after it drop by position and length,
    and the words themselves decide.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns one row per document:
    doc_id, n_words, n_hit (words inside a passage) and item_ids (the items found, as
    sorted strings). NULL and empty texts have no words. Items that share an id count as
    one; those without an id mark words but aren't listed. Repeated documents each get
    their row, and other columns are ignored.
    """
    windows = stored(item_windows(items, window))
    sizes = docs.select("doc_id", row_identity().alias("doc"), F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("n_words"))
    if windows.isEmpty():
        return sizes.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    found = _found_shingles(docs, windows, window, shingle)

    counts = found.groupBy("shingle").count()
    ranked = _window_shingles(windows, shingle).join(counts, "shingle", "left").groupBy("words").agg(
        F.min(F.coalesce("count", F.lit(0))).alias("least"), F.min_by(F.struct("shingle", "offset"), F.struct("count", "shingle", "offset")).alias("prefix"))
    prefixes = ranked.filter("least > 0").select("prefix.shingle", F.struct("prefix.offset", "words").alias("passage")) \
        .groupBy("shingle").agg(F.collect_list("passage").alias("passages"))

    start, length = F.col("at") - F.col("passage.offset"), F.size("passage.words")
    inside = (start >= 0) & (start + length <= F.col("n_words"))
    same = F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("passage.words")
    hits = stored(join_groups(found, prefixes, ["shingle"], ["doc", "at"], "inner")
                  .withColumn("passage", F.explode("passages")).filter(inside & same)
                  .select("doc", F.struct(start.alias("start"), (start + length).alias("end")).alias("span"), F.col("passage.words").alias("words")))

    # Spans in order; each adds what lies beyond the end of those before it.
    covered = F.aggregate(F.sort_array("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")), lambda a: a["n"])
    hit = hits.groupBy("doc").agg(F.collect_set("span").alias("spans")).select("doc", covered.alias("n_hit"))
    owned = join_groups(hits.select("doc", "words").distinct(), windows, ["words"], ["doc"], "inner")
    listed = owned.select("doc", F.explode_outer("item_ids").alias("item_id")).groupBy("doc").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return join_groups(sizes, hit.join(listed, "doc"), ["doc"], ["doc_id"]).select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
