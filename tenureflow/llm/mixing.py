"""Mixing sources to target weights, block by block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenureflow.llm.common import SPACES, row_identity, stored, whole_text

BUCKET_ROWS = 20_000


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0) -> DataFrame:
    """``(source, number, source_size, target)``, one row per source.

    Sources in code-point order, NULL last, take the ``weights`` in turn and divide
    ``share`` times the total size by them. No target exceeds ``ceiling`` times its
    source's size; what is above goes to the others by weight until none is above.
    The windows run over one row per source.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", number)
    sources = sources.withColumn("weight", F.element_at(cycle, F.pmod("number", F.lit(len(weights))).cast("int") + 1))
    # Sources reach their ceiling in order of ceiling by weight: one is full if its fair part, with all before it full, is more.
    most = F.col("source_size") * ceiling
    order = Window.orderBy(most / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    total = F.sum("source_size").over(every) * share
    fair = (total - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = sources.withColumns({"total": total, "full": most <= fair * F.col("weight")})
    spare = full["total"] - F.coalesce(F.sum(F.when(F.col("full"), most)).over(every), F.lit(0.0))
    level = spare / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return full.withColumn("level", level).select(
        "source", "number", "source_size", F.when(F.col("full"), most).otherwise(F.col("level") * F.col("weight")).alias("target"))


def shuffled(index: Column, size: Column, key: Column, rounds: int = 12) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1, chosen by ``key``, sends ``index``.

    Each round pairs every place with another one and swaps the two or not by a hash
    of the pair, so the map is one-to-one for any size and needs no table.
    """
    def swap(place: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - place, size)
        return F.when(F.pmod(F.xxhash64(key, turn, F.greatest(place, other)), F.lit(2)) == 0, place).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def draw_slots(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """``(number, slot, epoch, shard, block)``: one row per block to be read.

    A source gets the slots that bring it to its target. They fall on shards at random,
    so a source's counts over the shards are a multinomial draw of that total, and shards
    differ in size. Slots go through a
    new permutation of the source's blocks for each epoch, so a block is read again only
    after all others were.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    sized = sources.filter("source_size > 0").withColumn("blocks", blocks).withColumn(
        "slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
    shards = F.greatest(F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots), F.lit(1))
    sized = sized.withColumn("shards", shards).filter("slots > 0")
    run = 8192  # slots are made in runs, so a large source's are made by many tasks
    runs = sized.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(run).cast("long"))))
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, so that few short runs aren't put together
    slots = runs.repartition(tasks, "number", "first").withColumn(
        "slot", F.explode(F.sequence("first", F.least(F.col("first") + run, F.col("slots")) - 1)))
    epoch = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select("number", "slot", epoch.alias("epoch"), F.pmod(F.xxhash64(F.lit(seed), "number", "slot"), "shards").alias("shard"),
                        shuffled(F.pmod("slot", "blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "number", epoch)).alias("block"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0,
        block_words: int = 128, shard_slots: int = 8192, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Mix sources to their target weights by words.

    The documents of a source are laid end to end and cut into blocks of
    ``block_words`` words. :func:`source_targets` says how much of each source the mix
    holds and :func:`draw_slots` which blocks, in which shard.

    Returns two tables. The documents: row (unique), doc_id, source, size, source_size,
    target. The mix: row, shard, number, slot, epoch, first (the part's first word in its
    document) and words; ordered by slot within a number, parts of a block by first. NULL text
    has size 0, takes part in no block and is never read; a NULL source is a source of
    its own. Rows sharing a doc_id count as separate documents. Other columns are ignored.
    """
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.regexp_count(whole_text(), F.lit(rf"[^{SPACES}]+")).cast("long").alias("size")))
    sources = stored(source_targets(sized, weights, share, ceiling))  # a row per source
    known = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    buckets = 256 + sized.count() // BUCKET_ROWS  # so that no bucket outgrows a task
    known = known.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(buckets)))

    # Where each document begins in its source: the sum of the buckets before its own and of the documents before it there.
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = known.groupBy("number", "bucket").agg(F.sum("size").alias("sum")).select(
        "number", "bucket", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("number", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    laid = known.filter("size > 0").withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        bases, ["number", "bucket"]).withColumn("start", F.col("start") + F.col("base"))
    end = F.col("start") + F.col("size")
    edge = F.col("block") * block_words
    parts = laid.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))).select(
        "row", "number", "block", (F.greatest("start", edge) - F.col("start")).alias("first"),
        (F.least(end, edge + block_words) - F.greatest("start", edge)).alias("words"))
    # Slots are made from a row per source, so size estimates are far too low for a broadcast to be safe.
    mixed = draw_slots(sources, block_words, shard_slots, seed).hint("merge").join(parts, ["number", "block"])
    return (known.select("row", "doc_id", "source", "size", "source_size", "target"),
            mixed.select("row", "shard", "number", "slot", "epoch", "first", "words"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix as rows like those of ``docs``: one for each unbroken run of words that an epoch reads in a document.

    A run is cut from the text as it stands. White space goes with the word before it,
    at the start of a text with the first word, so the runs of a document read to the
    end make up its text. ``n_chars``, if there, is counted again. Rows equal in doc_id,
    source and text are read alike.
    """
    marked = docs.withColumn("_identity", row_identity("source"))
    known, mixed = mix(marked.select(F.col("_identity").alias("doc_id"), "source", "text"), **options)
    order = Window.partitionBy("row", "epoch").orderBy("first")
    adjoins = F.lag(F.col("first") + F.col("words")).over(order) == F.col("first")
    runs = mixed.withColumn("gap", F.when(adjoins, 0).otherwise(1)).withColumn("run", F.sum("gap").over(order))
    runs = runs.groupBy("row", "epoch", "run").agg(F.min("first").alias("first"), F.sum("words").alias("words"))
    reads = runs.groupBy("row", "epoch").agg(F.collect_list(F.struct("first", "words")).alias("_runs"))
    rows = known.groupBy(F.col("doc_id").alias("_identity"), F.col("size").alias("_size")).agg(F.min("row").alias("row"))
    reads = rows.join(reads, "row").select("_identity", "_size", "_runs")
    words = F.regexp_extract_all("text", F.lit(rf"(?:\A[{SPACES}]+)?[^{SPACES}]+[{SPACES}]*"), F.lit(0))
    cut = lambda found: F.transform("_runs", lambda r: F.array_join(
        F.slice(found, (r["first"] + 1).cast("int"), r["words"].cast("int")), ""))
    parts = F.flatten(F.transform(F.array(words), cut))  # the outer array has the text split once, not once per run
    whole = F.element_at("_runs", 1)["words"] == F.col("_size")
    found = marked.join(reads, "_identity").withColumn("text", F.explode(F.when(whole, F.array("text")).otherwise(parts)))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
