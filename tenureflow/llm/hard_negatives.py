"""Hard-negative mining: anchors of a cluster walk one shared list of candidates, best upper bounds first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenureflow.llm.common import stored
from tenureflow.session import ship_package

LARGEST = 1 << 28  # larger components count as this, so that scores fit into a long
NO_SCORE = -(1 << 62)
STEP = 512  # candidates compared at once
MEMBERS = 2048  # searches compared at once


def whole_numbers(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Rows of a list column as floor(``scale`` * x), shorter ones padded with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).clip(-LARGEST, LARGEST)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


@dataclass
class Candidates:
    """Vectors to be searched, with the id, row and label of each."""

    vectors: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


def upper_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, no less than its inner product with any member.

    A candidate at an angle t from the members' centre is at least t - r away from each
    member, where r is the widest angle between a member and the centre.
    """
    sizes, lengths = (np.linalg.norm(x, axis=1) for x in (members, candidates))
    units = members / np.maximum(sizes, 1e-300)[:, None]
    centre = units.sum(axis=0)
    centre = centre / max(np.linalg.norm(centre), 1e-300)
    radius = np.arccos((units @ centre).clip(-1, 1)).max()
    angles = np.arccos((candidates @ centre / np.maximum(lengths, 1e-300)).clip(-1, 1))
    cosine = np.cos(np.maximum(angles - radius - 1e-7, 0))
    bound = lengths * cosine * np.where(cosine > 0, sizes.max(), sizes.min())
    return bound + 1e-9 * lengths * sizes.max() + 1e-3  # more than rounding can take away


def walk(members: np.ndarray, own: np.ndarray, labels: np.ndarray, searches: np.ndarray, low: np.ndarray, high: np.ndarray,
         pool: Candidates, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``count`` candidates of each search with a score from ``low`` to ``high``.

    ``searches`` names the member that each search belongs to; several may share one.
    The list is sorted once for all of them. A search ends when the bound of the next
    candidate is below its lowest wanted score, or below its worst result once it has
    ``count`` of them. Returns the search, candidate and score of each result.
    """
    largest = np.abs(members).max(initial=1) * np.abs(pool.vectors).max(initial=1) * members.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64  # floating point is exact up to there
    a, b, bounds = members.astype(kind), pool.vectors.astype(kind), upper_bounds(members, pool.vectors)
    order, least = np.argsort(-bounds, kind="stable"), low.astype(np.int64)
    held = tuple(np.zeros(0, np.int64) for _ in range(3))
    for at in range(0, len(order), STEP):
        active = np.flatnonzero(bounds[order[at]] >= least)
        if not len(active):
            break
        part, found = order[at:at + STEP], [held]
        for some in np.array_split(active, -(-len(active) // MEMBERS)):
            who = searches[some]
            scores = (a[who] @ b[part].T).astype(np.int64)
            fits = (scores >= least[some, None]) & (scores <= high[some, None])
            fits &= (labels[who, None] == pool.labels[part]) == same_label
            fits &= own[who, None] != pool.rows[part]
            if len(part) > count:  # what lies below the part's own best can't be among the results
                wanted = np.where(fits, scores, NO_SCORE)
                fits &= scores >= np.partition(wanted, -count, axis=1)[:, -count, None]
            s, c = np.nonzero(fits)
            found.append((some[s], part[c], scores[s, c]))
        held = tuple(np.concatenate(x) for x in zip(*found))
        place = np.lexsort((pool.rows[held[1]], pool.ids[held[1]], -held[2], held[0]))
        held = tuple(x[place] for x in held)
        first = np.searchsorted(held[0], held[0])
        rank = np.arange(len(first)) - first
        last = rank == count - 1
        least[held[0][last]] = np.maximum(least[held[0][last]], held[2][last])
        held = tuple(x[rank < count] for x in held)
    return held


def _clustered(anchors: DataFrame, total: int, scale: int, cluster_rows: int, block_rows: int) -> DataFrame:
    """Add ``cluster``, the nearest of a few pivots by angle, and ``block``.

    Blocks hold whole clusters where these fit; a larger cluster is dealt over several.
    """
    pivots = anchors.orderBy(F.xxhash64("row")).limit(min(1024, -(-total // cluster_rows))).select("embedding").toArrow()
    width = max((len(x) for x in pivots["embedding"].to_pylist()), default=0)
    centres = whole_numbers(pivots["embedding"], scale, width)
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.chunked_array([batch.column("embedding")])
            wide = max(width, int(batch.column("embedding").value_lengths().to_numpy().max(initial=0)))
            cluster = (whole_numbers(column, scale, wide)[:, :width] @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int64())], names=[*batch.schema.names, "cluster"])

    kind = anchors.schema["embedding"].dataType.simpleString()
    dealt = stored(anchors.select("row", "label", "embedding").mapInArrow(nearest, f"row long, label long, embedding {kind}, cluster long"))
    before = Window.orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1)  # over one row per pivot
    sizes = dealt.groupBy("cluster").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    share = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20)
    return dealt.join(F.broadcast(sizes), "cluster").withColumn(
        "block", F.floor((F.col("first") + share * F.col("count")) / block_rows)).drop("first", "count")


def _search(anchors: DataFrame, pool: DataFrame, blocks: int, shards: int, count: int, same_label: bool, scale: int) -> DataFrame:
    """``(anchor, key, row, id, score, place)``: the best ``count`` candidates for each wanted range of each anchor.

    Every block of anchors meets every shard of the pool in a group of its own; the few
    best of each group are then ranked together.
    """
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        width = max((int(t["embedding"].combine_chunks().value_lengths().to_numpy().max(initial=0)) for t in (left, right) if len(t)), default=0)
        if len(left) and len(right):
            found = Candidates(whole_numbers(right["embedding"], scale, width), *(right[c].to_numpy() for c in ("id", "row", "label")))
            clusters = left["cluster"].to_numpy()
            for cluster in np.unique(clusters):
                own = left.filter(pa.array(clusters == cluster))
                ranges = own["wanted"].combine_chunks()
                searches = np.repeat(np.arange(len(own)), ranges.value_lengths().to_numpy())
                key, low, high = (ranges.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("key", "low", "high"))
                rows = own["row"].to_numpy()
                s, c, score = walk(whole_numbers(own["embedding"], scale, width), rows, own["label"].to_numpy(),
                                   searches, low, high, found, count, same_label)
                parts.append(pa.table([rows[searches[s]], key[s], found.rows[c], found.ids[c], score], schema=kind))
        return pa.concat_tables(parts) if parts else kind.empty_table()

    kind = pa.schema([(c, pa.int64()) for c in ("anchor", "key", "row", "id", "score")])
    tasks = min(blocks * shards, 4 * int(pool.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part = F.pmod(F.xxhash64("row"), F.lit(shards))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    one = anchors.withColumn("shard", each(shards)).repartition(tasks, "block", "shard").groupBy("block", "shard")
    other = pool.withColumn("shard", part).withColumn("block", each(blocks)).repartition(tasks, "block", "shard").groupBy("block", "shard")
    found = one.cogroup(other).applyInArrow(best, "anchor long, key long, row long, id long, score long")
    order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, nearness: tuple[int, int] = (80, 100),
                   scale: int = 256, cluster_rows: int = 256, block_rows: int = 16_384, shard_rows: int = 8_192) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score almost as high.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition that says
    which rows are anchors. Components count as floor(``scale`` * x) and a score is the inner
    product. An anchor's positives are the best other rows of its label; the negatives of
    a positive are the best rows of other labels whose score is between the two
    percentages ``nearness`` of the positive's. Equal scores go to the smaller vec_id.

    Anchors are grouped by angle. Each group sorts the candidates once, by what any member
    can score at most, and its members walk down that list until nothing better can
    follow, so results are exact. Anchors and candidates meet in blocks of bounded size.

    Rows with a NULL vec_id, label or embedding, or with a component that is NULL or not
    finite, take no part. Rows that repeat a vec_id count as separate ones. Shorter vectors
    are padded with zeros. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; anchors without a positive have no rows.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    rows = stored(vectors.withColumn("anchor", F.expr(anchors)).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding", "anchor"))
    pool, chosen = rows.drop("anchor"), rows.filter("anchor")
    total = chosen.count()
    blocks, shards = max(-(-total // block_rows), 1), max(-(-pool.count() // shard_rows), 1)
    clustered = stored(_clustered(chosen, total, scale, cluster_rows, block_rows))
    wanted = lambda key, low, high: F.struct(*(x.cast("long").alias(n) for x, n in ((key, "key"), (low, "low"), (high, "high"))))
    any_score = F.array(wanted(F.lit(0), F.lit(NO_SCORE), F.lit(-NO_SCORE)))
    near = stored(_search(clustered.withColumn("wanted", any_score), pool, blocks, shards, positives, True, scale).select(
        "anchor", F.col("place").cast("long").alias("key"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    percent = lambda p: F.col("positive_score") * p
    low, high = -F.floor(-percent(nearness[0]) / 100), F.floor(percent(nearness[1]) / 100)
    ranges = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(wanted(F.col("key"), low, high)).alias("wanted"))
    found = _search(clustered.join(ranges, "row"), pool, blocks, shards, negatives, False, scale)
    names = chosen.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return found.select("anchor", "key", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(near, ["anchor", "key"]).join(names, "anchor") \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
