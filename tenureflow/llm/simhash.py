"""SimHash near-duplicates, found with pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import join_spread, stored, whole_text
from tenureflow.llm.components import components
from tenureflow.session import ship_package

UPPER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """64 bits, each set when it is set in over half of the shingles' hashes."""
    words = text.translate(UPPER).split()
    if not words:
        return 0
    flat, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    first = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(words_per_shingle, len(words)) - 1:]
    digest, set_bits, run = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(last), run):  # in runs, as a long text's bits would fill the memory
        hashes = np.array([digest(flat[a:b], 42) for a, b in zip(first[i:i + run], last[i:i + run])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every whole text as a signed long."""
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1).cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(each, f"doc_id {kind}, bits long")


class Ring:
    """The segments of a 64-bit fingerprint on a ring, and the budgets of its chains.

    If two fingerprints differ in at most ``limit`` bits, then from some segment on,
    every chain of k consecutive segments differs in at most k * limit / segments bits.
    With one segment more than ``limit`` the chain's first segment is equal and the
    first two differ in one bit at most, so one half of the second is equal as well.
    """

    def __init__(self, limit: int):
        self.limit, n = limit, limit + 1
        cuts = [64 * i // n for i in range(n + 1)]
        self.segments = [self.mask(cuts[i], cuts[i + 1]) for i in range(n)]
        self.keys, self.chains = [], []
        for i in range(n):
            a, b = cuts[(i + 1) % n], cuts[(i + 1) % n + 1]
            for half in (self.mask(a, (a + b) // 2), self.mask((a + b) // 2, b)):
                self.keys.append(self.segments[i] | half)
                self.chains.append(i)

    @staticmethod
    def mask(a: int, b: int) -> int:
        return ((1 << b) - 1) ^ ((1 << a) - 1)

    def close(self, one: np.ndarray, other: np.ndarray, start: int) -> np.ndarray:
        """True where every chain from ``start`` keeps its budget and all bits their limit."""
        differ, n, mask = one ^ other, len(self.segments), 0
        near = np.arange(len(differ))
        for k in range(1, n + 1):
            mask |= self.segments[(start + k - 1) % n]
            near = near[np.bitwise_count(differ[near] & np.uint64(mask)) <= k * self.limit // n]
        result = np.zeros(len(differ), bool)
        result[near] = True
        return result


def _links(ring: Ring, bits: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is near within one bucket, at most one per fingerprint.

    A fingerprint already reached is not compared again, so a large group of near
    copies costs about as much as its size.
    """
    left = np.unique(bits)
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            at = reached.pop()
            near = ring.close(left, np.broadcast_to(at, len(left)), start)
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), root), found
                reached.extend(found)


def near_fingerprints(unique: DataFrame, limit: int = 4, bucket_rows: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``limit`` bits of each other.

    ``unique`` holds distinct ``bits``. Buckets share a whole segment and half of the
    next. A bucket over ``bucket_rows`` is dealt into parts and each pair of parts is
    compared by a task of its own.
    """
    ship_package(unique.sparkSession)
    ring = Ring(limit)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keyed = unique.select("bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(signed(m)).cast("long")) for m in ring.keys])).alias("way", "key"))
    crowded = (keyed.groupBy("way", "key").count().filter(F.col("count") > bucket_rows)
               .select("way", "key", F.ceil(F.col("count") / bucket_rows).alias("parts")))
    dealt = join_spread(keyed, crowded, ["way", "key"], ["bits"]).withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    dealt = dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = dealt.select(F.xxhash64("way", "key", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                          "way", "bits").repartition("block").sortWithinPartitions("block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in _with_end(batches):
            rows = None if batch is None else np.stack([c.to_numpy() for c in batch.columns], 1)
            if rows is not None and (not held or rows[-1, 0] == held[0][0, 0]):
                held.append(rows)  # the last bucket may go on in the next batch
                continue
            if rows is not None:
                held.append(rows)
            if not held:
                continue
            seen = np.concatenate(held)
            cut = len(seen) if rows is None else int(np.searchsorted(seen[:, 0], seen[-1, 0]))
            held = [] if rows is None else [seen[cut:]]
            yield from _near_in_blocks(ring, seen[:cut])

    return blocks.mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _near_in_blocks(ring: Ring, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links of sorted (block, way, bits) rows; blocks of up to 32 rows are compared together, by distance in the order."""
    block, way, bits = rows[:, 0], rows[:, 1], np.ascontiguousarray(rows[:, 2]).view(np.uint64)
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(block) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(block)])
    ends = np.repeat(starts + sizes, sizes)
    small = np.repeat(sizes <= 32, sizes)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(1, 32):
        at = np.flatnonzero(small & (np.arange(len(block)) + step < ends))
        if not len(at):
            break
        for w in np.unique(way[at]):
            own = at[way[at] == w]
            own = own[ring.close(bits[own], bits[own + step], ring.chains[w])]
            pairs.append((bits[own], bits[own + step]))
    for s, n in zip(starts[sizes > 32], sizes[sizes > 32]):
        pairs.extend(_links(ring, bits[s:s + n], ring.chains[way[s]]))
    for a, b in pairs:
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (a, b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, limit: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``limit`` bits.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hex digits),
    component_id (the smallest doc_id of the group) and kept, true for the document
    with that doc_id. NULL text counts as empty; texts without words have fingerprint
    zero and are linked like any other. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, words_per_shingle))
    unique = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = components(near_fingerprints(unique.select("bits"), limit))
    joined = unique.join(groups, unique["bits"] == groups["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("group"))
    least = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    named = join_spread(joined, least, ["group"], ["bits"], "inner").select("bits", "component_id")
    return join_spread(marked, named, ["bits"], ["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
