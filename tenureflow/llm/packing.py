"""Best-fit packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenureflow.llm.common import stored, whole_text
from tenureflow.session import fresh_folder, ship_package

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_ENCODINGS: dict[int, tiktoken.Encoding] = {}
# Unicode white space in a run so long that looking ahead from every place in it would exhaust the splitter.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once in each Python process."""
    key = zlib.crc32(ranks)
    if key not in _ENCODINGS:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges,
                                            special_tokens={END_OF_TEXT: len(merges)})
    return _ENCODINGS[key]


def token_ids(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. Long runs of white space are merged as the one piece that splitting would make of them."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last character goes with what follows
        ids += bpe.encode(text[done:run.start()], allowed_special="all")
        ids += bpe._encode_single_piece(text[run.start():end])
        done = end
    return ids + bpe.encode(text[done:], allowed_special="all")


def token_pieces(docs: DataFrame, rank_file: str, length: int = 2048, separator: int = 0, tokens: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``separator`` and cut only those over ``length``.

    A long document's first piece takes the remainder, all others are full. Returns
    doc_id, piece, start, length and ids_crc32 of the little-endian 32-bit ids. With
    ``tokens`` also ``row``, a number for each row of ``docs``, and the ``ids`` themselves.
    ``rank_file`` is read on the driver and sent to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in batches:
            row, piece, start, size, crc, held = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*token_ids(bpe, text.as_py()), separator], "<u4")
                first = len(ids) % length or length
                edges = [0, *range(first, len(ids) + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(i), piece.append(k), start.append(a), size.append(b - a), crc.append(zlib.crc32(ids[a:b].tobytes()))
                    if tokens:
                        held.append(ids[a:b])
            at = pa.array(row, pa.int64())
            columns = {"doc_id": batch.column(0).take(at), "piece": pa.array(piece, pa.int32())}
            columns |= {name: pa.array(x, pa.int64()) for name, x in (("start", start), ("length", size), ("ids_crc32", crc))}
            if tokens:
                flat = pa.array(np.concatenate([*held, np.zeros(0, "<u4")]).astype(np.int32))
                columns |= {"row": batch.column(2).take(at), "ids": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), flat)}
            yield pa.RecordBatch.from_pydict(columns)

    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", whole_text().alias("text"), F.monotonically_increasing_id().alias("row")).mapInArrow(
        cut, fields + (", row long, ids array<int>" if tokens else ""))


def best_two_fit(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Plan bins for ``counts[n]`` items of each length n, as (times, lengths) patterns.

    A bin is filled greedily with the longest item that fits. Then its shortest item
    is replaced by the two left-over items that together fill the widened gap most
    tightly, if they fill it better. The pattern is repeated for as long as its items
    last, so the work follows the number of lengths and not that of items.
    """
    capacity, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []
    lengths = np.arange(capacity + 1)
    while left[1:].any():
        free, gap, items = left.copy(), capacity, []
        while len(fitting := np.flatnonzero(free[1:gap + 1])):
            item = int(fitting[-1]) + 1
            n = min(int(free[item]), gap // item)
            items += [item] * n
            free[item] -= n
            gap -= item * n
        room = gap + items[-1]
        if gap and room > 1:
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))  # longest free item up to each length
            one = np.flatnonzero(free[1:room]) + 1
            other = longest[np.minimum(room - one, one)]
            alone = (other == one) & (free[one] < 2)
            other[alone] = longest[one[alone] - 1]
            sums = np.where(other > 0, one + other, 0)
            if len(sums) and sums.max() > items[-1]:
                best = int(sums.argmax())
                items[-1:] = [int(one[best]), int(other[best])]
        used = np.bincount(items, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        plan.append((times, items))
    return plan


def pack(pieces: DataFrame, length: int = 2048, group_rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces so that they fill few sequences.

    Only the number of pieces of each length reaches the driver. Pieces of a length
    are numbered in groups of about ``group_rows``, so a common length is spread over
    many tasks, and the number leads to a place in the plan. ``pieces`` should be
    stored, as it is read more than once.
    """
    counts = np.zeros(length + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = np.zeros(length + 1, np.int64), 0
    for times, items in best_two_fit(counts):
        offset = 0
        for item in items:
            slots.setdefault(item, []).append((int(taken[item]), sequence, offset))
            taken[item] += times
            offset += item
        sequence += times
    places = {n: np.array(x) for n, x in slots.items()}
    places = pieces.sparkSession.sparkContext.broadcast(places)

    groups = F.greatest(F.ceil(F.col("count") / group_rows), F.lit(1))
    sizes = F.broadcast(pieces.groupBy("length").count().select("length", groups.alias("groups")))  # at most one row per length
    order = ["doc_id", "piece", "ids_crc32"]
    dealt = pieces.join(sizes, "length").withColumn("group", F.pmod(F.xxhash64(*order), F.col("groups"))).drop("groups")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1
    numbered = dealt.withColumn("number", within).join(first, ["length", "group"]).withColumn("number", F.col("number") + F.col("first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence_id, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for n in size.unique():
            own, table = (size == n).to_numpy(), places.value[int(n)]
            at = np.searchsorted(table[:, 0], number[own], "right") - 1
            sequence_id[own] = table[at, 1] + number[own] - table[at, 0]
            offset[own] = table[at, 2]
        return pd.DataFrame({"sequence_id": sequence_id, "offset": offset})

    # Only length and number go to Python; the ids of a piece, if it has them, stay where they are.
    return numbered.withColumn("_place", place("length", "number")).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, rank_file: str, length: int = 2048, tokens: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``length`` tokens.

    Every row is packed, repeated rows and rows with a NULL doc_id too; NULL text
    counts as empty and takes one token. Other columns are ignored. With ``tokens`` each
    piece brings its ids, so that the ids of a sequence's pieces, by offset, are the
    sequence, and ``row`` says which pieces are of one row.
    """
    pieces = token_pieces(docs, rank_file, length, tokens=tokens)
    if not tokens:
        return pack(stored(pieces), length)
    folder = fresh_folder(docs.sparkSession, "tokens")  # as columns, so that counting pieces doesn't read their ids
    pieces.write.parquet(folder)
    return pack(docs.sparkSession.read.schema(pieces.schema).parquet(folder), length, group_rows=5_000)
