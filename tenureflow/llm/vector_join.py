"""Exact similarity join of embeddings in a metric space divided by pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import join_spread, stored
from tenureflow.llm.components import components
from tenureflow.session import ship_package


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as unit vectors, shorter ones padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(lengths) and (lengths == width).all():
        out = values.reshape(-1, width)
    else:
        out = np.zeros((len(lengths), width))
        for i, (end, n) in enumerate(zip(np.cumsum(lengths), lengths)):
            out[i, :n] = values[end - n:end]
    out = out / np.maximum(np.abs(out).max(axis=1, keepdims=True), 1e-300) if len(out) else out
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _similar(one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Where the cosine reaches ``least``: single precision decides the clear cases, double the close ones."""
    result = np.zeros((len(one), len(other)), bool)
    b = other.astype(np.float32).T.copy()
    close = max(1e-5, 1.2e-7 * one.shape[1])  # the error of single precision grows with the number of components
    for i in range(0, len(one), 512):
        near = one[i:i + 512].astype(np.float32) @ b
        result[i:i + 512] = near >= least
        for r, c in zip(*np.nonzero(np.abs(near - np.float32(least)) < close)):
            result[i + r, c] = float(one[i + r] @ other[c]) >= least
    return result


def _forest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what ``linked`` connects: each reached id with the first of its group."""
    a, b = [], []
    row_left, column_left = linked.any(1), linked.any(0)
    for first in np.flatnonzero(row_left):
        if not row_left[first]:
            continue
        row_left[first] = False
        reached = np.array([first])
        while len(reached):
            found = np.flatnonzero(column_left & linked[reached].any(0))
            column_left[found] = False
            b.append(columns[found])
            reached = np.flatnonzero(row_left)
            reached = reached[linked[np.ix_(reached, found)].any(1)] if len(found) else reached[:0]
            row_left[reached] = False
            b.append(rows[reached])
            a.extend(np.full(len(x), rows[first]) for x in b[-2:])
    return a, b


def similar_vectors(vectors: DataFrame, least: float = 0.9, block: int = 8192, pivots: int = 4096) -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``least``, exactly.

    Equal vectors are joined once and counted. Up to ``pivots`` vectors, one for
    each ``block`` vectors, divide the rest into cells by the nearest pivot. Between
    unit vectors a cosine is a distance, so by the triangle inequality a vector can
    have partners in another cell only if that cell's pivot is at most two link
    distances farther away than its own, and only if its distances to that pivot and to
    a few others are within a link of those found in the cell; it is copied there. Each
    pair of cells is owned by one of them. Cells are joined on their own, large ones in pairs of
    blocks, and send back link counts and a spanning forest instead of pairs.

    Returns one row per row of ``vectors``: vec_id, n_links, component_id, kept.
    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers, or have no
    vec_id, link with nothing. Vectors that share a vec_id are told apart. Shorter vectors count as padded with zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    size = lambda x: F.abs(x.cast("double"))
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (size(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", F.monotonically_increasing_id().alias("row"), F.when(sound & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
                  .withColumn("key", F.xxhash64("embedding")))
    unique = stored(rows.filter("embedding is not null").groupBy("key", "embedding")
                    .agg(F.min("row").alias("id"), F.min("vec_id").alias("least"), F.count("*").alias("copies")))
    total, width = unique.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    chosen = unique.orderBy(F.xxhash64("embedding"), "id").limit(min(pivots, -(-total // block))).select("embedding").toArrow()
    centres = _matrix(chosen.column(0), width)
    reach = float(np.sqrt(2 - 2 * least)) + 1e-6

    marks = min(len(centres), 8)  # pivots whose distances describe every cell, beside its own

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                yield part, np.sqrt(np.maximum(2 - 2 * _matrix(part.column("embedding"), width) @ centres.T, 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((len(centres), marks + 1), np.inf), np.full((len(centres), marks + 1), -np.inf)
        for _, far in distances(batches):
            home, told = far.argmin(1), np.c_[far[:, :marks], far.min(1)]
            np.minimum.at(low, home, told)
            np.maximum.at(high, home, told)
        cell, mark = np.nonzero(high >= 0)
        yield pa.RecordBatch.from_pydict({"cell": cell, "mark": mark, "low": low[cell, mark], "high": high[cell, mark]})

    # Between which distances from each mark, and from its own pivot, the vectors of a cell lie: a few rows per pivot.
    ranges = unique.select("embedding").mapInArrow(measure, "cell long, mark long, low double, high double").groupBy(
        "cell", "mark").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    low, high = np.full((len(centres), marks + 1), np.inf), np.full((len(centres), marks + 1), -np.inf)
    at = ranges["cell"].to_numpy(), ranges["mark"].to_numpy()
    low[at], high[at] = ranges["low"].to_numpy() - reach, ranges["high"].to_numpy() + reach

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = np.arange(len(centres))[None, :]
        for batch, far in distances(batches):
            home = far.argmin(1)
            owner = ((cell + home[:, None]) % 2 == 0) == (cell < home[:, None])
            visits = owner & (cell != home[:, None]) & (far <= np.minimum(far.min(1, keepdims=True) + 2 * reach, high[:, marks]))
            for m in range(marks):
                visits &= (far[:, m, None] >= low[:, m]) & (far[:, m, None] <= high[:, m])
            at, to = np.nonzero(visits)
            at, to = np.r_[np.arange(len(home)), at], np.r_[home, to]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(at)) for i in range(3)), pa.array(to), pa.array(np.arange(len(at)) < len(home))],
                names=["id", "copies", "embedding", "cell", "home"])

    kind = unique.schema["embedding"].dataType.simpleString()
    placed = unique.select("id", "copies", "embedding").mapInArrow(
        place, f"id long, copies long, embedding {kind}, cell long, home boolean")
    # One row per pivot: how many blocks its own vectors and the copied ones fill.
    filled = F.broadcast(placed.groupBy("cell").agg(
        F.greatest(F.ceil(F.count_if("home") / block), F.lit(1)).alias("own"), F.ceil(F.count_if(~F.col("home")) / block).alias("guests")))
    numbers = lambda n: F.filter(F.sequence(F.lit(0).cast("long"), n), lambda x: x < n)
    part = lambda n: F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1)))
    meet = F.when(F.col("home"), F.concat(
        F.transform(numbers(F.col("own")), lambda x: F.struct(F.least(x, part(F.col("own"))).alias("a"), F.greatest(x, part(F.col("own"))).alias("b"), F.lit(False).alias("guest"))),
        F.transform(numbers(F.col("guests")), lambda x: F.struct(part(F.col("own")).alias("a"), x.alias("b"), F.lit(True).alias("guest"))))
    ).otherwise(F.transform(numbers(F.col("own")), lambda x: F.struct(x.alias("a"), part(F.col("guests")).alias("b"), F.lit(True).alias("guest"))))
    tasks = placed.join(filled, "cell").withColumn("side", part(F.col("own"))).select(
        "id", "copies", "embedding", "cell", "home", "side", F.explode(meet).alias("m")).select("*", "m.*").drop("m")

    def join(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        unit = _matrix(table["embedding"], width)
        a, b, guest = (table[c][0].as_py() for c in ("a", "b", "guest"))
        left = table["home"].to_numpy() if guest else table["side"].to_numpy() == a
        right = left if not guest and a == b else ~left
        linked = _similar(unit[left], unit[right], least)
        if right is left:
            np.fill_diagonal(linked, True)
        counts = [linked @ copies[right].astype(np.float64) - (copies[left] if right is left else 0)]
        if right is not left:
            counts.append(copies[left].astype(np.float64) @ linked)
        near, far = _forest(linked, ids[left], ids[right])
        node = np.concatenate([ids[left], *([ids[right]] if right is not left else []), *far]).astype(np.int64)
        links = np.concatenate(counts).astype(np.int64)
        more = len(node) - len(links)
        root = np.concatenate([node[:len(links)], *near]).astype(np.int64)
        links = np.r_[links, np.zeros(more, np.int64)]
        told = (links > 0) | (root != node)
        return pa.table({"node": node[told], "root": root[told], "links": links[told]})

    found = stored(tasks.groupBy("cell", "a", "b", "guest").applyInArrow(join, "node long, root long, links long"))
    groups = components(found.select("node", "root").filter("node != root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (unique.join(links, unique["id"] == links["node"], "left").drop("node")
             .join(groups, unique["id"] == groups["node"], "left")
             .select("id", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("group")))
    firsts = named.groupBy("group").agg(F.min("least").alias("first"))
    named = join_spread(named, firsts, ["group"], ["id"], "inner").select("id", "links", "first")
    repeated = unique.filter("copies > 1").select("key", "embedding", "id")
    known = join_spread(rows, repeated, ["key", "embedding"], ["row"]).select("vec_id", F.coalesce("id", "row").alias("id"))
    component = F.coalesce("first", "vec_id")
    return join_spread(known, named, ["id"], ["vec_id"]).select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
