"""Near duplicates among embeddings, by products of 8-bit tiles.

Equal vectors are compared once.  The others are dealt into tiles of a fixed
size, and each pair of tiles meets in one task.  There the vectors, rounded to
8 bits with a known rounding error each, are multiplied; the errors bound how
far a product can be from the true cosine.  Only pairs that could lie on either
side of the threshold within that bound are computed again in double precision.
A task returns, for each vector, how many others it is linked to and one link
that keeps the linked vectors connected, never the pairs themselves.

Null, empty and zero vectors, and those with null or non-finite components,
are linked with nothing, nor are vectors of different lengths with each other.
Rows that repeat an id with other values share their links.  Null ids take no
part in links and keep no component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.graph import components
from reviewhouse.llm.rows import stored

THRESHOLD = 0.9
#: Vectors in a tile, and rows multiplied at a time.
TILE, STRIP = 8192, 1024
#: Covers the rounding of single-precision scaling.
SLACK = 1e-5


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row in 8 bits, its scale, and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors, from ``a`` and ``b``, with a cosine of at least the threshold."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    wide = qb.astype(np.float32).T  # products of 8-bit numbers are exact in single precision up to 1000 dimensions
    most = eb.max()
    left, right = [], []
    for at in range(0, len(a), STRIP):
        own = slice(at, at + STRIP)
        bound = (ea[own] + most + ea[own] * most + SLACK)[:, None]
        cosine = (qa[own].astype(np.float32) @ wide) * sa[own, None].astype(np.float32)
        i, j = np.nonzero(cosine >= ((threshold - bound) / sb.max()).astype(np.float32))
        about = cosine[i, j] * sb[j]
        i, j, about = (x[about >= threshold - bound[i, 0]] for x in (i, j, about))
        sure = about >= threshold + bound[i, 0]
        for k in range(0, len(i), 1 << 16):
            part = np.flatnonzero(~sure[k : k + (1 << 16)]) + k
            sure[part] = np.einsum("ij,ij->i", a[i[part] + at], b[j[part]]) >= threshold
        left.append(i[sure] + at)
        right.append(j[sure])
    return np.concatenate(left), np.concatenate(right)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links lead to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _tile(rows: pa.Table) -> pa.Table:
    """One row with all vectors of a tile."""
    vectors = np.stack(rows.column("embedding").to_numpy()).astype(np.float32)
    packed = [[rows.column("tile")[0].as_py()], [rows.column("dims")[0].as_py()]] + [[rows.column(c).to_numpy().astype(np.int64).tobytes()] for c in ("id", "copies")] + [[vectors.tobytes()]]
    return pa.table([pa.array(x) for x in packed], ["tile", "dims", "ids", "copies", "vectors"])


def _compare(threshold: float):
    def run(tiles: pa.Table) -> pa.Table:
        ids, copies, units = [], [], []
        for row in tiles.select(["dims", "ids", "copies", "vectors"]).to_pylist():
            ids.append(np.frombuffer(row["ids"], np.int64))
            copies.append(np.frombuffer(row["copies"], np.int64))
            vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dims"]).astype(np.float64)
            units.append(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        a, b = linked_pairs(units[0], units[-1], threshold)
        if len(units) == 1:
            a, b = a[a != b], b[a != b]  # both directions are there
            links = np.bincount(a, copies[0][b], len(ids[0]))
        else:
            links = np.concatenate([np.bincount(a, copies[1][b], len(ids[0])), np.bincount(b, copies[0][a], len(ids[1]))])
            b = b + len(ids[0])
        every = np.concatenate(ids)
        order = np.argsort(every)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        root = every[order][smallest_reachable(len(every), place[a], place[b])[place]]
        some = links > 0
        return pa.table([every[some], links[some].astype(np.int64), root[some]], ["id", "links", "root"])

    return run


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per vector: ``vec_id``, direct links, the smallest id reachable, and whether that is its own."""
    rows = vectors.select("vec_id", "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = F.col("vec_id").isNotNull() & F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("dims", F.size("embedding").cast("long")))

    n_tiles = F.ceil(F.count("*") / F.lit(TILE)).cast("int").alias("n_tiles")
    sizes = distinct.groupBy("dims").agg(n_tiles)
    dealt = distinct.join(F.broadcast(sizes), "dims").withColumn("tile", F.expr("pmod(xxhash64(id), n_tiles)"))
    tiles = stored(dealt.groupBy("dims", "tile").applyInArrow(_tile, "tile long, dims long, ids binary, copies binary, vectors binary").join(F.broadcast(sizes), "dims"))
    meet = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
    meet = meet.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    found = stored(meet.groupBy("dims", "low", "high").applyInArrow(_compare(threshold), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(links, "id", "left").join(roots, "id", "left")
    classes = classes.select(F.col("embedding").alias("same"), "id", "copies", "links", "component_id")
    component = F.coalesce("component_id", "id", "vec_id")
    return rows.join(classes, usable & (F.col("embedding") == F.col("same")), "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
