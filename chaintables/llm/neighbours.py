"""Nearest neighbours by Euclidean distance, with a vantage-point tree in every shard.

A node of the tree is one of the vectors, the vantage point; the others are halved by
their distance to it, and each half remembers its range of distances. For a query at
distance d from the vantage point, the triangle inequality says how near a half can be
at best. A half is skipped if that bound, times ``relax``, is over the distance of the
worst neighbour found so far. With ``relax`` one the search is exact; larger values skip more.

Vectors are dealt into shards of bounded size, and queries into blocks; each pair of them is a task's work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_QUERIES, LEAF = 20_000, 2_000, 128


@dataclass
class Node:
    """``rows`` in a leaf; else the vantage ``point`` and, for each half, its node and range of distances."""

    rows: np.ndarray | None
    point: int = -1
    halves: tuple[tuple[Node, float, float], ...] = ()


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``, from the differences themselves."""
    out = np.empty((len(a), len(b)))
    for i, x in enumerate(a):
        out[i] = np.sqrt(np.square(b - x).sum(1))
    return out


def build(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Tree over ``rows`` of ``vectors``. Equal vectors split like any others, so depth stays logarithmic."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= LEAF:
        return Node(rows)
    point, rows = int(rows[0]), rows[1:]
    away = distances(vectors[[point]], vectors[rows])[0]
    order = np.argsort(away, kind="stable")
    halves = (order[: len(order) // 2], order[len(order) // 2:])
    return Node(None, point, tuple((build(vectors, rows[h]), float(away[h[0]]), float(away[h[-1]])) for h in halves))


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest of every query but its ``own`` id; -1 and infinity where there are fewer.

    Nearest first, equal distances by id.
    """
    best, names = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1, np.int64)

    def offer(who: np.ndarray, rows: np.ndarray) -> np.ndarray:
        away = distances(queries[who], vectors[rows])
        every = np.hstack([best[who], np.where(ids[rows] == own[who, None], np.inf, away)])
        known = np.hstack([names[who], np.where(ids[rows] == own[who, None], -1, ids[rows])])
        order = np.lexsort((known, every))[:, :k]
        best[who], names[who] = np.take_along_axis(every, order, 1), np.take_along_axis(known, order, 1)
        return away

    todo = [(tree, np.arange(len(queries)), np.zeros(len(queries)))]
    while todo:
        node, who, bound = todo.pop()
        # Rounding must not skip a vector at the same distance as the worst.
        still = bound * relax <= best[who, -1] * (1 + 1e-12) + 1e-12
        who, bound = who[still], bound[still]
        if not len(who):
            continue
        if node.rows is not None:
            offer(who, node.rows)
            continue
        away = offer(who, np.array([node.point]))[:, 0]
        near = [(half, who, np.maximum(bound, np.maximum(low - away, away - high))) for half, low, high in node.halves]
        # The half that is nearer to most queries comes first, as it shortens the search of the other.
        todo += sorted(near, key=lambda x: -x[2].sum())
    return names, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. A query's own id is no neighbour of
    it; ties go to the smaller id. Vectors that are null, empty, zero or hold a null or
    non-finite number take no part, nor do rows without id. Only vectors of equal
    length are compared. Of rows that repeat an id the smallest vector counts.
    """
    sound = "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"

    def clean(df: DataFrame) -> DataFrame:
        df = df.where(sound).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))

    vectors, queries = clean(vectors), clean(queries)
    shards, blocks = (max(1, -(-df.count() // n)) for df, n in ((vectors, SHARD_ROWS), (queries, BLOCK_QUERIES)))
    left = vectors.selectExpr("size", f"pmod(xxhash64(vec_id), {shards}) shard", f"explode(sequence(0, {blocks - 1})) block", "vec_id", "embedding")
    right = queries.selectExpr("size", f"explode(sequence(0, {shards - 1})) shard", f"pmod(xxhash64(vec_id), {blocks}) block", "vec_id", "embedding")
    right = right.select("size", F.col("shard").cast("long"), F.col("block").cast("int"), "vec_id", "embedding")
    left = left.select("size", F.col("shard").cast("long"), F.col("block").cast("int"), "vec_id", "embedding")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id").combine_chunks()
        flat = table["embedding"].combine_chunks()
        return table["vec_id"].to_numpy(), flat.flatten().to_numpy().reshape(len(table), -1)

    def run(some: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(some) or not len(asked):
            return schema.empty_table()
        ids, points = matrix(some)
        own, wanted = matrix(asked)
        names, away = search(build(points), points, ids, wanted, own, k, relax)
        found = names.ravel() >= 0
        return pa.table([np.repeat(own, k)[found], names.ravel()[found], away.ravel()[found]], schema=schema)

    keys = ("size", "shard", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
