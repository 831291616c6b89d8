"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards of bounded size. In each shard a ball tree is
built; a ball with centre c and radius r holds no product with q above
q.c + |q| r, so the search visits the better half first and passes over balls
that can't reach the current k-th score. A task answers its shards one after the
other and carries the k-th scores along; a first look at one shard per block of
queries gives all tasks a common start. Queries come in blocks, so neither side
has to fit one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellspark.sources.storage import materialize

SHARD_ROWS = 8192
QUERY_ROWS = 4096
_LEAF = 256


@dataclass
class Ball:
    """A node of the tree: rows from ``start`` to ``end`` of the shard, their ball, and two halves unless a leaf."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    least_id: int
    halves: tuple[Ball, Ball] | None


def build_tree(vectors: np.ndarray, ids: np.ndarray) -> tuple[Ball, np.ndarray]:
    """Ball tree over the rows, and the order in which it wants them."""
    order = np.arange(len(ids))

    def build(start: int, end: int) -> Ball:
        rows = order[start:end]
        own = vectors[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        halves = None
        if end - start > _LEAF and away.max() > 0:
            pole = own[away.argmax()]
            other = own[((own - pole) ** 2).sum(axis=1).argmax()]
            order[start:end] = rows[np.argsort(own @ (other - pole), kind="stable")]
            middle = (start + end) // 2
            halves = build(start, middle), build(middle, end)
        return Ball(start, end, centre, float(away.max()), int(ids[rows].min()), halves)

    return build(0, len(ids)), order


class TopK:
    """The best k scores of a block of queries so far; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> None:
        self.queries, self.ids, self.k = queries, ids, k
        self.norms = np.sqrt((queries**2).sum(axis=1))
        self.floor = floor
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bound(self, ball: Ball, rows: np.ndarray) -> np.ndarray:
        """No product of these queries with the ball's vectors is higher; products are whole numbers."""
        exact = self.queries[rows] @ ball.centre + self.norms[rows] * ball.radius
        return np.floor(exact + 1e-9 * (np.abs(exact) + self.norms[rows] * ball.radius) + 0.5)

    def open(self, ball: Ball, rows: np.ndarray) -> np.ndarray:
        """The queries for which the ball may hold a better vector than the k-th one."""
        bound, last = self.bound(ball, rows), self.scores[rows, -1]
        better = (bound > last) | ((bound == last) & (ball.least_id < self.found[rows, -1]))
        return rows[better & (bound >= self.floor[rows])]

    def add(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Score all vectors of a leaf and keep the best."""
        scores = self.queries[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        found = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(found, best, axis=1)

    def search(self, ball: Ball, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Branch and bound from the given node down, each query taking the better half first."""
        self._visit(ball, np.arange(len(self.ids)), vectors, ids)

    def _visit(self, ball: Ball, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        rows = self.open(ball, rows)
        if not len(rows):
            return
        if ball.halves is None:
            self.add(rows, vectors[ball.start : ball.end], ids[ball.start : ball.end])
            return
        a, b = ball.halves
        first = self.bound(a, rows) >= self.bound(b, rows)
        self._visit(a, rows[first], vectors, ids)
        self._visit(b, rows, vectors, ids)
        self._visit(a, rows[~first], vectors, ids)


def _matrix(packed: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(packed), width))
    for i, vector in enumerate(packed):
        out[i, : len(vector)] = vector
    return out


def whole_vectors(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if the vector, or a component, is null or not finite."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product with each query, itself left out.

    Both tables have vec_id and vector (array<double> of whole numbers); rows
    with a null in either take no part. Returns query_id, rank (from 1), vec_id
    and score. Ties go to the smaller vec_id; shorter vectors count as filled up
    with zeros. Repeated rows of ``vectors`` count each; of queries that share a
    vec_id, the least vector is asked for. Scores are exact while they stay below
    2**53.
    """
    vectors = materialize(vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null"))
    # Fresh columns, as the queries may come from the same table as the vectors.
    queries = materialize(queries.where("vec_id is not null and vector is not null")
                          .groupBy(F.col("vec_id").alias("vec_id")).agg(F.min("vector").alias("vector")))
    sizes = vectors.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = max(sizes["width"], queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    n_shards = -(-sizes["n"] // SHARD_ROWS) or 1
    n_blocks = -(-queries.count() // QUERY_ROWS) or 1
    # A salted hash spreads copies of a row, too.
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(n_shards)))
    blocks = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))

    def search(shards: DataFrame, asked: DataFrame) -> DataFrame:
        """Search the shards for the queries of the same shard and block."""
        carried: dict[int, np.ndarray] = {}

        def answer(key: tuple, own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            wanted = wanted.sort_values("vec_id")
            matrix, ids = _matrix(own["vector"], width), own["vec_id"].to_numpy(np.int64)
            floor = np.maximum(wanted["floor"].to_numpy(float), carried.get(key[1], -np.inf))
            best = TopK(_matrix(wanted["vector"], width), wanted["vec_id"].to_numpy(np.int64), k, floor)
            if len(ids) and len(best.ids):
                tree, order = build_tree(matrix, ids)
                best.search(tree, matrix[order], ids[order])
                carried[key[1]] = np.maximum(floor, best.scores[:, -1])
            row, column = np.nonzero(best.scores > -np.inf)
            return pd.DataFrame({"query_id": best.ids[row], "vec_id": best.found[row, column],
                                 "score": best.scores[row, column].astype(np.int64)})

        return shards.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
            answer, "query_id long, vec_id long, score long")

    def listed(df: DataFrame, column: str, n: int) -> DataFrame:
        return df.withColumn(column, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))

    lowest = F.lit(float("-inf"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    start = search(listed(dealt.where("shard = 0"), "block", n_blocks),
                   blocks.withColumn("shard", F.lit(0).cast("long")).withColumn("floor", lowest))
    known = start.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    floors = materialize(known.select("query_id", F.col("score").cast("double").alias("floor")))
    asked = blocks.join(floors, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "block", F.coalesce("floor", lowest).alias("floor"))
    found = search(listed(dealt, "block", n_blocks), listed(asked, "shard", n_shards))
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
