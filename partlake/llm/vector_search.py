"""Exact search for the largest inner products, by ball trees over shards.

Every shard of vectors is a ball tree.  No vector in a ball scores more against
a query than the ball's centre does, plus the query's length times the ball's
radius; balls are visited from the highest such bound down and skipped once it
is below the query's k-th best score so far.  Each query first searches a part of the
other queries; the k-th score found there is what it brings to all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlake.llm.storage import stored

LEAF = 512
#: Below every score: a place in the result that is still empty.
NONE = np.iinfo(np.int64).min
_FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Integer vectors in nested balls; each split halves a ball along its widest direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> int:
        points = self.vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        node = len(self.nodes)
        self.nodes.append((centre, float(away.max()), rows, 0, 0))
        if len(rows) > LEAF:
            far = points[away.argmax()]
            side = np.argsort(points @ (far - points[np.linalg.norm(points - far, axis=1).argmax()]), kind="stable")
            left = self._grow(rows[side[:len(rows) // 2]])
            right = self._grow(rows[side[len(rows) // 2:]])
            self.nodes[node] = (centre, float(away.max()), None, left, right)
        return node


class Search:
    """The best ``k`` of a tree for a block of queries."""

    def __init__(self, tree: BallTree, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.tree, self.ids, self.queries, self.k = tree, ids, queries, k
        self.real = queries.astype(np.float64)
        self.length = np.linalg.norm(self.real, axis=1)
        self.floor = floor.copy()
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.zeros((len(ids), k), dtype=np.int64)
        top = max(float(np.abs(tree.vectors).max()), 1.0) * max(float(np.abs(queries).max()), 1.0)
        self.exact_in_doubles = top * queries.shape[1] < 2**53
        self._visit(0, np.arange(len(ids)))

    def _bound(self, node: int, rows: np.ndarray) -> np.ndarray:
        centre, radius = self.tree.nodes[node][:2]
        bound = self.real[rows] @ centre + self.length[rows] * radius
        return bound + 1 + np.abs(bound) * 1e-9

    def _visit(self, node: int, rows: np.ndarray) -> None:
        rows = rows[self._bound(node, rows) >= self.floor[rows]]
        if not len(rows):
            return
        _, _, leaf, left, right = self.tree.nodes[node]
        if leaf is not None:
            self._score(leaf, rows)
            return
        left_first = self._bound(left, rows) >= self._bound(right, rows)
        self._visit(left, rows[left_first])
        self._visit(right, rows[~left_first])
        self._visit(right, rows[left_first])
        self._visit(left, rows[~left_first])

    def _score(self, leaf: np.ndarray, rows: np.ndarray) -> None:
        vectors, ids = self.tree.vectors[leaf], self.tree.ids[leaf]
        if self.exact_in_doubles:
            scores = (self.real[rows] @ vectors.T.astype(np.float64)).astype(np.int64)
        else:
            scores = self.queries[rows] @ vectors.T
        scores[self.ids[rows, None] == ids] = NONE
        better = scores.max(axis=1) >= self.floor[rows]
        rows, scores = rows[better], scores[better]
        if not len(rows):
            return
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        best = np.lexsort((ids, -scores.astype(np.float64) if self.exact_in_doubles else ~scores))[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])

    def results(self) -> pd.DataFrame:
        row, place = np.nonzero(self.scores > NONE)
        return pd.DataFrame({"query_id": self.ids[row], "vec_id": self.found[row, place],
                             "score": self.scores[row, place]})


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, the components as floor(scale * x).

    Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do rows without a vec_id; rows equal in both count once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        table.where("vec_id is not null").where(F.size("embedding") > 0)
        .where(F.forall("embedding", finite))
        .select(F.col("vec_id").cast("long"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
        .dropDuplicates()
    )


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, shards: int) -> DataFrame:
    """The ``k`` best of every shard for each of the ``queries`` sent to it.

    Both tables have ``vec_id``, ``vector``, ``width`` and ``shard``; ``queries`` also have a
    ``floor``, below which no score matters.  The vectors of a shard come first in its
    task, become a tree there, and the queries pass by it batch by batch.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, vectors, tree = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["width", "shard"], sort=False):
                if key != shard:
                    shard, vectors, tree = key, [], None
                asks = rows["asks"].to_numpy()
                if not asks.all():
                    vectors.append(rows[~asks])
                if not asks.any() or not (tree or vectors):
                    continue
                if not tree:
                    held, vectors = pd.concat(vectors), []
                    tree = BallTree(held["vec_id"].to_numpy(), np.stack(held["vector"]))
                asked = rows[asks]
                yield Search(tree, asked["vec_id"].to_numpy(), np.stack(asked["vector"]),
                             asked["floor"].to_numpy(), k).results()

    columns = ["width", "shard", "vec_id", "vector"]
    held = vectors.select(*columns, F.lit(False).alias("asks"), F.lit(int(NONE)).alias("floor"))
    asked = queries.select(*columns, F.lit(True).alias("asks"), "floor")
    # Twice as many partitions as shards, so that few tasks get several.
    return (held.union(asked).repartition(2 * shards, "width", "shard")
            .sortWithinPartitions("width", "shard", "asks").mapInPandas(search, _FOUND))


def top_products(table: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller vec_id, and a query never finds its own id.  Vectors are compared
    with those of the same length.  Vectors are shuffled once, queries to every shard:
    larger shards copy queries less often, and a task holds one shard.
    """
    vectors = stored(whole_vectors(table).withColumn("width", F.size("vector")), "whole-vectors")
    queries = vectors.where(is_query)
    parts = lambda rows: -(-rows.count() // shard_rows) or 1
    shards, samples = parts(vectors), parts(queries)
    at = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    sampled = queries.withColumn("shard", at(samples))
    first = search_shards(sampled, sampled.withColumn("floor", F.lit(int(NONE))), k, samples)
    floors = first.groupBy("query_id").agg(F.count("*").alias("_n"), F.min("score").alias("_kth"))
    asked = stored(
        queries.join(floors, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("floor", F.when(F.col("_n") >= k, F.col("_kth")).otherwise(int(NONE)))
        .select("vec_id", "vector", "width", "floor"), "query-floors")
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        search_shards(vectors.withColumn("shard", at(shards)), everywhere, k, shards)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
