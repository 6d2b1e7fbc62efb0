"""Nearest neighbours by inner product, with a vantage-point tree for each shard of the vectors.

One more coordinate gives all vectors equal length, and then the largest inner product is the
smallest distance, for which the triangle inequality holds. A search skips the far side of a node if
the query is further from the border than ``relax`` times its k-th best distance so far. A factor of
one gives exact results; a smaller one skips more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 32_768  # that meet a shard in one task
LEAF = 512
RELAX = 0.8  # finds nearly all neighbours on clustered vectors too, where 0.4 finds 7 of 10
NEIGHBOURS = 20


class VantageTree:
    """Tree over unit vectors, searched with many queries at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, leaf: int = LEAF):
        order = np.argsort(ids)
        self.ids, self.vectors, self.longest, self.leaf = ids[order], vectors[order], longest, leaf
        extra = np.sqrt(np.maximum(0, longest**2 - (vectors[order] ** 2).sum(1)))
        self.unit = np.hstack([vectors[order], extra[:, None]]) / longest
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(7))

    def _build(self, rows: np.ndarray, random) -> tuple:
        if len(rows) <= self.leaf:
            return (rows,)
        point = self.unit[random.choice(rows)]
        away = np.sqrt(np.maximum(0, 2 - 2 * self.unit[rows] @ point))
        border = float(np.median(away))
        if not (away > border).any():  # equal vectors cannot be parted
            return (rows,)
        return point, border, self._build(rows[away <= border], random), self._build(rows[away > border], random)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers (-1: none) and inner products of the k best for each query, best first."""
        self.asked, self.own, self.relax = queries, ids, relax
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        self.where = np.hstack([unit, np.zeros((len(unit), 1))])
        self.length = np.linalg.norm(queries, axis=1)
        self.score = np.full((len(ids), k), -np.inf)
        self.best = np.full((len(ids), k), -1)
        self.kth = np.full(len(ids), np.inf)
        self._visit(self.root, np.arange(len(ids)))
        return self.best, self.score

    def _visit(self, node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            self._compare(node[0], who)
            return
        point, border, inside, outside = node
        away = np.sqrt(np.maximum(0, 2 - 2 * self.where[who] @ point))
        near = away <= border
        self._visit(inside, who[near])
        self._visit(outside, who[~near])
        reach = np.abs(away - border) <= self.relax * self.kth[who] + 1e-9
        self._visit(outside, who[near & reach])
        self._visit(inside, who[~near & reach])

    def _compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        k = self.best.shape[1]
        for part in np.array_split(who, -(-len(who) * len(rows) // 4_000_000)):
            product = self.asked[part] @ self.vectors[rows].T
            product[self.own[part][:, None] == self.ids[rows]] = -np.inf
            score = np.hstack([self.score[part], product])
            best = np.hstack([self.best[part], np.broadcast_to(rows, product.shape)])
            best[np.isneginf(score)] = len(self.ids)
            order = np.lexsort((best, -score), axis=1)[:, :k]  # row numbers rise with the ids
            self.score[part] = np.take_along_axis(score, order, 1)
            self.best[part] = np.where(np.isneginf(self.score[part]), -1, np.take_along_axis(best, order, 1))
            nearest = np.sqrt(np.maximum(0, 2 - 2 * self.score[part][:, -1] / self.length[part] / self.longest))
            self.kth[part] = np.where(np.isfinite(nearest), nearest, np.inf)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, relax: float = RELAX) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null or zero, or hold null, infinite
    or undefined components, take no part, and neither do those with another number of components than most
    vectors have. A vector is not its own neighbour; ties go to the smaller id. Repeated rows are found as
    often as given.
    """
    number = lambda x: x.cast("double")
    usable = F.expr("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x <> 0)")
    clean = lambda df: df.where("vec_id is not null").where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), F.transform("embedding", number).alias("embedding"))
    vectors, queries = clean(vectors), clean(queries)
    norm = F.expr("sqrt(aggregate(embedding, double(0), (a, x) -> a + x * x))")
    by_width = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    width, size, longest = by_width.orderBy(F.desc("n"), "width").first() or (0, 0, 1.0)
    vectors, queries = (df.where(F.size("embedding") == width) for df in (vectors, queries))
    shards, blocks = max(1, -(-size // SHARD_VECTORS)), max(1, -(-queries.count() // BLOCK_QUERIES))

    def run(shard: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if shard.num_rows and asked.num_rows:
            matrix = lambda t: t.column("embedding").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            ids = asked.column("vec_id").to_numpy()
            tree = VantageTree(shard.column("vec_id").to_numpy(), matrix(shard), longest)
            best, score = tree.search(ids, matrix(asked), k, relax)
            held = best >= 0
            out = {"query_id": np.repeat(ids, held.sum(1)), "vec_id": tree.ids[best[held]], "score": score[held]}
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    # Each block of queries meets each shard in a task of its own, so tasks stay small on both sides.
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    stored = vectors.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))
    found = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(run, "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
