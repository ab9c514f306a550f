"""Exact top-k search by inner product with KD-trees over shards of vectors.

Each shard is split at medians into a tree whose nodes have tight bounding
boxes. A box bounds the score of everything inside it, so a query visits nodes
best bound first and stops at the first that cannot reach its kth best score.
A first shard gives every query such a score before the others are searched.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.session import run_dir
from gaugeline.sources.tables import table_path

SHARD_ROWS = 4096
BLOCK_ROWS = 1024
_LEAF = 128


class KdTree:
    """Median splits along the widest side, with a tight box for each node."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        todo = [(0, len(vectors), None)]
        while todo:
            first, last, parent = todo.pop()
            at = len(self.spans)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), at)
            inside = vectors[self.order[first:last]]
            low.append(inside.min(0))
            high.append(inside.max(0))
            self.spans.append((first, last))
            self.children.append(None)
            widest = int((high[-1] - low[-1]).argmax())
            if last - first > _LEAF and high[-1][widest] > low[-1][widest]:
                middle = (last - first) // 2
                self.order[first:last] = self.order[first:last][np.argpartition(inside[:, widest], middle)]
                todo += [(first, first + middle, at), (first + middle, last, at)]
        self.low, self.high = np.array(low), np.array(high)
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest score that each query could have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: list, ids: np.ndarray, own: int, k: int, least: float) -> list:
        """Up to ``k`` pairs (score, -id) of at least ``least``, best first;
        ``ids`` in the tree's order. The row ``own`` is passed over."""
        best: list[tuple] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes and -open_nodes[0][0] >= least:
            _, node = heapq.heappop(open_nodes)
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            first, last = self.spans[node]
            scores = self.vectors[first:last] @ query
            for at in np.flatnonzero(scores >= least).tolist():
                found = int(scores[at]), -int(ids[first + at])
                if found[1] == -own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return sorted(best, reverse=True)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)`` as longs. Vectors
    that are null, or hold a null or non-finite component, are left out, as are
    rows without an id; repeated rows count once."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    rows = vectors.select(
        vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector")
    )
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    return rows.where(F.col("id").isNotNull() & finite & (F.size(x) > 0)).select("id", whole.alias("vector")).distinct()


def _search(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best ``k`` of every shard for every query. Both sides have a cell:
    one shard of vectors and one block of queries, each of bounded size."""

    def best(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if left.num_rows and right.num_rows:
            vectors = np.array(left["vector"].to_pylist(), np.int64)
            asked = np.array(right["asked"].to_pylist(), np.int64)
            # Doubles hold these sums exactly up to 2 ** 53; Python integers do beyond.
            most = float(np.abs(vectors.astype(float)).max()) * float(np.abs(asked.astype(float)).max())
            kind = float if most * vectors.shape[1] < 2**53 else object
            tree = KdTree(vectors.astype(kind))
            ids = left["id"].to_numpy()[tree.order]
            asked = asked.astype(kind)
            known = right["least"].to_pylist()
            for at, (query, bounds) in enumerate(zip(right["query"].to_pylist(), tree.bounds(asked).tolist())):
                least = -math.inf if known[at] is None else known[at]
                out += [(query, -i, s) for s, i in tree.search(asked[at], bounds, ids, query, k, least)]
        columns = zip(*out) if out else ((), (), ())
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    cells = candidates.groupBy("cell").cogroup(queries.groupBy("at"))
    return cells.applyInArrow(best, "query_id bigint, vec_id bigint, score bigint")


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """The ``k`` highest integer inner products for each query:
    ``(query_id, rank, vec_id, score)``.

    ``is_query`` is a condition on a column ``id``. A query's own row is no
    candidate for it, and equal scores go to the smaller id. Only vectors of a
    query's length are compared with it. With fewer than ``k`` candidates, all
    are returned. See :func:`whole_vectors` for rows that take no part.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "nearest")
    whole_vectors(vectors, id_col, vector_col, scale).write.parquet(f"{path}/vectors")
    rows = spark.read.parquet(f"{path}/vectors").withColumn("size", F.size("vector"))
    shards = rows.count() // SHARD_ROWS + 1
    asked = rows.where(is_query)
    blocks = asked.count() // BLOCK_ROWS + 1
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    shard = F.pmod(F.xxhash64("id", "vector"), F.lit(shards))

    def cells(low: int, high: int, queries: DataFrame) -> DataFrame:
        """Search shards ``low`` to ``high - 1`` for all blocks of queries."""
        left = rows.withColumn("shard", shard).where(F.col("shard").between(low, high - 1))
        left = left.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = queries.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(low), F.lit(high - 1))))
        cell = F.struct("size", F.col("shard").cast("long"), F.col("block").cast("long")).alias("cell")
        return _search(left.select(cell, "id", "vector"), right.select(cell.alias("at"), F.col("id").alias("query"), F.col("vector").alias("asked"), "least"), k)

    cells(0, 1, asked.withColumn("least", F.lit(None).cast("long"))).write.parquet(f"{path}/first")
    found = spark.read.parquet(f"{path}/first")
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
        bounded = asked.join(reached, asked.id == reached.query_id, "left").select("id", "vector", "size", "least")
        found = found.unionAll(cells(1, shards, bounded))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(spark.read.parquet(table_path(folder, "embeddings")), F.col("id") % 100 == 0)
