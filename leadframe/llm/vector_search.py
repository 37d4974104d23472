"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to its nearest centroid; a pair
of centroids is a cell of the index. A query scores the centroids of both halves, and a heap
visits the pairs in the order of their summed scores. The entries of the first cells are
reranked on the original vectors, which shows how good a neighbour must be; the visit ends
where a cell's score lies so far below that its entries hardly get there.

The centroids are fitted on a bounded sample; every vector is indexed. The index is cut into
shards of bounded size, and blocks of queries search every shard. Equal vectors share one
entry that lists the smallest of their ids, as no other could be among the nearest.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table, saved

NEIGHBOURS = 20
# Vectors that the centroids are fitted on, at most.
SAMPLE_VECTORS = 20_000
# Entries reranked in a shard before the visit may end.
FIRST_ENTRIES = 400
# The visit ends at cells that lie this many standard deviations of the rounding error below the worst neighbour.
MARGIN = 2.8
SHARD_ENTRIES = 10_000
BLOCK_QUERIES = 5_000
CENTROIDS = 24


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means centroids; ``count`` is lowered to the number of distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    count = min(count, len(distinct))
    centroids = distinct[np.random.default_rng(seed).choice(len(distinct), count, replace=False)]
    for _ in range(rounds):
        near = nearest_centroid(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, vectors)
        members = np.bincount(near, minlength=count)[:, None]
        centroids = np.where(members > 0, sums / np.maximum(members, 1), centroids)
    return centroids


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.einsum("ij,ij->i", centroids, centroids) - 2 * vectors @ centroids.T).argmin(axis=1)


def best_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, float]]:
    """(cell, summed score), best first; a cell is its first index * number of second centroids + its second index."""
    by_first, by_second = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    a, b = (-first[by_first]).tolist(), (-second[by_second]).tolist()
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        cost, i, j = heapq.heappop(heap)
        yield by_first[i] * len(b) + by_second[j], -cost
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


class MultiIndex:
    """The inverted lists of one shard."""

    def __init__(self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray):
        self.half = left.shape[1]
        near = nearest_centroid(vectors[:, : self.half], left), nearest_centroid(vectors[:, self.half :], right)
        cells = near[0] * len(right) + near[1]
        self.order = np.argsort(cells, kind="stable")
        self.vectors = vectors[self.order]
        self.starts = np.searchsorted(cells[self.order], np.arange(len(left) * len(right) + 1)).tolist()
        self.left, self.right = left, right
        rounded = np.hstack([left[near[0]], right[near[1]]])
        self.error = float(np.sqrt(np.mean((vectors - rounded) ** 2)))  # per component

    def search(self, query: np.ndarray, neighbours: int, margin: float = MARGIN) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the best entries found, ties with the last one included."""
        ends, floor = [], -math.inf
        held, scores = 0, []
        for cell, score in best_cells(self.left @ query[: self.half], self.right @ query[self.half :]):
            if score < floor:
                break
            a, b = self.starts[cell], self.starts[cell + 1]
            if a < b:
                ends.append(np.arange(a, b))
                held += b - a
                if floor == -math.inf and held >= max(FIRST_ENTRIES, neighbours):
                    scores = self.vectors[np.concatenate(ends)] @ query
                    floor = np.partition(scores, -neighbours)[-neighbours] - margin * self.error * np.linalg.norm(query)
        rows = np.concatenate(ends)
        scores = self.vectors[rows] @ query
        if len(rows) > neighbours:
            best = scores >= np.partition(scores, -neighbours)[-neighbours]
            rows, scores = rows[best], scores[best]
        return self.order[rows], scores


def _each(count: int) -> Column:
    """The row once for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles), without null, zero and non-finite vectors."""
    values = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return values.where(finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, margin: float = MARGIN) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each query the vectors of largest inner product.

    Both tables have vec_id and embedding, with vectors of one length; other columns are
    ignored. A query's own vec_id is left out, and ties go to the smaller vec_id. Null and
    zero vectors, and those with null or non-finite components, take no part. The search is
    approximate; an infinite ``margin`` makes it exact. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = _usable(vectors).withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= neighbours + 1)
    entries = saved(smallest.groupBy("embedding").agg(F.collect_list("vec_id").alias("vec_ids")), "distinct-vectors")
    asked = saved(_usable(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")), "vector-queries")
    total, questions = entries.count(), asked.count()
    if not total or not questions:
        return spark.createDataFrame([], result)

    share = min(1.0, SAMPLE_VECTORS / total)
    rows = (entries.sample(share, seed=3) if share < 1 else entries).select("embedding").limit(SAMPLE_VECTORS).collect()
    sample = np.array([row[0] for row in rows])
    half = max(1, sample.shape[1] // 2)
    left, right = fit_centroids(sample[:, :half], CENTROIDS), fit_centroids(sample[:, half:], CENTROIDS)

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            index, ids = MultiIndex(np.stack(shard["embedding"]), left, right), shard["vec_ids"].to_numpy()
            for query_id, query in zip(block["query_id"], block["query"]):
                # One more than asked for, as the query may find itself.
                for row, score in zip(*index.search(query, neighbours + 1, margin)):
                    found.append((query_id, ids[row], score))
        return pd.DataFrame(found, columns=["query_id", "vec_ids", "score"])

    shards, blocks = -(-total // SHARD_ENTRIES), -(-questions // BLOCK_QUERIES)
    index = entries.select("embedding", "vec_ids", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), _each(blocks).alias("block"))
    asked = asked.select("query_id", "query", _each(shards).alias("shard"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    scored = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_ids array<long>, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.select("query_id", F.explode("vec_ids").alias("vec_id"), "score").where("vec_id <> query_id").withColumn(
        "rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every 20th vector among all ``embeddings``."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
