"""Exact top-k search by inner product with two cover trees.

Queries and candidates are dealt into blocks, and every pair of blocks is one
task's work. There both sides are indexed in a cover tree, and the trees are
descended together. A pair of nodes is left out when the highest score that
their covering radii allow is below the worst k-th score of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
LEAF = 64
RESULT = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Points within ``radius`` of the point ``center``; a leaf has no children."""

    center: int
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray, scale: float | None = None) -> Node:
    """Tree over ``points`` whose first one is the root's center.

    Each level halves the scale: its centers lie farther apart than the scale,
    and cover all points of their node within it.
    """
    distance = np.linalg.norm(vectors[points] - vectors[points[0]], axis=1)
    node = Node(int(points[0]), float(distance.max()), points)
    if len(points) <= LEAF or node.radius == 0:
        return node
    scale = min(node.radius, scale or node.radius) / 2
    while True:
        waiting, groups = points, []
        while len(waiting):
            near = np.linalg.norm(vectors[waiting] - vectors[waiting[0]], axis=1) <= scale
            groups.append(waiting[near])
            waiting = waiting[~near]
        if len(groups) > 1:
            break
        scale /= 2
    alone = [g for g in groups if len(g) <= LEAF // 8]
    node.children = [cover_tree(vectors, g, scale) for g in groups if len(g) > LEAF // 8]
    if alone:
        rest = np.concatenate(alone)
        for part in np.array_split(rest, -(-len(rest) // LEAF)):
            spread = np.linalg.norm(vectors[part] - vectors[part[0]], axis=1)
            node.children.append(Node(int(part[0]), float(spread.max()), part))
    return node


class Search:
    """The best ``k`` candidates of every query so far, as keys that order by score and then by smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> None:
        """``ids`` ascend, so that a smaller position is a smaller id."""
        self.queries, self.candidates, self.k = queries, candidates, k
        self.lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
        self.own = np.searchsorted(ids, query_ids)
        self.own[(self.own == len(ids)) | (ids[np.minimum(self.own, len(ids) - 1)] != query_ids)] = -1
        self.size = len(ids)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).min)

    def bound(self, left: Node, right: Node) -> float:
        """No score between the nodes is higher than this."""
        center = self.queries[left.center] @ self.candidates[right.center]
        one, two = self.lengths[0][left.center], self.lengths[1][right.center]
        return center + left.radius * two + right.radius * one + left.radius * right.radius

    def worst(self, node: Node) -> float:
        return self.best[node.points, 0].min() // self.size

    def descend(self, left: Node, right: Node) -> None:
        if self.bound(left, right) + 0.5 < self.worst(left):
            return
        if not left.children and not right.children:
            self.compare(left.points, right.points)
            return
        pairs = [(a, b) for a in left.children or [left] for b in right.children or [right]]
        for a, b in sorted(pairs, key=lambda pair: -self.bound(*pair)):
            self.descend(a, b)

    def compare(self, rows: np.ndarray, columns: np.ndarray) -> None:
        scores = np.rint(self.queries[rows] @ self.candidates[columns].T).astype(np.int64)
        keys = scores * self.size + (self.size - 1 - columns)
        keys[self.own[rows][:, None] == columns] = np.iinfo(np.int64).min
        both = np.concatenate([self.best[rows], keys], axis=1)
        both = np.partition(both, both.shape[1] - self.k, axis=1)[:, -self.k :]
        both.sort(axis=1)
        self.best[rows] = both

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, candidate and score of all that was found."""
        query, place = np.nonzero(self.best != np.iinfo(np.int64).min)
        keys = self.best[query, place]
        return query, self.size - 1 - keys % self.size, keys // self.size


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of a block's candidates for each query of another."""

    def matrix(rows: pa.Table) -> np.ndarray:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(np.float64).reshape(rows.num_rows, len(flat) // rows.num_rows)

    if not queries.num_rows or not candidates.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
    candidates = candidates.sort_by("vec_id")
    query_ids, ids = queries.column("vec_id").to_numpy(), candidates.column("vec_id").to_numpy()
    search = Search(matrix(queries), query_ids, matrix(candidates), ids, k)
    search.descend(cover_tree(search.queries, np.arange(len(query_ids))), cover_tree(search.candidates, np.arange(len(ids))))
    query, found, score = search.results()
    return pa.table({"query_id": query_ids[query], "vec_id": ids[found], "score": score})


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Ties
    go to the smaller id, and a query does not find its own id. Null vectors, and
    those with a null in them, take no part; of repeated ids the smallest vector
    counts. Only vectors of equal length are compared.
    """

    def usable(rows: DataFrame) -> DataFrame:
        whole = rows.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
        return whole.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))

    def blocks(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    n_left, n_right = blocks(queries, QUERY_BLOCK), blocks(vectors, CANDIDATE_BLOCK)
    left = usable(queries).withColumn("i", F.pmod(F.xxhash64("vec_id"), F.lit(n_left))).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_right - 1).cast("long"))))
    right = usable(vectors).withColumn("j", F.pmod(F.xxhash64("vec_id"), F.lit(n_right))).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_left - 1).cast("long"))))
    place = ["width", "i", "j"]
    found = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInArrow(lambda one, two: search_block(one, two, k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, in steps of 1/64."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = rows.where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = finite.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_scores(vectors, vectors.where("vec_id % 20 = 0"), 20)
