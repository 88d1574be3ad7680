"""Hard negatives for contrastive training, found by exact search in score windows.

Vectors are indexed in a multiway tree of hyperplanes. Each node has a few
split points, every vector belongs to the nearest one, and the node stores how
near and how far the vectors of each subtree lie from every split point. A
search asks for inner products within a window, which is a ring of distances
around the query, and leaves out the subtrees whose stored ranges no point of
the ring can meet. Leaves compare whole numbers exactly.

The topmost split is made for the whole table, so that Spark sends a query only
to the cells that its ring reaches; below it every block has a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeed.llm.sampling import hashed_sample
from recfeed.llm.shared import written

#: Cells of the topmost split, and the rows that it is fitted on and that first bounds on scores come from.
CELLS, SAMPLE = 32, 4096
#: Vectors and queries that one search holds.
BLOCK, QUERY_BLOCK = 8192, 4096
LEAF, SPLITS = 256, 8
LOWEST, HIGHEST = -(1 << 62), 1 << 62

QUERY = "anchor_id long, positive_id long, vector array<long>, label long, lowest long, highest long"


def matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, shorter ones filled up with zeros."""
    column = rows.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(sizes), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return filled


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held within +-2**62."""
    size = np.abs(left).max(initial=0).astype(float) * np.abs(right).max(initial=0).astype(float) * max(1, left.shape[1])
    if size < 1 << 53:
        return np.rint(left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return np.clip(left.astype(object) @ right.T.astype(object), LOWEST, HIGHEST).astype(np.int64)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    return np.sqrt(np.maximum(squares, 0))


def split_points(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each the farthest from those before it; the origin if there are none."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    chosen = points[:1]
    nearest = distances(points, chosen)[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen = np.concatenate([chosen, points[[nearest.argmax()]]])
        nearest = np.minimum(nearest, distances(points, chosen[-1:])[:, 0])
    return chosen


@dataclass
class Split:
    """Split points, and the least and greatest distance of every cell's vectors from each: [point, cell]."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def reached(self, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """For each query and cell, whether the cell may hold a vector in the query's ring."""
        away = distances(queries, self.points)[:, :, None]
        inner, outer = inner[:, None, None], outer[:, None, None]
        return ((self.low <= away + outer) & (self.high >= np.maximum(away - outer, inner - away))).all(axis=1)


def ranges(away: np.ndarray, cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance from every split point per cell; an empty cell has none."""
    low, high = np.full((away.shape[1], cells), np.inf), np.full((away.shape[1], cells), -np.inf)
    for c in np.unique(cell):
        low[:, c], high[:, c] = away[cell == c].min(0), away[cell == c].max(0)
    return low, high


@dataclass
class Node:
    rows: np.ndarray
    split: Split | None = None
    children: list[Node] = field(default_factory=list)


def tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A node is split unless it is small or nearly all its points would stay together."""
    if len(rows) > LEAF:
        chosen = split_points(points[rows[:: -(-len(rows) // LEAF)]], SPLITS)
        away = distances(points[rows], chosen)
        nearest = away.argmin(1)
        if np.bincount(nearest).max() < 0.8 * len(rows):
            children = [tree(points, rows[nearest == c]) for c in range(len(chosen))]
            return Node(rows, Split(chosen, *ranges(away, nearest, len(chosen))), children)
    return Node(rows)


@dataclass
class Space:
    """Length and greatest norm of the table's vectors.

    A vector gets one more component that brings it to the greatest norm, and a
    query a zero. Then the distance between them falls as their product rises.
    """

    width: int
    norm: float

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors.astype(float) ** 2).sum(1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def ring(self, queries: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances between which vectors with scores from ``lowest`` to ``highest`` lie, with room for rounding."""
        squares = (queries.astype(float) ** 2).sum(1) + self.norm**2
        room = 1e-6 * (np.sqrt(squares) + 1)
        return np.sqrt(np.maximum(squares - 2.0 * highest, 0)) - room, np.sqrt(np.maximum(squares - 2.0 * lowest, 0)) + room


class Search:
    """The best ``k`` vectors of every query in its window, so far: query, row and score."""

    def __init__(self, space: Space, queries: pa.Table | pa.RecordBatch, candidates: pa.Table, k: int, same_label: bool) -> None:
        """``candidates`` ascend by id, so that a smaller row is a smaller id."""
        self.space, self.k, self.same_label = space, k, same_label
        self.queries, self.vectors = matrix(queries, space.width), matrix(candidates, space.width)
        self.anchors, self.labels, self.lowest, self.highest = (queries.column(c).to_numpy(zero_copy_only=False).copy() for c in ("anchor_id", "label", "lowest", "highest"))
        self.ids, self.candidate_labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
        self.found = np.zeros((3, 0), np.int64)

    def descend(self, node: Node, active: np.ndarray) -> None:
        if node.split is None:
            step = max(1, (1 << 21) // max(1, len(active)))
            for at in range(0, len(node.rows), step):
                self.compare(active, node.rows[at : at + step])
            return
        reached = self.reached(node.split, active)
        for c, child in enumerate(node.children):
            if reached[:, c].any():
                self.descend(child, active[reached[:, c]])

    def reached(self, split: Split, active: np.ndarray) -> np.ndarray:
        """For each of the active queries and each cell, whether the cell may hold a score in the window."""
        queries = self.queries[active].astype(float)
        inner, outer = self.space.ring(queries, self.lowest[active], self.highest[active])
        return split.reached(np.pad(queries, ((0, 0), (0, 1))), inner, outer)

    def compare(self, active: np.ndarray, rows: np.ndarray) -> None:
        """Score every row, keep the best, and raise the windows' lower ends to the worst score that still counts."""
        scores = products(self.queries[active], self.vectors[rows])
        fits = (scores >= self.lowest[active, None]) & (scores <= self.highest[active, None])
        fits &= (self.labels[active, None] == self.candidate_labels[rows]) == self.same_label
        fits &= self.anchors[active, None] != self.ids[rows]
        query, row = np.nonzero(fits)
        if not len(query):
            return
        query, row, score = np.concatenate([self.found, [active[query], rows[row], scores[query, row]]], axis=1)
        order = np.lexsort((row, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        self.found = np.stack([query, row, score])[:, order[rank < self.k]]
        last = order[rank == self.k - 1]
        self.lowest[query[last]] = score[last]


def search_block(space: Space, queries: pa.Table, candidates: pa.Table, k: int, same_label: bool) -> pa.Table:
    """Each query's best vectors in one block."""
    candidates = candidates.sort_by("vec_id")
    search = Search(space, queries, candidates, k, same_label)
    if queries.num_rows and candidates.num_rows:
        search.descend(tree(space.placed(search.vectors), np.arange(candidates.num_rows)), np.arange(queries.num_rows))
    query, row, score = search.found
    keys = queries.select(["anchor_id", "positive_id"]).take(pa.array(query))
    return keys.append_column("vec_id", pa.array(search.ids[row])).append_column("score", pa.array(score))


class LabelledVectors:
    """A table of labelled vectors, dealt into cells for searches.

    ``vectors`` has vec_id, label and vector, an array of whole numbers.
    """

    def __init__(self, vectors: DataFrame) -> None:
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        size = vectors.agg(F.max(F.size("vector")), F.max(squares)).first()
        self.space = space = Space(size[0] or 0, float(size[1] or 0) ** 0.5)
        self.sample = hashed_sample(vectors, "vec_id", SAMPLE).toArrow().sort_by("vec_id")
        points = split_points(space.placed(matrix(self.sample, space.width)), CELLS)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    away = distances(space.placed(matrix(batch, space.width)), points)
                    added = [pa.array(away.argmin(1)), pa.array(list(away))]
                    yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cell", "away"])

        placed = written(vectors.select("vec_id", "label", "vector").mapInArrow(assign, "vec_id long, label long, vector array<long>, cell long, away array<double>"), "labelled-vectors")
        bounds = [f(F.get("away", F.lit(i))) for f in (F.min, F.max) for i in range(len(points))]
        self.low, self.high = np.full((2, len(points), len(points)), np.inf) * np.array([1, -1])[:, None, None]
        self.parts = np.ones(len(points), np.int64)
        for cell, rows, *ends in placed.groupBy("cell").agg(F.count("*"), *bounds).collect():
            self.low[:, cell], self.high[:, cell] = np.reshape(ends, (2, -1))
            self.parts[cell] = -(-rows // BLOCK)
        self.split = Split(points, self.low, self.high)
        self.rows = placed.select("vec_id", "label", "vector", "cell", self.part("vec_id", F.get(F.lit(self.parts.tolist()), F.col("cell").cast("int"))).alias("part"))

    @staticmethod
    def part(key: str, parts: Column) -> Column:
        return F.pmod(F.xxhash64(key), parts)

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` highest scores of each query: anchor_id, positive_id, rank, vec_id, score.

        Queries have the columns of ``QUERY``. Scores lie between ``lowest`` and
        ``highest``; ties go to the smaller id.
        """
        space, split, sample, parts = self.space, self.split, self.sample, self.parts

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Send queries to the cells that may hold a score as good as the k-th best in the sample."""
            for whole in batches:
                for at in range(0, whole.num_rows, 512):
                    batch = whole.slice(at, 512)
                    search = Search(space, batch, sample, k, same_label)
                    search.compare(np.arange(batch.num_rows), np.arange(sample.num_rows))
                    query, cell = np.nonzero(search.reached(split, np.arange(batch.num_rows)))
                    query, cell = np.repeat(query, parts[cell]), np.repeat(cell, parts[cell])
                    part = np.arange(len(cell)) - np.searchsorted(query * len(parts) + cell, query * len(parts) + cell)
                    raised = batch.set_column(batch.schema.get_field_index("lowest"), "lowest", pa.array(search.lowest)).take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([*raised.columns, pa.array(cell), pa.array(part)], names=[*raised.schema.names, "cell", "part"])

        columns = [c.split()[0] for c in QUERY.split(", ")]
        blocks = max(1, -(-queries.count() // QUERY_BLOCK))
        place = ["block", "cell", "part"]
        routed = written(queries.select(columns).mapInArrow(route, f"{QUERY}, cell long, part long").withColumn("block", self.part("anchor_id", F.lit(blocks))), "routed-queries")
        asked = self.rows.join(written(routed.select(place).distinct(), "asked-blocks"), ["cell", "part"])
        search = lambda left, right: search_block(space, left, right, k, same_label)
        found = routed.groupBy(place).cogroup(asked.groupBy(place)).applyInArrow(search, "anchor_id long, positive_id long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("anchor_id", "positive_id", "rank", "vec_id", "score")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Other labels' vectors that score nearly as high as an anchor's own best matches.

    ``vectors`` has vec_id, label and vector, an array of whole numbers, and
    ``anchors`` the vec_id of those to search for. An anchor's positives are the
    highest inner products with its own label. For each of them the highest
    products with other labels are returned that are between the two shares of
    the positive's score: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score. Ties go to the smaller id.

    Rows with a null id, label or vector, or a null within one, take no part. Of
    a repeated id the smallest label and vector count. Shorter vectors are
    filled up with zeros. Scores beyond 2**62 count as that.
    """
    whole = vectors.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    least = whole.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("least"))
    rows = written(least.select("vec_id", "least.*"), "vectors")
    index = LabelledVectors(rows)
    asked = rows.join(anchors.select("vec_id"), "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id")
    ends = F.lit(LOWEST).alias("lowest"), F.lit(HIGHEST).alias("highest")
    own = written(index.best(asked.select("anchor_id", F.lit(None).cast("long").alias("positive_id"), "vector", "label", *ends), positives, True), "positives")
    score = F.col("score").cast("decimal(20,0)")
    from_share, to_share = (score * share for share in percent)
    windows = own.select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(from_share / 100).cast("long").alias("lowest"),
        F.floor(to_share / 100).cast("long").alias("highest"),
    )
    found = index.best(windows.where("lowest <= highest").join(asked, "anchor_id"), negatives, False)
    scored = found.join(windows.select("anchor_id", "positive_id", "positive_score"), ["anchor_id", "positive_id"])
    return scored.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256; every seventh row counts for the next label."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
