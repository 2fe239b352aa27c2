"""Approximate nearest neighbours by stable random projections and kd-trees.

Unit vectors are projected onto a few random directions drawn from a normal distribution. The
squared distance of two projections, over that of the vectors, then follows a chi-square law.
So projected neighbours are checked in order of their distance, and the search of a query
stops when a vector nearer than those already found would hardly ever lie so far out.

A coarse kd-tree splits the projected space into cells that fit one task; each cell has a
kd-tree of its own. A query is answered in its own cell first, and then only in the cells
that reach into the distance at which the test holds.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import stored

DIRECTIONS = 8
SURE = 0.98  # chance that a vector as near as the last one found lies inside the stopping distance
CELL_ROWS = 16_384
LEAF_ROWS = 512
SAMPLE_ROWS = 50_000  # projected vectors that the coarse tree is built on, at most


def chi_square_quantile(p: float, freedom: int) -> float:
    """Quantile of the chi-square law for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        tail = sum(math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1)) for k in range(freedom // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


class Tree:
    """A kd-tree of median splits, down to parts of ``leaf`` points. Equal points may share a larger leaf."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.nodes: list[tuple] = []  # (axis, cut, left, right), or (-1, leaf number, rows)
        self.leaves = 0
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []  # of the leaves
        bound = np.full(points.shape[1], np.inf)
        self._split(points, np.arange(len(points)), leaf, -bound, bound)

    def _split(self, points: np.ndarray, rows: np.ndarray, leaf: int, low: np.ndarray, high: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        if len(rows) > leaf:
            held = points[rows]
            axis = int(np.argmax(held.max(0) - held.min(0)))
            cut = float(np.median(held[:, axis]))
            left = held[:, axis] < cut
            if left.any():
                above, below = low.copy(), high.copy()
                below[axis] = above[axis] = cut
                self.nodes[at] = (axis, cut, self._split(points, rows[left], leaf, low, below), self._split(points, rows[~left], leaf, above, high))
                return at
        self.nodes[at] = (-1, self.leaves, rows)
        self.leaves += 1
        self.boxes.append((low, high))
        return at

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls in."""
        out = np.zeros(len(points), np.int32)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            axis, cut, *rest = self.nodes[node]
            if axis < 0:
                out[rows] = cut
            else:
                left = points[rows, axis] < cut
                todo += [(rest[0], rows[left]), (rest[1], rows[~left])]
        return out

    def nearby(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Leaves in order of their squared distance from a point."""
        heap = [(0.0, 0, np.zeros(len(point)))]
        while heap:
            distance, node, gaps = heapq.heappop(heap)
            axis, cut, *rest = self.nodes[node]
            if axis < 0:
                yield distance, rest[0]
                continue
            gap = point[axis] - cut
            near, far = rest if gap < 0 else rest[::-1]
            heapq.heappush(heap, (distance, near, gaps))
            wider = gaps.copy()
            wider[axis] = max(abs(gap), wider[axis])
            heapq.heappush(heap, (float(wider @ wider), far, wider))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _project(vectors: np.ndarray) -> np.ndarray:
    """Projections of the vectors' directions, rounded so that equal vectors meet whatever batch they are in."""
    unit = vectors / np.sqrt((vectors * vectors).sum(1))[:, None]
    directions = np.random.default_rng(23).standard_normal((vectors.shape[1], DIRECTIONS))
    return np.round(unit @ directions, 9)


def _placed(tree: Tree | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _project(_matrix(batch.column("vector")))
                cell = tree.place(points) if tree else np.zeros(len(points), np.int32)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), DIRECTIONS).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, flat, pa.array(cell)], names=[*batch.schema.names, "point", "cell"])

    return run


def _search(k: int, schema: pa.Schema):
    stop = chi_square_quantile(SURE, DIRECTIONS)

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(rows) and len(queries):
            vectors, points = (_matrix(rows.column(c).combine_chunks()) for c in ("vector", "point"))
            norms = np.sqrt((vectors * vectors).sum(1))
            ids = rows.column("id").to_numpy()
            tree = Tree(points, LEAF_ROWS)
            wanted, places = (_matrix(queries.column(c).combine_chunks()) for c in ("vector", "point"))
            known = queries.column("known").to_numpy(zero_copy_only=False)
            for query, vector, place, least in zip(queries.column("id").to_pylist(), wanted, places, known, strict=True):
                norm = np.sqrt((vector * vector).sum())
                best = (np.zeros(0), np.zeros(0, ids.dtype))
                for distance, leaf in tree.nearby(place):
                    # The squared distance of unit vectors is 2 - 2 * cosine.
                    if distance > stop * (2 - 2 * least):
                        break
                    leaf = leaf[ids[leaf] != query]
                    scores = np.concatenate([best[0], (vectors[leaf] * vector).sum(1) / (norms[leaf] * norm)])
                    found = np.concatenate([best[1], ids[leaf]])
                    order = np.lexsort((found, -scores))[:k]
                    best = scores[order], found[order]
                    if len(order) == k:
                        least = max(least, float(best[0][-1]))
                out[0].extend([query] * len(best[0]))
                out[1].extend(best[1].tolist())
                out[2].extend(best[0].tolist())
        return pa.table([pa.array(c, t) for c, t in zip(out, schema.types, strict=True)], schema=schema)

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine to each query, other than the query's own row.

    Both tables have an integer id and an array of numbers. Returns ``query_id``, ``rank`` from 1,
    the id and ``score``, the cosine in double precision; ties go to the smaller id. Vectors that
    are null, all zero or hold null or non-finite numbers take no part, nor do those of another
    length than most. Rows that repeat an id count once. With fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null")
        return df.where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")

    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, id long, score double"
    if usual is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    length = F.size("vector") == usual["n"]
    # Of equal vectors, none but the k + 1 of smallest id can be among the nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    rows = stored(rows.where(length).dropDuplicates(["id"]).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place"), "vectors")
    count = rows.count()
    tree = None
    if count > CELL_ROWS:
        sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
        points = _project(_matrix(sample.column(0).combine_chunks()))
        tree = Tree(points, max(2, len(points) * CELL_ROWS // count))
    types = "id long, vector array<double>, point array<double>, cell int"
    rows = stored(rows.mapInArrow(_placed(tree), types), "vectors")
    asked = stored(asked.where(length).mapInArrow(_placed(tree), types).withColumn("known", F.lit(-1.0)), "queries")
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def search(some: DataFrame) -> DataFrame:
        return rows.groupBy("cell").cogroup(some.groupBy("cell")).applyInArrow(_search(k, schema), result)

    found = stored(search(asked), "neighbours")
    if tree:
        last = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(-1.0).alias("known"))
        further = asked.drop("known").join(last.withColumnRenamed("query_id", "id"), "id", "left").fillna({"known": -1.0})
        found = found.union(search(further.mapInArrow(_cells(tree), f"{types}, known double")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _cells(tree: Tree):
    """Send each query to the other cells that its stopping distance reaches."""
    stop = chi_square_quantile(SURE, DIRECTIONS)
    low, high = (np.array(x) for x in zip(*tree.boxes, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            known, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("known", "cell"))
            for i, point in enumerate(_matrix(batch.column("point"))):
                gaps = np.maximum(np.maximum(low - point, point - high), 0)
                cells = np.flatnonzero((gaps * gaps).sum(1) <= stop * (2 - 2 * known[i]))
                cells = cells[cells != own[i]]
                if len(cells):
                    row = batch.slice(i, 1).take(pa.array(np.zeros(len(cells), np.int64)))
                    yield row.set_column(row.schema.get_field_index("cell"), "cell", pa.array(cells.astype(np.int32)))

    return run


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
