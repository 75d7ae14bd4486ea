"""Approximate nearest neighbours by stable projections (SRS; Sun et al., PVLDB 2014).

Vectors are projected onto a few random directions. For a vector at distance d, the squared
projected distance divided by d^2 follows a chi-square distribution whatever the data, so
projected neighbours can be verified nearest first until that distribution says that a closer
vector is unlikely to be left. The directions are made orthogonal, which narrows the distribution:
the test then finds more than it promises, and fewer vectors pass it in vain.

The projected space is cut into cells by the top of a kd-tree, fitted on a bounded sample; every
vector is in one cell. A query first searches its own cell, which bounds the distance of its
k-th neighbour, and then only the cells that this bound cannot rule out. Within a cell, a
kd-tree of its own hands out projected neighbours in order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.common import stored
from stayscope.session import ship_package

#: Vectors in a cell, about; a task holds one cell at a time.
CELL_ROWS = 16_384
#: Queries that meet a cell in one task; more are searched in further blocks.
QUERIES_AT_ONCE = 4_096
#: Projected vectors that the cells are fitted on, at most.
FIT_ROWS = 20_000
LEAF_ROWS = 256

HIT_SCHEMA = "query_id long, vec_id long, score double"


class Cells(NamedTuple):
    """Top of the kd-tree: axis and split value per inner node in level order."""

    directions: np.ndarray
    axes: np.ndarray
    splits: np.ndarray

    @property
    def depth(self) -> int:
        return (len(self.axes) + 1).bit_length() - 1


def chi_square_quantile(share: float, degrees: int) -> float:
    """Value that a chi-square variable stays below with probability ``share`` (even degrees)."""
    def below(x: float) -> float:
        return 1.0 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1.0
    while below(high) < share:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def stable_directions(dims: int, dimensions: int, seed: int) -> np.ndarray:
    """Random orthogonal directions, as long as Gaussian ones are on average; never more than ``dims``."""
    gaussian = np.random.default_rng(seed).standard_normal((dims, min(dims, dimensions)))
    return np.linalg.qr(gaussian)[0] * math.sqrt(dims)


def _widest(points: np.ndarray) -> int:
    return int(np.argmax(points.max(axis=0) - points.min(axis=0)))


def fit_cells(sample: np.ndarray, directions: np.ndarray, depth: int) -> Cells:
    """Halve the projected sample ``depth`` times, each part along its widest axis."""
    parts, axes, splits = [sample @ directions], [], []
    for _ in range(depth):
        halves = []
        for part in parts:
            axis = _widest(part) if len(part) else 0
            split = float(np.median(part[:, axis])) if len(part) else 0.0
            axes.append(axis)
            splits.append(split)
            halves += [part[part[:, axis] <= split], part[part[:, axis] > split]]
        parts = halves
    return Cells(directions, np.array(axes, int), np.array(splits, float))


def home_cells(cells: Cells, projected: np.ndarray) -> np.ndarray:
    node = np.zeros(len(projected), int)
    for _ in range(cells.depth):
        right = projected[np.arange(len(node)), cells.axes[node]] > cells.splits[node]
        node = 2 * node + 1 + right
    return node - len(cells.axes)


def cells_within(cells: Cells, point: np.ndarray, radius: float) -> list[int]:
    """Cells whose region comes within ``radius`` of a projected point."""
    found, todo = [], [(0, np.zeros(len(point)))]
    while todo:
        node, gaps = todo.pop()
        if node >= len(cells.axes):
            found.append(node - len(cells.axes))
            continue
        axis, over = cells.axes[node], point[cells.axes[node]] - cells.splits[node]
        near, far = (2 * node + 2, 2 * node + 1) if over > 0 else (2 * node + 1, 2 * node + 2)
        todo.append((near, gaps))
        away = gaps.copy()
        away[axis] = max(gaps[axis], abs(over))
        if away @ away <= radius * radius:
            todo.append((far, away))
    return found


class CellTree:
    """kd-tree over the projected vectors of one cell; ``verified`` counts exact distances taken."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.projected = self.vectors @ directions
        self.verified = 0
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        points = self.projected[rows]
        low, high = points.min(axis=0), points.max(axis=0)
        if len(rows) <= LEAF_ROWS:
            return low, high, rows, None
        order = np.argpartition(points[:, _widest(points)], len(rows) // 2)
        half = len(rows) // 2
        return low, high, None, (self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, query_id: int, vector: np.ndarray, projected: np.ndarray, k: int,
               bound: float, quantile: float) -> list[tuple[float, int]]:
        """The k nearest found, ties to smaller ids.

        ``bound`` is a distance within which k neighbours are known from elsewhere. The search ends
        when the next projected neighbour fails the chi-square test for the k-th distance.
        """
        best: list[tuple[float, int]] = []
        reach = bound * bound * quantile
        queue = [(0.0, 0, self.root)]
        count = 1
        while queue:
            least, _, (_, _, rows, children) = heapq.heappop(queue)
            if least > reach:
                break
            if children:
                for child in children:
                    gap = np.maximum(0, np.maximum(child[0] - projected, projected - child[1]))
                    heapq.heappush(queue, (float(gap @ gap), count, child))
                    count += 1
                continue
            away = self.projected[rows] - projected
            rows = rows[np.einsum("ij,ij->i", away, away) <= reach]
            rows = rows[self.ids[rows] != query_id]
            if not len(rows):
                continue
            self.verified += len(rows)
            apart = self.vectors[rows] - vector
            exact = np.sqrt((apart * apart).sum(axis=1))
            best = sorted([*best, *zip(exact.tolist(), self.ids[rows].tolist(), strict=True)])[:k]
            if len(best) == k:
                reach = min(reach, best[-1][0] ** 2 * quantile)
        return best


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, dims)


def _pack(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """Put each vector into its cell and store it as bytes."""
    for batch in batches:
        vectors = np.array(batch.column("vector").to_pylist(), np.float32).reshape(
            batch.num_rows, len(cells.directions))
        home = home_cells(cells, vectors.astype(np.float64) @ cells.directions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(home, pa.int32()), batch.column("vec_id"), pa.array([v.tobytes() for v in vectors], pa.binary())],
            names=["cell", "vec_id", "vector"])


def _route(batches: Iterator[pa.RecordBatch], cells: Cells, quantile: float) -> Iterator[pa.RecordBatch]:
    """One row for each further cell that may hold a nearer neighbour of a query."""
    for batch in batches:
        points = _matrix(batch.column("vector"), len(cells.directions)).astype(np.float64) @ cells.directions
        rows, targets = [], []
        for i, (point, home, bound) in enumerate(zip(
                points, batch.column("cell").to_pylist(), batch.column("bound").to_pylist(), strict=True)):
            others = [c for c in cells_within(cells, point, bound * math.sqrt(quantile)) if c != home]
            rows += [i] * len(others)
            targets += others
        taken = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(targets, pa.int32()), taken.column("vec_id"), taken.column("vector"), taken.column("bound")],
            names=["cell", "vec_id", "vector", "bound"])


def _search_cell(vectors: pa.Table, queries: pa.Table, directions: np.ndarray, k: int,
                 quantile: float) -> pa.Table:
    hits: list[tuple[int, int, float]] = []
    if vectors.num_rows and queries.num_rows:
        dims = len(directions)
        tree = CellTree(vectors.column("vec_id").to_numpy(), _matrix(vectors.column("vector"), dims), directions)
        asked = _matrix(queries.column("vector"), dims).astype(np.float64)
        for query_id, vector, point, bound in zip(
                queries.column("vec_id").to_pylist(), asked, asked @ directions,
                queries.column("bound").to_pylist(), strict=True):
            hits += [(query_id, i, d) for d, i in tree.search(query_id, vector, point, k, bound, quantile)]
    columns = list(zip(*hits, strict=True)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) without null ids and without null, zero or non-finite vectors."""
    vector = F.col(vector_col).cast("array<float>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    checked = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"),
                           finite.alias("finite"), F.exists(vector, lambda x: x != 0).alias("nonzero"))
    return checked.where("vec_id is not null and finite and nonzero").select("vec_id", "vector")


def _top(hits: DataFrame, k: int) -> DataFrame:
    """The k nearest per query, ties to smaller ids; an id counts once."""
    once = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(table: DataFrame, queries_every: int = 100, k: int = 10, dimensions: int = 32,
                       confidence: float = 0.9, seed: int = 11, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query.

    Queries are the rows whose id is divisible by ``queries_every``; all other usable rows are
    candidates. ``score`` is the Euclidean distance in double precision, ties go to smaller
    ids, and a query with fewer candidates gets them all. ``confidence`` is the least
    chance that a true neighbour passes the stopping test. Of equal vectors only the k + 1 smallest ids are
    indexed: no other can be among the k nearest of any query. A row repeated with its id is
    one vector. Vectors of another length than the most frequent one are left out. An empty table gives an empty result.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = stored(usable_vectors(table, id_col, vector_col), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, n_rows = lengths["dims"], lengths["count"]
    rows = rows.where(F.size("vector") == dims)
    directions = stable_directions(dims, dimensions, seed)
    quantile = chi_square_quantile(confidence, 2 * math.ceil(directions.shape[1] / 2))
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, FIT_ROWS / n_rows))
    sample = np.array([r["vector"] for r in rows.where(picked).select("vector").limit(2 * FIT_ROWS).toLocalIterator()],
                      np.float64).reshape(-1, dims)
    cells = fit_cells(sample, directions, max(0, math.ceil(math.log2(n_rows / CELL_ROWS))))

    equal = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.groupBy("vector", "vec_id").agg(F.lit(1).alias("one"))
    indexed = distinct.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    pack = partial(_pack, cells=cells)
    packed = "cell int, vec_id long, vector binary"
    index = stored(indexed.select("vec_id", "vector").mapInArrow(pack, packed), "vector-index")
    queries = stored(rows.where(F.col("vec_id") % queries_every == 0).distinct().mapInArrow(pack, packed),
                     "vector-queries")

    def search(asked: DataFrame) -> DataFrame:
        # Only a cell that many queries ask is read more than once; there is one row per cell.
        blocks = F.broadcast(stored(asked.groupBy("cell").agg(
            F.ceil(F.count("*") / QUERIES_AT_ONCE).cast("int").alias("blocks")), "cell-blocks"))
        in_blocks = index.join(blocks, "cell").select(
            "cell", "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        spread = asked.join(blocks, "cell").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")

        def cell(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_cell(vectors, queries, directions, k, quantile)

        return in_blocks.groupBy("cell", "block").cogroup(spread.groupBy("cell", "block")).applyInArrow(
            cell, HIT_SCHEMA)

    first = stored(search(queries.withColumn("bound", F.lit(float("inf")))), "near-hits")
    found = first.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("last"))
    bounded = queries.join(found, queries["vec_id"] == found["query_id"], "left").select(
        "cell", "vec_id", "vector", F.when(F.col("n") >= k, F.col("last")).otherwise(float("inf")).alias("bound"))
    further = stored(bounded.mapInArrow(partial(_route, cells=cells, quantile=quantile), packed + ", bound double"),
                     "further-queries")
    return _top(first.unionByName(search(further)), k).select("query_id", "rank", "vec_id", "score")
