"""Whitening of embeddings: uncorrelated components of unit variance.

Embeddings repeat, so the covariance is fitted on distinct vectors weighted by how often each
occurs. Every task centres its vectors and multiplies them as one weighted matrix product; Spark
adds up the small results. Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.common import join_on_hot_keys, stored
from stayscope.session import ship_package

#: Steps of a vector entry that are told apart, and what keeps the whole numbers positive.
STEPS, OFFSET = 64, 1_000_000
#: Components with less than this share of the greatest variance are rounding noise.
NOISE = 1e-12


class Whitener(NamedTuple):
    """``(x * n - sums) / n @ directions`` has the identity as its covariance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def whole_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x): entries as whole steps. Vectors that are null, empty or hold null or
    non-finite entries are left out; null ids and repeated rows stay."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c * STEPS) + OFFSET)
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("x"), finite.alias("finite"))
    return rows.where(F.col("finite") & (F.size("x") > 0)).select("vec_id", "x")


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _summed(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all batches of ``table``: one small array per task, added up by Spark."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["cell", "value"])

    cells = table.mapInArrow(parts, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in cells.orderBy("cell").collect()])


def _sums(batch: pa.RecordBatch) -> np.ndarray:
    x = _matrix(batch.column("x"), batch.num_rows)
    return batch.column("weight").to_numpy() @ x


def _products(batch: pa.RecordBatch, column: str, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    rows = centre(_matrix(batch.column(column), batch.num_rows))
    return (rows * batch.column("weight").to_numpy()[:, None]).T @ rows


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; the difference is taken in whole numbers, so nothing cancels."""
    return (x * n - sums) / n


def fit_whitener(distinct: DataFrame, components: int) -> Whitener:
    """Fit on vectors ``x`` that count ``weight`` times each.

    Only sums per dimension and the covariance reach the driver: their size depends on the
    number of dimensions alone.
    """
    n = distinct.agg(F.sum("weight")).first()[0]
    sums = _summed(distinct, _sums, "long")
    centre = partial(_centred, n=n, sums=sums)
    covariance = _summed(distinct, partial(_products, column="x", centre=centre), "double").reshape(
        len(sums), -1) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > NOISE * values[-1]]
    return Whitener(n, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def _whiten(batches: Iterator[pa.RecordBatch], fitted: Whitener) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _matrix(batch.column("x"), batch.num_rows)
        apart = x * fitted.n - fitted.sums
        # Squares of large tables outgrow 64 bits on the way; Python's whole numbers do not.
        exact = apart if np.abs(apart).max(initial=0) ** 2 * x.shape[1] < 2.0 ** 62 else apart.astype(object)
        white = apart / fitted.n @ fitted.directions
        yield pa.RecordBatch.from_arrays(
            [batch.column("x"), batch.column("copies"), batch.column("weight"),
             pa.array([str(d) for d in (exact * exact).sum(axis=1)]), pa.array(list(white), pa.list_(pa.float64()))],
            names=["x", "copies", "weight", "deviation", "white"])


def whiten_embeddings(table: DataFrame, components: int = 32, once: bool = False, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for every usable row.

    ``whitened`` holds the vector's value on each component, the one of greatest variance first;
    ``explained`` their shares of the total variance. There are at most ``components``, and only
    such with any variance. ``n`` is the number of vectors fitted on; with ``once``, equal vectors
    count once. ``deviation`` is the squared distance of ``n`` times the vector from the sum of
    all, null beyond 64 bits. ``identity_error`` says how far the covariance of all whitened
    vectors is from the identity, at most. Rows with null, empty, non-finite vectors or of another
    length than the most frequent one are left out; if none are left, or all vectors are equal,
    the result has no components. Repeated rows come back repeated; other columns are ignored.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = stored(whole_vectors(table, id_col, vector_col), "whole-vectors")
    length = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if length is None:
        return spark.createDataFrame([], "vec_id long, n long, deviation long, whitened array<double>,"
                                         " explained array<double>, identity_error double")
    rows = rows.where(F.size("x") == length["dims"])
    copies = F.count("*").alias("copies")
    distinct = stored(rows.groupBy("x").agg(copies).withColumn(
        "weight", F.lit(1).cast("long") if once else F.col("copies")), "distinct-vectors")
    fitted = fit_whitener(distinct, components)
    white = stored(distinct.mapInArrow(
        partial(_whiten, fitted=fitted),
        "x array<long>, copies long, weight long, deviation string, white array<double>"), "white-vectors")
    error = None
    if len(fitted.explained):
        spread = _summed(white, partial(_products, column="white", centre=np.asarray), "double") / fitted.n
        error = float(np.abs(spread.reshape(len(fitted.explained), -1) - np.eye(len(fitted.explained))).max())
    return join_on_hot_keys(rows, white, ["x"], "copies").select(
        "vec_id", F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        F.col("white").alias("whitened"), F.lit(fitted.explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
