"""Whitening against plain numpy on small tables, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from stayscope.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, weight int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 1)
                                  for i, v in vectors], SCHEMA)


def drawn(rows: int, seed: int = 3) -> list[tuple[int, np.ndarray]]:
    rng = np.random.default_rng(seed)
    mixed = rng.standard_normal((rows, 5)) @ rng.standard_normal((5, 5))
    return list(enumerate(mixed.astype(np.float32)))


@pytest.mark.parametrize("once", [False, True])
def test_equals_numpy_with_many_copies(spark, once):
    vectors = drawn(200)
    vectors += [(1000 + i, vectors[7][1]) for i in range(400)] + [(3, vectors[3][1])]
    odd = [(5000, None), (5001, []), (5002, [1, None, 1, 1, 1]), (5003, [1, float("nan"), 1, 1, 1]),
           (5004, [1, float("inf"), 1, 1, 1]), (5005, [1, 2]), (None, [0, 0, 0, 0, 0])]
    got = whiten_embeddings(table(spark, vectors + odd), components=3, once=once).collect()
    kept = [*vectors, (None, np.zeros(5))]
    assert sorted(str(r["vec_id"]) for r in got) == sorted(str(i) for i, _ in kept)
    x = np.array([np.floor(64 * v.astype(np.float64)) + 1_000_000 for _, v in kept]).astype(np.int64)
    fit = np.unique(x, axis=0) if once else x
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    by_id = {i: row for (i, _), row in zip(kept, x, strict=True)}
    signs = None
    for row in got:
        apart = n * by_id[row["vec_id"]] - sums
        assert row["n"] == n and row["deviation"] == int((apart * apart).sum())
        expected = (apart / n @ directions / np.sqrt(values))[::-1][:3]
        if signs is None:
            signs = np.sign(expected) * np.sign(row["whitened"])
        assert np.allclose(row["whitened"], signs * expected, atol=1e-8)
        assert np.allclose(row["explained"], (values / values.sum())[::-1][:3]) and row["identity_error"] < 1e-9


def test_without_variance_there_are_no_components(spark):
    flat = [(i, [0.5, 0.5 * (i % 2)]) for i in range(10)]
    assert {len(r["whitened"]) for r in whiten_embeddings(table(spark, flat)).collect()} == {1}
    same = whiten_embeddings(table(spark, [(1, [1, 2]), (2, [1, 2])])).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(2, 0, []), (2, 0, [])]
    assert whiten_embeddings(table(spark, [(1, None)])).count() == 0
