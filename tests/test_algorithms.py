"""Queries without SQL, checked against brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import duckdb
import regex
import pytest
from stayscope.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    hub = [("hub", f"leaf{i:03d}") for i in range(200)]
    df = spark.createDataFrame(chain + hub + [("x", "x")], "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {k: v for k, v in _union_find(chain + hub).items()}
