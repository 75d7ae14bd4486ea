"""No operator loses unique text, and long texts cost no more than their length."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from stayscope.llm import neighbours
from stayscope.llm.html_text import page_blocks
from stayscope.llm.line_dedup import drop_common_lines
from stayscope.llm.quality_rules import judge_quality, keep_good
from stayscope.llm.simhash import drop_near_duplicates

WORDS = "stone water light garden winter letter market window silver harbour music paper forest summer".split()


def prose(seed: int, words: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice([*WORDS, "the", "of", "and"], words))


def test_near_duplicates_go_row_by_row(spark):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(3)), (3, prose(3)), (4, prose(3)), (None, prose(1)),
            (5, prose(5)), (5, prose(6)), (7, prose(2))]
    kept = drop_near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, _id int"))
    assert kept.columns == ["doc_id", "text", "_id"]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(1, prose(1)), (2, prose(2)), (3, prose(3)), (None, prose(1)), (5, prose(5)), (5, prose(6))], key=str)


def brute_dedup(rows):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    return sorted((i, "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3
                                or max(holders[key(x)]) == i)) for i, t in rows)


def test_line_dedup_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    pool = ["", "short", "É" * 20, "A line of more than twenty", " a LINE of more than twenty\t", "x" * 19, "x" * 20, "y" * 30,
            "another quite common line  ", "z\r"]
    rows = [(int(i), None if i == 7 else "\n".join(rng.choice(pool, rng.integers(0, 9)))) for i in rng.integers(0, 25, 40)]
    df = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, n_lines string")
    got = drop_common_lines(df, counts=False)
    assert got.columns == df.columns and {r["n_lines"] for r in got.collect()} == {"own"}
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == brute_dedup(rows)


def test_long_texts_take_time_in_proportion(spark):
    def seconds(lines: int) -> float:
        text = "\n".join(f"line number {i} of a very long text" for i in range(lines))
        df = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
        start = time.monotonic()
        assert drop_common_lines(df).where("n_dropped > 0 and text = ''").count() == 2
        return time.monotonic() - start

    seconds(10)
    assert seconds(64_000) < 4 * seconds(16_000) + 5
    start = time.monotonic()
    assert len(page_blocks("<div>a</b></i></p></span></section>" * 30_000)) == 30_000
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("page,texts", [
    ('<p class=a">One</p><p class="b">Two', ["One", "Two"]), ("<p title=5'>One it's</p>", ["One it's"]),
    ('<p title="a > b">One</p>', ["One"]), ("<p title = 'x>y' class=c>One</p>", ["One"]), ('<p ">One</p>Two', ["One", "Two"])])
def test_stray_quotes_cost_no_text(page, texts):
    # Made-up pages with broken attributes.
    assert [b.text for b in page_blocks(page)] == texts


def test_languages_without_stop_words_are_judged_by_the_other_rules(spark):
    vietnamese = "phòng rất sạch sẽ nhân viên thân thiện bữa sáng ngon gần bãi biển " * 2
    text = " ".join(f"{w}{i}" for i, w in enumerate(vietnamese.split() * 3))
    rows = [(1, text, "vi"), (2, text, "en"), (3, text, None), (4, "a b", "vi"), (5, prose(4, 60), "en-GB")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, lang_col="lang").collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert {r["doc_id"] for r in keep_good(docs).collect()} == {1, 5} and keep_good(docs.drop("lang")).count() == 1


def test_neighbours_over_several_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 300)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 7)
    vectors = np.random.default_rng(2).standard_normal((2000, 12)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, queries_every=20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for i in range(0, 2000, 20):
        apart = np.linalg.norm(vectors.astype(float) - vectors[i].astype(float), axis=1)
        apart[i] = np.inf
        hits += len(set(np.argsort(apart)[:10].tolist()) & set(found[i]))
    assert len(found) == 100 and hits >= 900


def test_pipeline_stages_take_odd_tables(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [(1, prose(1, 80), 5), (1, prose(2, 80), 5), (2, prose(1, 80), 5), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines long")
    for name, stage in corpus_pipeline.STAGES:
        if name in ("line_dedup", "near_duplicates"):
            docs = stage(spark, docs, data_dir)
            assert docs.columns == ["doc_id", "text", "n_lines"] and {r["n_lines"] for r in docs.collect()} == {5}
    assert docs.count() == 3
    assert corpus_pipeline.run(spark, data_dir).count() > 0
