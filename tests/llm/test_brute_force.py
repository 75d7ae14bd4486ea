"""Operators against plain versions that look at one text or conversation at a time."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from stayscope.llm.chat import chat_digests
from stayscope.llm.neighbours import CellTree, chi_square_quantile, stable_directions
from stayscope.llm.quality_rules import judge_quality


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    dup_lines = sum(x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated), failed)


def test_quality_statistics_equal_a_count_by_hand(spark):
    rng = np.random.default_rng(21)
    tokens = ["a", "b", "the", "É", "🙂", "x#", "<&>", " ", "$%|*", "word"]
    gaps = [" ", " ", "  ", "\t", "\n", "\r\n", "\n\n", "\x0b", " \x0c"]
    texts = [None, "", " \n\t", "a", "a b", "a a a", "a a a a", "\n".join(["same line here"] * 30), "a b c " * 40]
    for size in rng.integers(1, 140, 60):
        pool = [*tokens, *(f"w{i}" for i in range(rng.integers(1, 90)))]
        texts.append("".join(rng.choice(pool) + rng.choice(gaps) for _ in range(size)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in judge_quality(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}
    assert len({v[-1] for v in got.values()}) == 2


def test_formatted_chats_read_back_exactly(spark):
    # Made-up conversations, full of the strings that mark turns.
    rng = np.random.default_rng(22)
    parts = ["<|im_end|>", "<|im_start|>", "<|", "|>", "\\", "\n", "assistant", " ", "im_end", "🙂", "ok"]
    chats = {c: [(str(rng.choice(["user", "assistant", "system"])), "".join(rng.choice(parts, rng.integers(0, 9))))
                 for _ in range(rng.integers(1, 7))] for c in range(60)}
    rows = [(c, t, role, text or None) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    order = rng.permutation(len(rows))
    table = spark.createDataFrame([rows[i] for i in order], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"])
           for r in chat_digests(table).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for c, turns in chats.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        expected[c] = (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned))
    assert got == expected
    assert chat_digests(table.limit(0)).count() == 0


def test_few_vectors_are_compared_exactly():
    rng = np.random.default_rng(23)
    vectors = rng.standard_normal((8000, 64)) + 2 * rng.standard_normal((20, 64))[rng.integers(0, 20, 8000)]
    directions = stable_directions(64, 32, 1)
    assert np.allclose(directions.T @ directions, 64 * np.eye(32))
    tree = CellTree(np.arange(8000), vectors.astype(np.float32), directions)
    quantile, hits = chi_square_quantile(0.9, 32), 0
    for i in range(40):
        found = tree.search(i, tree.vectors[i], tree.projected[i], 10, float("inf"), quantile)
        apart = np.linalg.norm(tree.vectors - tree.vectors[i], axis=1)
        apart[i] = np.inf
        hits += len({j for _, j in found} & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 0.9 * 400 and tree.verified < 0.2 * 40 * 8000
    assert stable_directions(3, 32, 1).shape == (3, 3)
