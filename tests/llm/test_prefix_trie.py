"""The conversation trie against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stayscope.llm import prefix_trie as module
from stayscope.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    found = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows(conversations):
    return [(i, n, role, text, "clash") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]


def random_conversations(count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    return {i: [(rng.choice(["user", ""]), rng.choice(["a", "é\U0001f600", ""])) for _ in range(rng.randint(0, 5))]
            for i in rng.sample(range(10 * count), count)}


@pytest.mark.parametrize("small_groups", [False, True])
def test_equals_a_trie_in_memory(spark, monkeypatch, small_groups):
    if small_groups:
        for name, value in (("BRANCH_GROUPS", 2), ("BLOCK_ARCS", 7)):
            monkeypatch.setattr(module, name, value)
    given = random_conversations(120, 4)
    # One long conversation, a hub of many different beginnings, and many equal conversations.
    given |= {5000: [("user", str(i)) for i in range(150)]}
    given |= {6000 + i: [("user", f"own {i}")] for i in range(60)} | {7000 + i: [("user", "same")] * 3 for i in range(90)}
    ids = spark.createDataFrame([(i,) for i in given] + [(None,)], "conv_id long")
    shuffled = rows(given)
    random.Random(1).shuffle(shuffled)
    got = prefix_trie(spark.createDataFrame([*shuffled, (None, 0, "user", "lost", "")], TURNS), ids).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == trie(given)


def test_odd_turns(spark):
    odd = [(1, None, "user", "first", ""), (1, 0, None, None, ""), (2, 5, "user", "first", ""), (2, 9, "", "", ""),
           (2, 9, "", "", "")]
    got = {(r["conv_id"], r["depth"]): r for r in prefix_trie(spark.createDataFrame(odd, TURNS)).collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (2, 3)}
    assert got[1, 0]["saved_tokens"] == 5 and got[1, 2]["n_children"] == 1
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
