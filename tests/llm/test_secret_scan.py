"""The secret scan against Python's own regular expressions, rule by rule."""

from __future__ import annotations

import random
import re

import pytest

from stayscope.llm.automaton import backwards, compile_patterns, parse
from stayscope.llm.secret_scan import RULES, find_secrets, find_spans, mask_secrets, scanner

#: Made up for these tests; none of the values is a real credential.
PARTS = ["password", "PassWD", "secret", "token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "abc", "f00d",
         "0123456789ab", "AKIA", "ABCDEFGH12345678", "é", "\U0001f600", "\n", "-", "x", "ghp_", "a" * 36, "xoxb-",
         "AIza", "eyJ", "eyJh.eyJi.", ".", "://", "@", "u:p", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "deadbeef", "ſecret", "!"]


def searched(text: str) -> list[tuple[str, int, int]]:
    found = []
    for order, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if not rule.required or re.fullmatch(rule.required, match[0], re.ASCII):
                found.append((match.start(), order, rule.kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_every_rule_finds_what_a_search_finds():
    rng, scan, hits = random.Random(5), scanner(RULES), set()
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 25)))
        assert find_spans(text, scan) == searched(text), text
        hits |= {kind for kind, _, _ in searched(text)}
    assert hits == {rule.kind for rule in RULES}


def test_dropped_matches_hide_what_they_contain():
    scan = scanner(RULES)
    assert find_spans("token=token:abcdefgh", scan) == []
    assert find_spans("é token = 'abcdef'", scan) == [("assign", 2, 17)]


@pytest.mark.parametrize("pattern", ["a(b|cd)*e", "(a|ab)(c|bcd)", "a{2,3}b?", r"\x41\-[a-c\]]+"])
def test_automaton_accepts_the_same_texts(pattern):
    whole = re.compile(pattern)
    for tree, turned in ((parse(pattern), False), (backwards(parse(pattern)), True)):
        automaton = compile_patterns([tree], anywhere=False)
        rng = random.Random(1)
        for _ in range(3000):
            text = "".join(rng.choices("abcdeA-]", k=rng.randint(1, 6)))
            state = automaton.start
            for byte in (text[::-1] if turned else text).encode():
                state = automaton.moves[state + byte]
            assert (state >= automaton.accepting) == bool(whole.fullmatch(text)), text


@pytest.mark.parametrize("pattern", ["a.b", "(a", "a)", "^a", "[a"])
def test_what_the_compiler_does_not_know_is_refused(pattern):
    with pytest.raises(ValueError):
        parse(pattern)


def test_odd_rows(spark):
    long = "word " * 200_000
    rows = [(1, None), (2, ""), (None, "password: hunter22"), (4, "password: hunter22"), (4, "password: hunter22"),
            (5, long + "AKIA" + "Z" * 16), (6, "f" * 300_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, secrets string")
    got = [(r["doc_id"], [tuple(s) for s in r["secrets"]]) for r in find_secrets(docs).collect()]
    expected = [("assign", 0, 18)]
    assert sorted(got, key=str) == sorted(
        [(1, []), (2, []), (None, expected), (4, expected), (4, expected),
         (5, [("access", len(long), len(long) + 20)]), (6, [("hex", 0, 300_000)])], key=str)
    masked = {r["doc_id"]: r for r in mask_secrets(docs).collect()}
    assert masked[1]["text"] is None and masked[4]["text"] == "[assign]" and masked[4]["secrets"] == "clash"
    assert masked[5]["text"] == long + "[access]"
    assert find_secrets(docs.limit(0)).count() == 0 and mask_secrets(docs.limit(0)).count() == 0
