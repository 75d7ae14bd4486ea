"""Secrets in texts: passwords, access keys, tokens and private keys.

All rules are compiled into one deterministic automaton that reads a text once, from its end to
its start. Read backwards, a rule is complete exactly where its match begins, so this one pass
finds every possible start of every rule. Only the matches themselves are then read forwards,
for their longest ends. The result is that of a leftmost-longest search per rule, in time
proportional to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.automaton import Automaton, backwards, compile_patterns, parse
from stayscope.session import ship_package


class Rule(NamedTuple):
    """A kind of secret. Matches of ``pattern`` that ``required`` does not match as a whole are
    dropped after they were found, so nothing inside them counts either."""

    kind: str
    pattern: str
    required: str = ""


_NAMED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]"""

#: Values given to a name like password, cloud access keys, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", _NAMED + "+", _NAMED + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Published formats of further credentials.
FURTHER_RULES = (
    Rule("github", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9\-]+", r"xox[abeprs]-[A-Za-z0-9\-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_\-]+", r"AIza[A-Za-z0-9_\-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"),
    Rule("login", r"://[A-Za-z0-9._\-]+:[A-Za-z0-9._~!$*+=%\-]+@"),
    Rule("private_key", "-----BEGIN ([A-Z0-9]+ )*PRIVATE KEY-----"),
)
RULES = BASE_RULES + FURTHER_RULES

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Scanner(NamedTuple):
    rules: tuple[Rule, ...]
    starts: Automaton
    matches: tuple[Automaton, ...]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The automata of ``rules``: one for the starts of all, one for the ends of each."""
    return Scanner(rules, compile_patterns([backwards(parse(r.pattern)) for r in rules], anywhere=True),
                   tuple(compile_patterns([parse(r.pattern), parse(r.required or r.pattern)], anywhere=False)
                         for r in rules))


def _longest(match: Automaton, data: bytes, start: int) -> tuple[int, bool]:
    """End of the longest match from ``start``, and whether it also meets the requirement."""
    moves, dead, accepting = match.moves, match.dead, match.accepting
    state, end, last = match.start, start, 0
    for at in range(start, len(data)):
        state = moves[state + data[at]]
        if state == dead:
            break
        if state >= accepting:
            end, last = at + 1, state
    return end, 1 in match.labels[last]


def find_spans(text: str | None, scan: Scanner) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then in the order of the rules.

    Positions count code points and ends are exclusive. Per rule, matches do not overlap.
    """
    # One byte per code point; what is not ASCII becomes "?", which no rule contains.
    data = (text or "").encode("ascii", "replace")
    moves, accepting, labels = scan.starts.moves, scan.starts.accepting, scan.starts.labels
    starts: list[list[int]] = [[] for _ in scan.rules]
    state, at = scan.starts.start, len(data)
    for byte in reversed(data):
        at -= 1
        state = moves[state + byte]
        if state >= accepting:
            for label in labels[state]:
                starts[label].append(at)
    found = []
    for order, (rule, match) in enumerate(zip(scan.rules, scan.matches, strict=True)):
        free = 0
        for start in reversed(starts[order]):
            if start >= free:
                free, enough = _longest(match, data, start)
                if enough:
                    found.append((start, order, rule.kind, free))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def mask_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each secret replaced by its kind; overlapping secrets become one."""
    if not spans:
        return text
    parts, free = [], 0
    for kind, start, end in spans:
        if start >= free:
            parts += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    scan = scanner(rules)
    for batch in batches:
        spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t.as_py(), scan)]
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPAN_TYPE)],
                                         names=["doc_id", "secrets"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``: the spans of all secrets in its whole text.

    Null and empty texts have an empty list. Null ids and repeated rows come back as they are.
    Other columns of ``docs`` are ignored, so their names cannot clash.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(partial(_scan, rules=rules), f"doc_id long, secrets {SPANS}")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by its kind, such as ``[assign]``.

    All rows, other columns and null texts stay as they are.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        scan = scanner(rules)
        return pa.array([mask_spans(t.as_py(), find_spans(t.as_py(), scan)) for t in texts], pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))


def listed_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
