"""Regular expressions over bytes, compiled together into one table-driven automaton.

Patterns become a nondeterministic automaton, subset construction makes it deterministic and
minimisation merges states that no input tells apart. What is left is one flat array: the next
state is ``moves[state + byte]``, whatever the number of patterns.

Patterns know literals, ``[...]`` classes, groups, ``|``, ``? * + {m} {m,} {m,n}``, ``\\xHH`` and
escaped characters; a leading ``(?i)`` admits ASCII letters in either case.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

#: A pattern as a tree: ("set", bytes), ("cat", parts), ("alt", parts) or ("rep", part, least, most).
Node = tuple

_COUNT = re.compile(r"\{(\d+)(,?)(\d*)\}")
_SIMPLE_COUNTS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class Automaton(NamedTuple):
    """States are offsets into ``moves``; those from ``accepting`` on recognise ``labels[state]``."""

    moves: list[int]
    start: int
    dead: int
    accepting: int
    labels: dict[int, tuple[int, ...]]


class _Reader:
    def __init__(self, pattern: str):
        self.fold = pattern.startswith("(?i)")
        self.text, self.at = pattern, 4 if self.fold else 0

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        if self.at >= len(self.text):
            raise ValueError(f"pattern ends too early: {self.text}")
        self.at += 1
        return self.text[self.at - 1]

    def either(self) -> Node:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else ("alt", parts)

    def sequence(self) -> Node:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.counted(self.atom()))
        return ("cat", parts)

    def counted(self, part: Node) -> Node:
        if self.peek() in ("?", "*", "+"):
            return ("rep", part, *_SIMPLE_COUNTS[self.take()])
        if count := _COUNT.match(self.text, self.at):
            self.at = count.end()
            least = int(count[1])
            return ("rep", part, least, int(count[3]) if count[3] else None if count[2] else least)
        return part

    def atom(self) -> Node:
        sign = self.take()
        if sign == "(":
            inner = self.either()
            if self.take() != ")":
                raise ValueError(f"unclosed group: {self.text}")
            return inner
        if sign == "[":
            return self.char_class()
        if sign in ".^$":
            raise ValueError(f"not supported: {sign} in {self.text}")
        return self.bytes_of([self.escaped() if sign == "\\" else ord(sign)])

    def escaped(self) -> int:
        sign = self.take()
        return int(self.take() + self.take(), 16) if sign == "x" else ord(sign)

    def char_class(self) -> Node:
        members: list[int] = []
        while (sign := self.take()) != "]":
            first = self.escaped() if sign == "\\" else ord(sign)
            last = first
            if self.peek() == "-" and self.text[self.at + 1:self.at + 2] != "]":
                self.take()
                sign = self.take()
                last = self.escaped() if sign == "\\" else ord(sign)
            members += range(first, last + 1)
        return self.bytes_of(members)

    def bytes_of(self, members: Iterable[int]) -> Node:
        found = frozenset(members)
        if self.fold:
            found |= {ord(chr(b).swapcase()) for b in found if b < 128}
        return ("set", found)


def parse(pattern: str) -> Node:
    reader = _Reader(pattern)
    tree = reader.either()
    if reader.peek():
        raise ValueError(f"unexpected ) in {pattern}")
    return tree


def backwards(node: Node) -> Node:
    """The pattern of the same texts read from their ends."""
    kind, *rest = node
    if kind == "set":
        return node
    if kind == "rep":
        return ("rep", backwards(rest[0]), *rest[1:])
    parts = [backwards(part) for part in rest[0]]
    return (kind, parts[::-1] if kind == "cat" else parts)


class _Graph:
    """The nondeterministic automaton: free steps and steps on a set of bytes."""

    def __init__(self):
        self.free: list[set[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def new(self) -> int:
        self.free.append(set())
        self.steps.append([])
        return len(self.free) - 1

    def add(self, node: Node, start: int) -> int:
        """Append the pattern after ``start``; returns the state where it ends."""
        kind, *rest = node
        if kind == "set":
            end = self.new()
            self.steps[start].append((rest[0], end))
            return end
        if kind == "cat":
            for part in rest[0]:
                start = self.add(part, start)
            return start
        if kind == "alt":
            ends = [self.add(part, start) for part in rest[0]]
        else:
            part, least, most = rest
            for _ in range(least):
                start = self.add(part, start)
            if most is None:
                again = self.new()
                self.free[start].add(again)
                self.free[self.add(part, again)].add(again)
                return again
            ends = [start]
            for _ in range(most - least):
                ends.append(self.add(part, ends[-1]))
        end = self.new()
        for state in ends:
            self.free[state].add(end)
        return end

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()] - found:
                found.add(state)
                todo.append(state)
        return frozenset(found)


def _byte_classes(graph: _Graph) -> list[list[int]]:
    """Bytes that every step treats alike."""
    sets = sorted({members for steps in graph.steps for members, _ in steps}, key=sorted)
    classes = defaultdict(list)
    for byte in range(256):
        classes[tuple(byte in members for members in sets)].append(byte)
    return list(classes.values())


def _minimised(moves: list[list[int]], labels: list[tuple[int, ...]]) -> list[int]:
    """A number for each state, equal for states that no input tells apart."""
    group = [0] * len(moves)
    while True:
        numbers: dict[tuple, int] = {}
        refined = [numbers.setdefault((group[s], labels[s], *(group[t] for t in moves[s])), len(numbers))
                   for s in range(len(moves))]
        if len(numbers) == len(set(group)):
            return group
        group = refined


def compile_patterns(patterns: Iterable[Node], anywhere: bool) -> Automaton:
    """One automaton for all patterns; a pattern's label is its position in the list.

    With ``anywhere``, a match may begin at every byte; otherwise only at the first, and the
    automaton falls into the state ``dead`` as soon as nothing can match any more.
    """
    graph = _Graph()
    root = graph.new()
    finals = {}
    for label, pattern in enumerate(patterns):
        begin = graph.new()
        graph.free[root].add(begin)
        finals[graph.add(pattern, begin)] = label
    classes = _byte_classes(graph)
    first = graph.closure([root])
    always = first if anywhere else frozenset()
    number = {first: 0, always: 0} if anywhere else {first: 0, frozenset(): 1}
    subsets, moves = list(number), []
    for subset in subsets:
        row = []
        for members in classes:
            ahead = graph.closure({end for s in subset for on, end in graph.steps[s] if members[0] in on}) | always
            if ahead not in number:
                number[ahead] = len(number)
                subsets.append(ahead)
            row.append(number[ahead])
        moves.append(row)
    labels = [tuple(sorted(finals[s] for s in subset if s in finals)) for subset in subsets]
    group = _minimised(moves, labels)
    # Accepting states come last, so one comparison finds them.
    order = sorted({g: (bool(labels[s]), s) for s, g in reversed(list(enumerate(group)))}.items(), key=lambda x: x[1])
    place = {g: 256 * i for i, (g, _) in enumerate(order)}
    table = []
    for _, (_, state) in order:
        row = [0] * 256
        for members, target in zip(classes, moves[state], strict=True):
            for byte in members:
                row[byte] = place[group[target]]
        table += row
    return Automaton(table, place[group[0]], -1 if anywhere else place[group[1]],
                     256 * sum(not accepts for _, (accepts, _) in order),
                     {place[g]: labels[s] for g, (accepts, s) in order if accepts})
