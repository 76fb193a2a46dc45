"""One deterministic automaton for many byte patterns.

A pattern is a list of parts: `one_of` literal texts, or `chars`, a repeated
byte class. `compile_all` turns all patterns into one automaton that finds
each of them anywhere in a byte string, by subset construction, and merges
equivalent states. `pattern` writes the same parts as a regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass


@dataclass(frozen=True)
class Part:
    texts: tuple[str, ...] = ()
    allowed: str = ""
    least: int = 1
    most: int | None = 1
    any_case: bool = False


def one_of(*texts: str, any_case: bool = False) -> Part:
    return Part(texts=texts, any_case=any_case)


def chars(allowed: str, least: int = 1, most: int | None = 1) -> Part:
    return Part(allowed=allowed, least=least, most=most)


def pattern(parts: list[Part]) -> str:
    """The parts as a regular expression with a group for each part."""

    def say(p: Part) -> str:
        if p.texts:
            return f"({'(?i:' * p.any_case}{'|'.join(map(re.escape, p.texts))}{')' * p.any_case})"
        return f"([{re.escape(p.allowed)}]{{{p.least},{'' if p.most is None else p.most}}})"

    return "".join(map(say, parts))


class _Nfa:
    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, part: Part, at: int) -> int:
        """Adds a part after state `at`; the state that is reached by it."""
        if part.texts:
            end = self.state()
            for text in part.texts:
                here = at
                for c in text:
                    there = self.state()
                    both = {c.lower(), c.upper()} if part.any_case else {c}
                    self.moves[here].append((frozenset(map(ord, both)), there))
                    here = there
                self.free[here].append(end)
            return end
        allowed = frozenset(part.allowed.encode())
        for k in range(max(part.least, part.most or part.least)):
            there = self.state()
            self.moves[at].append((allowed, there))
            if k >= part.least:
                self.free[at].append(there)
            at = there
        if part.most is None:
            loop = self.state()
            self.free[at].append(loop)
            self.moves[loop].append((allowed, loop))
            at = loop
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """Transitions, 256 for each state; a state is written as 256 times its
    number. States from `accepting` on say which patterns end there."""

    step: list[int]
    accepting: int
    ends: dict[int, frozenset[int]]

    def found(self, data: bytes) -> set[int]:
        """Numbers of the patterns that occur in data, in one pass over it."""
        step, accepting, state, seen = self.step, self.accepting, 0, set()
        for byte in data:
            state = step[state + byte]
            if state >= accepting:
                seen.add(state)
        return set().union(*(self.ends[s] for s in seen))

    def places(self, data: bytes) -> list[tuple[int, int, frozenset[int]]]:
        """(start, end, numbers) of the stretches of data that hold matches of
        these patterns. In its first state the automaton has no match under
        way, so no match reaches from one stretch into another."""
        step, accepting, state, start, seen, out = self.step, self.accepting, 0, 0, set(), []
        for k, byte in enumerate(data):
            state = step[state + byte]
            if not state:
                if seen:
                    out.append((start, k, frozenset().union(*(self.ends[s] for s in seen))))
                    seen = set()
                start = k + 1
            elif state >= accepting:
                seen.add(state)
        if seen:
            out.append((start, len(data), frozenset().union(*(self.ends[s] for s in seen))))
        return out


def compile_all(patterns: list[list[Part]]) -> Automaton:
    nfa = _Nfa()
    start, last = nfa.state(), {}
    for number, parts in enumerate(patterns):
        at = start
        for k, part in enumerate(parts):
            if k == 0:  # a state of its own, so that a loop doesn't lead to other patterns
                at = nfa.state()
                nfa.free[start].append(at)
            at = nfa.add(part, at)
        last[at] = number

    # Bytes that no pattern tells apart share a class.
    alike = defaultdict(list)
    sets = list({s for moves in nfa.moves for s, _ in moves})
    for byte in range(256):
        alike[tuple(byte in s for s in sets)].append(byte)
    classes = list(alike.values())

    first = nfa.closure({start})
    numbers, todo, rows = {first: 0}, [first], []
    while todo:
        now = todo.pop(0)
        row = []
        for members in classes:
            to = nfa.closure({t for s in now for allowed, t in nfa.moves[s] if members[0] in allowed} | {start})
            if to not in numbers:
                numbers[to] = len(numbers)
                todo.append(to)
            row.append(numbers[to])
        rows.append(row)
    ends = [frozenset(last[s] for s in states if s in last) for states in numbers]

    # Merge states that accept the same and lead to the same, until nothing changes.
    group, count = ends, 0
    while len(set(group)) > count:
        count = len(set(group))
        names: dict = {}
        group = [names.setdefault((g, *(group[t] for t in row)), len(names)) for g, row in zip(group, rows)]

    # Accepting states come last, so that one comparison tells them.
    member = {g: k for k, g in reversed(list(enumerate(group)))}
    order = sorted(member, key=lambda g: (bool(ends[member[g]]), member[g]))
    place = {g: 256 * k for k, g in enumerate(order)}
    step = [0] * (256 * len(order))
    for g in order:
        for members, to in zip(classes, rows[member[g]]):
            for byte in members:
                step[place[g] + byte] = place[group[to]]
    accepts = {place[g]: ends[member[g]] for g in order if ends[member[g]]}
    return Automaton(step, min(accepts, default=len(step)), accepts)
