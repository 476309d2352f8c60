"""Deterministic automata over bytes, compiled from regular expressions.

Expressions may use literals, ``\\\\xHH`` and escaped characters, ``[...]`` with ranges, groups, ``|`` and the
repeats ``? * + {m} {m,} {m,n}``; they match ASCII text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Syntax trees: ("set", bytes), ("cat", parts), ("or", parts), ("repeat", part, least, most or None).
Tree = tuple


class Parser:
    """Reads one expression into a syntax tree."""

    def __init__(self, pattern: str):
        self._rest = list(reversed(pattern))

    def tree(self) -> Tree:
        found = self._alternatives()
        if self._rest:
            raise ValueError(f"unexpected {self._rest[-1]!r}")
        return found

    def _next(self, wanted: str = "") -> bool:
        if self._rest and self._rest[-1] in wanted:
            self._rest.pop()
            return True
        return False

    def _alternatives(self) -> Tree:
        parts = [self._sequence()]
        while self._next("|"):
            parts.append(self._sequence())
        return parts[0] if len(parts) == 1 else ("or", parts)

    def _sequence(self) -> Tree:
        parts = []
        while self._rest and self._rest[-1] not in "|)":
            parts.append(self._repeats(self._atom()))
        return "cat", parts

    def _atom(self) -> Tree:
        if self._next("("):
            inside = self._alternatives()
            if not self._next(")"):
                raise ValueError("missing )")
            return inside
        if self._next("["):
            found: set[int] = set()
            while not self._next("]"):
                low = high = self._character()
                if len(self._rest) > 1 and self._rest[-1] == "-" and self._rest[-2] != "]":
                    self._rest.pop()
                    high = self._character()
                found.update(range(low, high + 1))
            return "set", frozenset(found)
        return "set", frozenset([self._character()])

    def _character(self) -> int:
        char = self._rest.pop()
        if char == "\\":
            char = self._rest.pop()
            if char == "x":
                return int(self._rest.pop() + self._rest.pop(), 16)
        return ord(char)

    def _repeats(self, part: Tree) -> Tree:
        while self._rest and self._rest[-1] in "?*+{":
            sign = self._rest.pop()
            if sign == "{":
                text = ""
                while not self._next("}"):
                    text += self._rest.pop()
                least, _, most = text.partition(",")
                part = "repeat", part, int(least), int(most) if most else None if "," in text else int(least)
            else:
                part = "repeat", part, int(sign == "+"), 1 if sign == "?" else None
        return part


class Automaton:
    """A minimal automaton for several expressions at once.

    ``steps[state, byte]`` is the next state, ``accepts[state]`` the set of expressions that match what was
    read. State 0 is dead and state ``start`` comes first. With ``search`` a match may begin anywhere, and the
    first one found leads to the last state, which is never left.
    """

    def __init__(self, patterns: Sequence[str], search: bool = False):
        self._free: list[list[int]] = []
        self._edges: list[list[tuple[frozenset[int], int]]] = []
        begin, ends = self._state(), {}
        for number, pattern in enumerate(patterns):
            ends[self._add(Parser(pattern).tree(), begin)] = number
        self._determine(begin, ends, search)

    def _state(self) -> int:
        self._free.append([])
        self._edges.append([])
        return len(self._free) - 1

    def _add(self, tree: Tree, begin: int) -> int:
        """Add the states of a tree that begins in ``begin`` and return the state in which it ends."""
        kind, parts = tree[:2]
        end = self._state()
        if kind == "set":
            self._edges[begin].append((parts, end))
        elif kind == "or":
            for part in parts:
                self._free[self._add(part, self._branch(begin))].append(end)
        elif kind == "cat":
            for part in parts:
                begin = self._add(part, begin)
            self._free[begin].append(end)
        else:
            _, part, least, most = tree
            for _ in range(least):
                begin = self._add(part, begin)
            self._free[begin].append(end)
            if most is None:
                loop = self._branch(begin)
                self._free[self._add(part, loop)].extend([loop, end])
            for _ in range((most or least) - least):
                begin = self._add(part, begin)
                self._free[begin].append(end)
        return end

    def _branch(self, begin: int) -> int:
        state = self._state()
        self._free[begin].append(state)
        return state

    def _closure(self, states: set[int]) -> frozenset[int]:
        found, stack = set(states), list(states)
        while stack:
            for state in self._free[stack.pop()]:
                if state not in found:
                    found.add(state)
                    stack.append(state)
        return frozenset(found)

    def _determine(self, begin: int, ends: dict[int, int], search: bool) -> None:
        """Subset construction over classes of bytes that no expression tells apart, then minimisation."""
        sets = sorted({tuple(sorted(s)) for edges in self._edges for s, _ in edges})
        marks = np.array([np.isin(np.arange(256), s) for s in sets])
        _, first, class_of = np.unique(marks, axis=1, return_index=True, return_inverse=True)
        first, class_of = first.tolist(), class_of.ravel()
        start, found_any = self._closure({begin}), frozenset([-1])
        # Where each state leads on each class, with all that follows freely.
        moves = [[self._closure({t for chars, t in edges if byte in chars}) for byte in first] for edges in self._edges]
        final = frozenset(ends)
        states, table, accepts = {frozenset(): 0, start: 1}, [], []
        order = [frozenset(), start]
        for now in order:
            accepts.append(now if now == found_any else frozenset(ends[s] for s in now & final))
            reading = [] if now == found_any else [moves[s] for s in now if self._edges[s]]
            row = []
            for k in range(len(first)):
                then = found_any if now == found_any else frozenset().union(*(m[k] for m in reading))
                if search and now and now != found_any:
                    then = found_any if then & final else then | start
                if then not in states:
                    states[then] = len(order)
                    order.append(then)
                row.append(states[then])
            table.append(row)
        steps = np.array(table)
        kinds = {a: k for k, a in enumerate(dict.fromkeys(accepts))}
        group = np.array([kinds[a] for a in accepts])
        # States stay together while their groups and their successors' groups agree, compared by a 64-bit hash.
        factors = np.random.default_rng(0).integers(1, 1 << 63, len(first) + 1, np.uint64) | np.uint64(1)
        while True:
            _, again = np.unique(np.column_stack([group, group[steps]]).astype(np.uint64) @ factors, return_inverse=True)
            if again.max() == group.max():
                break
            group = again
        # Number the groups so that the dead one is 0 and the found one last.
        rank = np.full(group.max() + 1, 1)
        rank[group[0]] = 0
        if found_any in states:
            rank[group[states[found_any]]] = 2
        number = np.empty(len(rank), np.int64)
        number[np.argsort(rank, kind="stable")] = np.arange(len(rank))
        group = number[group]
        _, member = np.unique(group, return_index=True)
        self.start = int(group[1])
        self.steps = group[steps[member]][:, class_of].astype(np.int32)
        self.accepts = [accepts[m] for m in member]
