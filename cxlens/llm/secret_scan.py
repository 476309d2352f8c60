"""Find credentials in texts with one automaton for all rules.

The rules' expressions are compiled together into one deterministic automaton, so a text is read
once, byte by byte, whatever the number of rules. Only a text in which some rule matched is read
again, to place the matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.automata import Automaton
from cxlens.llm.batches import map_rows, utf8


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``found`` from left to right are secrets if ``strong`` matches the same characters."""

    kind: str
    found: str
    strong: str


def any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in word)


_ASSIGN = "({})[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]".format("|".join(map(any_case, ["password", "passwd", "secret", "token", "api_?key"])))

# Assigned passwords and keys, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGN + "+", _ASSIGN + "{12,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]+", "[0-9a-f]{16,}"),
)

# Public formats of tokens and keys that carry their kind in front. Long counted repeats over common
# characters multiply with the other rules' states, so such rules are better given a low count.
PREFIX_RULES = (
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class SecretScanner:
    """The compiled rules. ``spans`` gives kind, start and end (exclusive, in code points) of each secret."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._any = Automaton([r.strong for r in rules], search=True)
        self._each = [Automaton([r.found, r.strong]) for r in rules]
        self._rows: list[list] = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": []}

    def suspicious(self, text: bytes) -> bool:
        """Whether any rule matches anywhere: one step per byte through rows that hold the next rows."""
        if not self._rows:
            self._rows = [[] for _ in self._any.steps]
            for row, steps in zip(self._rows, self._any.steps.tolist(), strict=True):
                row.extend(map(self._rows.__getitem__, steps))
        row = self._rows[self._any.start]
        for byte in text:
            row = row[byte]
        return row is self._rows[-1]

    def spans(self, text: bytes) -> list[tuple[str, int, int]]:
        if not self.suspicious(text):
            return []
        found = sorted((start, k, end) for k, each in enumerate(self._each) for start, end in _matches(text, each))
        return [(self._rules[k].kind, len(text[:start].decode()), len(text[:end].decode())) for start, k, end in found]


def _matches(text: bytes, rule: Automaton) -> Iterator[tuple[int, int]]:
    """Longest matches from left to right, without overlap, that the strong expression accepts too."""
    steps, strong = rule.steps.tolist(), [1 in a for a in rule.accepts]
    matches = [0 in a for a in rule.accepts]
    first, at, size = steps[rule.start], 0, len(text)
    while at < size:
        state = first[text[at]]
        if not state:
            at += 1
            continue
        end, best, now = 0, 0, at + 1
        while state:
            if matches[state]:
                end, best = now, state
            if now == size:
                break
            state = steps[state][text[now]]
            now += 1
        if end and strong[best]:
            yield at, end
        at = end or at + 1


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + PREFIX_RULES) -> DataFrame:
    """All secrets of every whole text: ``doc_id, spans``, an array of ``kind, start, end``, one row per row.

    Spans come by start, then in the order of the rules. A null text counts as empty; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    def make():
        spans = shared.value.spans

        def row(doc_id, text):
            yield doc_id, [{"kind": kind, "start": start, "end": end} for kind, start, end in spans(text)]

        return row

    rows = docs.select(F.col("doc_id").cast("long"), utf8(docs["text"]))
    return map_rows(rows, make, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")
