"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of every prefix of a piece of text ends in one token that is fixed by the prefix.
It is the longest vocabulary entry ending there that is *compatible* with the last token of what
precedes it: merging the bytes of the two tokens would give those same two tokens. One automaton
over the vocabulary lists the entries that end at each byte, so a piece of n bytes takes n steps
however long it is, and following the last tokens back from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.batches import map_rows

# The split of byte-level vocabularies: contractions, words, numbers, punctuation, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No piece crosses the start of a word, so words with their leading space are looked up whole.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

CACHED = 250_000


class Cache(dict):
    """Remembers a function's latest results, at most twice ``CACHED`` of them.

    When it is full, what it holds becomes the older half; an entry asked for again moves back.
    """

    def __init__(self, function: Callable):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, key):
        found = self._older.get(key)
        if found is None:
            found = self._function(key)
        if len(self) >= CACHED:
            self._older = dict(self)
            self.clear()
        self[key] = found
        return found


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        names = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(symbols[c] for c in name) for name, i in names.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: name.encode() for name, i in self.special.items()}
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._pieces = regex.compile(PIECES)
        self._merge_rank: dict[tuple[int, int], int] = {}
        # Tokens at a token's left and right edge from one byte up to the whole token, each with
        # the rank of the merge that takes it in.
        self._left = {i: [(i, math.inf)] for i in names.values()}
        self._right = dict(self._left)
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right, whole = names[a], names[b], names[a + b]
            self._merge_rank[left, right] = rank
            if self._left[whole] == [(whole, math.inf)]:
                self._left[whole] = [*self._left[left][:-1], (left, rank), (whole, math.inf)]
                self._right[whole] = [*self._right[right][:-1], (right, rank), (whole, math.inf)]
        self._endings = ahocorasick.Automaton()
        for i in names.values():
            if i not in self.special.values():
                self._endings.add_word(self.token_bytes[i].decode("latin-1"), (len(self.token_bytes[i]), i))
        self._endings.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._chunks = Cache(self._encode_chunk)

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are when their joint bytes are merged.

        Follows the tokens on both sides of the boundary as they grow. The boundary vanishes if
        the two tokens that touch it can merge before either is taken into a larger one; of equal
        merges the one further left comes first.
        """
        known = self._compatible.get((left, right))
        if known is not None:
            return known
        ends, starts, i, j = self._right[left], self._left[right], 0, 0
        while True:
            (x, x_taken), (y, y_taken) = ends[i], starts[j]
            rank = self._merge_rank.get((x, y))
            if rank is not None and rank < x_taken and rank <= y_taken:
                answer = False
                break
            if x_taken == y_taken == math.inf:
                answer = True
                break
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1
        if len(self._compatible) >= CACHED:
            self._compatible.clear()
        self._compatible[left, right] = answer
        return answer

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one piece, from the last token of each of its prefixes."""
        end = len(data)
        last, size = [-1] * (end + 1), [0] * (end + 1)
        known, done = self._compatible, -1
        # Entries that end at one byte come longest first; the first compatible one is it.
        for at, (length, token) in self._endings.iter(data.decode("latin-1")):
            if at == done:
                continue
            start = at + 1 - length
            if start:
                fits = known.get((last[start], token))
                if fits is None:
                    fits = self.compatible(last[start], token)
                if not fits:
                    continue
            done = at
            last[at + 1], size[at + 1] = token, length
        ids = []
        while end:
            ids.append(last[end])
            end -= size[end]
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        """The ids of a special token or of the pieces of one chunk, as 32-bit integers."""
        if chunk in self.special:
            return array("I", [self.special[chunk]]).tobytes()
        return array("I", [i for piece in self._pieces.findall(chunk) for i in self.encode_piece(piece.encode())]).tobytes()

    def encode(self, text: str) -> array:
        """The ids of a whole text. A special token's own string becomes that token."""
        known = self._chunks.__getitem__
        parts = self._specials.split(text) if self._specials else [text]
        return array("I", b"".join(known(c) for p in parts for c in ([p] if p in self.special else CHUNKS.findall(p))))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_text(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's JSON text; without a path, ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    return BytePairEncoder(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every text: ``doc_id, source, ids, n_tokens``, one row per row.

    A null text counts as empty and has no ids. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encode = encoder(shared.value).encode

        def row(doc_id, source, text):
            ids = encode(text or "")
            yield doc_id, source, ids, len(ids)

        return row

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return map_rows(rows, make, "doc_id long, source string, ids array<int>, n_tokens long", batch_rows=500)


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every text and return digests of both: ids as 32-bit integers, text as UTF-8.

    One row per row: ``doc_id, n_tokens, ids_sha256, decoded_sha256, exact`` (whether decoding gave
    the text back). A null text counts as empty. For comparing two encoders without moving the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        tables = encoder(shared.value)

        def row(doc_id, text):
            text = text or ""
            ids = tables.encode(text)
            decoded = tables.decode(ids)
            yield (doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                   hashlib.sha256(decoded.encode()).hexdigest(), decoded == text)

        return row

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(rows, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean")
