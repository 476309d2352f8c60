"""Token counts for the sections of a document, from one encoding of the whole text.

A section encoded alone has other tokens at its edges than the same section within its document, so
documents are encoded whole. Each token covers a span of the text; the spans are joined with the
sections' spans, and a token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.batches import map_rows
from cxlens.llm.bpe import encoder

# Which section gets a token that crosses a boundary: that of its first or its last byte, or the one
# with most of its bytes (the earlier of equals).
CROSSING_RULES = ("first", "last", "most")


def line_ends(text: bytes) -> np.ndarray:
    """The byte offsets where lines end, each with its line feed; an empty text has one empty line."""
    feeds = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return feeds if len(feeds) and feeds[-1] == len(text) else np.append(feeds, len(text))


def count_by_section(token_ends: np.ndarray, section_ends: np.ndarray, crossing: str) -> np.ndarray:
    """Tokens of each section. Both arrays hold ascending end offsets over the same text."""
    if not len(token_ends):
        return np.zeros(len(section_ends), np.int64)
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    owner = last if crossing == "last" else first
    if crossing == "most":
        owner = first.copy()
        for k in np.flatnonzero(first != last):
            edges = np.concatenate(([starts[k]], section_ends[first[k]:last[k]], [token_ends[k]]))
            owner[k] = first[k] + np.diff(edges).argmax()
    return np.bincount(owner, minlength=len(section_ends))


@lru_cache(maxsize=2)
def token_sizes(tokenizer_json: str) -> np.ndarray:
    """Bytes of each token by id."""
    tokens = encoder(tokenizer_json).token_bytes
    return np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])


def section_tokens(docs: DataFrame, tokenizer_json: str, crossing: str = "most") -> DataFrame:
    """Tokens of every line of every text: ``doc_id, n_tokens, section_ends, section_tokens``.

    One row per input row. ``section_ends`` has the code-point offset at which each line ends (with its
    line feed) and ``section_tokens`` its tokens, which add up to ``n_tokens``. A null text counts as empty and has
    one empty line; other columns are ignored.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encode, sizes = encoder(shared.value).encode, token_sizes(shared.value)

        def row(doc_id, text):
            text = text or ""
            data = text.encode()
            ids = np.frombuffer(encode(text), np.uint32)
            ends = line_ends(data)
            counts = count_by_section(np.cumsum(sizes[ids]), ends, crossing)
            characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            yield doc_id, len(ids), characters[ends - 1] if data else ends, counts

        return row

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(rows, make, "doc_id long, n_tokens long, section_ends array<int>, section_tokens array<int>", batch_rows=500)
