"""Near-duplicate texts by SimHash, found with vantage-point trees.

Two fingerprints that differ in at most k of their 64 bits differ in at most k/4 bits in one of
their four 16-bit blocks. For each block a vantage-point tree splits the fingerprints by that
block's Hamming distance from chosen points. By the triangle inequality a partner of a
fingerprint can lie on the other side of a split only if the fingerprint is itself near the
boundary. The upper tree, fitted on a bounded sample, deals all fingerprints to shards; those near a
boundary also visit the shards beyond it. Each shard continues the tree over its own rows and
compares whole fingerprints in the leaves, so every pair within k bits is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.batches import map_rows, stored, utf8
from cxlens.llm.components import connected_components, smallest_labels
from cxlens.session import run_folder

BLOCKS, BLOCK_BITS = 4, 16

# The bits of each byte value, lowest first, and where the counts of each of 8 bytes begin.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
BYTE_PLACES = np.arange(8, dtype=np.int64) * 256

# Rows of a leaf, rows compared at once, and found pairs held before they are condensed.
LEAF, COMPARED, HELD = 128, 1 << 22, 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash over word shingles, A-Z lower-cased; 0 without a word.

    A bit is set if more than half of the shingles' 64-bit hashes have it. A text shorter than a
    shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist(), strict=True)], "<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits in a signed integer) of every row's whole text; null is empty."""
    def make():
        def row(doc_id, text):
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (value >> 63 << 64)

        return row

    return map_rows(docs.select(F.col("doc_id").cast("long"), utf8(docs["text"])), make, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Split:
    """A vantage point: blocks within ``radius`` of it go to ``near``, others to ``far``; both may be leaves (None)."""

    point: int
    radius: int
    near: Split | None
    far: Split | None


def distance(blocks: np.ndarray, point: int) -> np.ndarray:
    return np.bitwise_count(blocks ^ blocks.dtype.type(point)).astype(np.int8)


def choose_split(blocks: np.ndarray) -> tuple[int, int] | None:
    """The vantage point and radius that halve the blocks best, of a few candidates."""
    best, found = 0, None
    for point in blocks[np.linspace(0, len(blocks) - 1, 5).astype(int)].tolist():
        counts = np.cumsum(np.bincount(distance(blocks, point), minlength=BLOCK_BITS + 1))
        sizes = np.minimum(counts, len(blocks) - counts)
        radius = int(sizes.argmax())
        if sizes[radius] > best:
            best, found = sizes[radius], (point, radius)
    return found


def grow(sample: np.ndarray, levels: int) -> Split | None:
    """A tree of at most ``levels`` levels fitted on sampled blocks."""
    chosen = choose_split(sample) if levels and len(sample) > 1 else None
    if chosen is None:
        return None
    near = distance(sample, chosen[0]) <= chosen[1]
    return Split(*chosen, grow(sample[near], levels - 1), grow(sample[~near], levels - 1))


def sides(blocks: np.ndarray, home: np.ndarray, point: int, radius: int, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which rows go to the near and to the far side of a split, and which of those are at home there.

    A row away from home looks for partners at home. Of two rows at home on different sides the near
    one visits the far side, so each pair meets once.
    """
    d = distance(blocks, point)
    near = d <= radius
    yield np.where(home, near, d - reach <= radius), home & near
    yield d + reach > radius, home & ~near


def deal(tree: Split | None, blocks: np.ndarray, home: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and home marks of each leaf, from left to right."""
    if tree is None:
        yield rows, home
        return
    for child, (go, stays) in zip((tree.near, tree.far), sides(blocks, home, tree.point, tree.radius, reach), strict=True):
        yield from deal(child, blocks[go], stays[go], rows[go], reach)


class Links:
    """Collects linked rows and keeps no more of them than a spanning forest needs."""

    def __init__(self, n: int):
        self._n, self._held, self._a, self._b = n, 0, [], []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self._a.append(a)
            self._b.append(b)
            self._held += len(a)
            if self._held > HELD + self._n:
                self.condense()

    def condense(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked row with the first row of its component."""
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (self._a, self._b))
        label = smallest_labels(self._n, a, b)
        rows = np.flatnonzero(label != np.arange(self._n))
        self._a, self._b, self._held = [rows], [label[rows]], len(rows)
        return rows, label[rows]


def find_links(prints: np.ndarray, blocks: np.ndarray, home: np.ndarray, reach: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs within ``max_bits``, at least one of each pair being at home."""
    links = Links(len(prints))
    stack = [(np.arange(len(prints)), home)]
    while stack:
        rows, at_home = stack.pop()
        own = rows[at_home]
        if not len(own) or len(rows) < 2:
            continue
        chosen = choose_split(blocks[own]) if len(own) > LEAF else None
        if chosen:
            stack.extend((rows[go], stays[go]) for go, stays in sides(blocks[rows], at_home, *chosen, reach))
            continue
        others = np.concatenate([own, rows[~at_home]])
        step = max(1, COMPARED // len(own))
        for k in range(0, len(others), step):
            some = others[k:k + step]
            i, j = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[own][None, :]) <= max_bits)
            a, b = some[i], own[j]
            links.add(a[a != b], b[a != b])
    return links.condense()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, shard_rows: int = 20_000,
                    sample_rows: int = 20_000) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id, fingerprint, component_id``, one row per input row: 16 hexadecimal digits and the
    smallest ``doc_id`` reachable, its own included. Texts without a word (null too) share fingerprint
    zero. A row without a ``doc_id`` belongs to its fingerprint's group but can't name it. Other columns
    are ignored. The upper tree is fitted on ``sample_rows`` fingerprints and deep enough for shards of
    about ``shard_rows``; every fingerprint is searched.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    marked = stored(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    # Equal fingerprints are one node, named by their smallest document.
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), f"{folder}/nodes")
    count = nodes.count()
    sample = np.array([r[0] for r in nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect()], np.int64)
    levels = max(0, int(np.ceil(np.log2(max(1, count / shard_rows)))))
    reach = max_bits // BLOCKS
    trees = [grow(block_of(sample.view(np.uint64), k), levels) for k in range(BLOCKS)]

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for k, tree in enumerate(trees):
                leaves = deal(tree, block_of(prints, k), np.ones(len(prints), bool), np.arange(len(prints)), reach)
                for leaf, (rows, home) in enumerate(leaves):
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), leaf * BLOCKS + k)), batch.column(0).take(pa.array(rows)),
                             batch.column(1).take(pa.array(rows)), pa.array(home)], ["shard", "fingerprint", "node", "home"])

    def search(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).to_numpy() for name in ("shard", "fingerprint", "node", "home")}
        prints = column["fingerprint"].view(np.uint64)
        a, b = find_links(prints, block_of(prints, int(column["shard"][0]) % BLOCKS), column["home"].astype(bool), reach, max_bits)
        return pa.table({"a": column["node"][a], "b": column["node"][b]})

    dealt = nodes.where("node is not null").select("fingerprint", "node").mapInArrow(
        to_shards, "shard long, fingerprint long, node long, home boolean")
    edges = dealt.groupBy("shard").applyInArrow(search, "a long, b long")
    joined = connected_components(edges, f"{folder}/components")
    named = stored(nodes.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
                   f"{folder}/named")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def block_of(prints: np.ndarray, k: int) -> np.ndarray:
    """The k-th 16-bit block of each fingerprint."""
    return (prints >> np.uint64(BLOCK_BITS * k)).astype(np.uint16)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near duplicates, with all columns.

    Exactly one row of a group stays, also if ids are repeated; one without an id only where no other has one.
    """
    # Written out with their numbers, which could be others if the rows were read again.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")),
                      f"{run_folder(docs.sparkSession, 'near-duplicates')}/rows")
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), shingle_words, max_bits)
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", F.col("doc.doc_id").cast("long").alias("id")), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row"))
    return numbered.join(first, "row", "left_semi").select("doc.*")
