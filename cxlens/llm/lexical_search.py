"""Rank all documents for each of a set of query texts by the terms they share.

Queries are few and documents many, so the search runs in reverse: an inverted index over the queries'
terms goes to every task, and each document's term counts stream through it. A task keeps a bounded heap
of the best documents per query; the heaps of all tasks are then merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens.llm.batches import stored, utf8
from cxlens.session import run_folder

# Terms are ASCII letters and digits and everything beyond ASCII; other bytes part them. A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Texts whose terms leave a task together, and scores held at once.
COUNTED, SCORED = 500, 1 << 20


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass(frozen=True)
class QueryIndex:
    """For each term the queries that hold it and how often: postings ``starts[t]`` to ``starts[t + 1]``."""

    place: dict[bytes, int]
    starts: np.ndarray
    queries: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> QueryIndex:
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for query, text in enumerate(texts):
            for term, times in Counter(terms_of(text)).items():
                postings.setdefault(term, []).append((query, times))
        rows = np.array([p for found in postings.values() for p in found], np.int64).reshape(-1, 2)
        ends = np.cumsum([0, *map(len, postings.values())])
        return cls({term: k for k, term in enumerate(postings)}, ends, rows[:, 0], rows[:, 1])

    def scores(self, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum what each document's terms are worth to each query: one row per document."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.zeros(shape[0] * shape[1], np.int64)
        np.add.at(total, np.repeat(docs, sizes) * shape[1] + self.queries[at], np.repeat(gains, sizes) * self.repeats[at])
        return total.reshape(shape)


def count_terms(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts``: all terms of each document and how often those in ``place`` occur."""
    shared = docs.sparkSession.sparkContext.broadcast(place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.get
        for batch in batches:
            for k in range(0, len(batch), COUNTED):
                part, lengths, found = batch.slice(k, COUNTED), [], []
                for text in part.column(1):
                    words = terms_of(text.as_py())
                    known = np.fromiter(map(find, words, repeat(-1)), np.int32, len(words))
                    lengths.append(len(words))
                    found.append(np.unique(known[known >= 0], return_counts=True))
                terms, counts = (np.concatenate(x) for x in zip(*found, strict=True))
                ends = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms)),
                     pa.ListArray.from_arrays(ends, pa.array(counts))], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), utf8(docs["text"])).mapInArrow(
        run, "doc_id long, length long, terms array<int>, counts array<long>")


class BestDocuments:
    """The best ``top`` documents of each query so far; equal scores go to the smaller id, rows without one come last."""

    def __init__(self, queries: int, top: int):
        self._top, self.heaps = top, [[] for _ in range(queries)]

    def add(self, ids: list[int | None], scores: np.ndarray) -> None:
        least = np.array([heap[0][0] if len(heap) == self._top else 1 for heap in self.heaps])
        if len(ids) > self._top:
            least = np.maximum(least, np.partition(scores, -self._top, axis=0)[-self._top])
        for doc, query in zip(*(x.tolist() for x in np.nonzero(scores >= least)), strict=True):
            heap, entry = self.heaps[query], (int(scores[doc, query]), -math.inf if ids[doc] is None else -ids[doc])
            if len(heap) < self._top:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        for query, heap in enumerate(self.heaps):
            for score, doc in heap:
                yield query, None if doc == -math.inf else -doc, score


def search_part(docs: DataFrame, queries: list[tuple], top: int, folder: str) -> DataFrame:
    """``search`` for (item_id, text) rows small enough to be sent to every task."""
    spark = docs.sparkSession
    index = QueryIndex.of(text for _, text in queries)
    counted = stored(count_terms(docs, index.place), f"{folder}/terms")
    found, words = counted.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = np.zeros(len(index.place), np.int64)
    for term, documents in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = documents
    weights = np.array([math.floor(1000 * math.log((2 * found + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    shared = spark.sparkContext.broadcast((index, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        best, step = BestDocuments(len(queries), top), max(1, SCORED // len(queries))
        for batch in batches:
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                docs = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                terms, times = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                long = 75 + 25 * part.column("length").to_numpy() * found // words
                gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * long[docs]))
                best.add(part.column("doc_id").to_pylist(), index.scores(docs, terms, gains, (len(part), len(queries))))
        rows = list(best.rows())
        if rows:
            query, doc, score = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array([queries[q][0] for q in query], pa.int64()),
                                              pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["query", "item_id", "doc_id", "score"])

    best = counted.where("size(terms) > 0").mapInArrow(run, "query int, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 20, part_bytes: int = 32 << 20) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored. The score is
    BM25 in whole numbers, so it is the same however the rows are partitioned: for each term of the
    item, repeats included, its rarity times a share that grows with its count in the document and falls with the
    document's length. Documents that share no term with an item are not listed for it. Equal scores are
    ranked by ``doc_id``, null last. Each row is a document or an item of its own, also if its id
    is null or repeated. A null text has no terms; a document without terms counts nowhere.

    Items are searched for in parts of about ``part_bytes`` of text, each with one pass over the documents, so that
    what is sent to the tasks has a bound.
    """
    folder = run_folder(docs.sparkSession, "lexical-search")
    held = stored(items.select(F.col("item_id").cast("long").alias("item_id"), utf8(items["text"]).alias("text")), f"{folder}/items")
    size = held.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    found = []
    for k in range(parts):
        queries = held.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        if queries:
            found.append(search_part(docs, [tuple(q) for q in queries], top, f"{folder}/{k}"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
