"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows are dealt to the leaves of a hyperplane tree. Anchors, a stated part of the rows, are sent to the tasks in
blocks. A task skips the leaves that cannot hold a score an anchor looks for and compares the rest
exactly, keeping the best few rows per anchor; those of all tasks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.llm.batches import stored
from cxlens.llm.hyperplane_tree import HyperplaneTree
from cxlens.session import run_folder

# Score of no row, and rows and anchors compared at once.
NONE, ROWS, ANCHORS = -(1 << 50), 4096, 512


@dataclass(frozen=True)
class Vectors:
    """Rows as arrays: ids, labels and whole-number vectors."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> Vectors:
        column = rows.column("vector")
        flat = (column.combine_chunks() if isinstance(rows, pa.Table) else column).flatten().to_numpy()
        return cls(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), flat.reshape(len(rows), -1).astype(np.float64))

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])


class Best:
    """The ``top`` rows with the highest scores for each of a number of searches; equal scores go to the smaller id."""

    def __init__(self, searches: int, top: int):
        self.scores, self.ids = np.full((searches, top), NONE), np.zeros((searches, top), np.int64)

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each of ``searches`` and a column for each of ``ids``, which ascend."""
        better = scores.max(1) >= np.maximum(self.scores[searches, -1], NONE + 1)
        searches, scores = searches[better], scores[better]
        top = min(self.scores.shape[1], len(ids))
        # One number for score and place, so that ties are settled in the same step.
        ranked = np.partition(scores * ROWS + np.arange(len(ids) - 1, -1, -1), -top, axis=1)[:, -top:]
        scores = np.concatenate([self.scores[searches], ranked // ROWS], axis=1)
        ids = np.concatenate([self.ids[searches], ids[len(ids) - 1 - ranked % ROWS]], axis=1)
        order = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
        self.scores[searches], self.ids[searches] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def with_leaves(rows: DataFrame, tree: HyperplaneTree, folder: str) -> DataFrame:
    """The rows with their ``leaf``, written in its order; a leaf with very many rows spreads over tasks."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(shared.value.leaves_of(Vectors.of(batch).values)))

    dealt = rows.mapInArrow(run, "vec_id long, label long, vector array<long>, leaf long")
    return stored(dealt.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id"), f"{folder}/leaves")


def by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Vectors]]:
    """Pieces of a leaf, of up to ``ROWS`` rows with ascending ids."""
    for batch in batches:
        leaves, rows = batch.column("leaf").to_numpy(), Vectors.of(batch)
        ends = [*(np.flatnonzero(np.diff(leaves)) + 1).tolist(), len(leaves)]
        for start, end in zip([0, *ends], ends, strict=False):
            for k in range(start, end, ROWS):
                yield int(leaves[k]), rows.take(slice(k, min(end, k + ROWS)))


def fit_ranges(leaves: DataFrame, tree: HyperplaneTree) -> None:
    """Set the tree's ranges from all rows; a task returns one set of them for each split it has met."""
    shared = leaves.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for leaf, rows in by_leaf(batches):
            tree.widen(leaf, rows.values)
        found = [(number, point, child, split.near[point, child], split.far[point, child], split.small[child], split.large[child])
                 for number, split in enumerate(tree.splits) for point, child in np.argwhere(split.far >= 0).tolist()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["split", "point", "child", "near", "far", "small", "large"])

    ranges = leaves.mapInArrow(run, "split long, point long, child long, near double, far double, small double, large double")
    widest = ranges.groupBy("split", "point", "child").agg(F.min("near"), F.max("far"), F.min("small"), F.max("large"))
    for number, point, child, near, far, small, large in widest.collect():
        split = tree.splits[number]
        split.near[point, child], split.far[point, child], split.small[child], split.large[child] = near, far, small, large


def best_rows(leaves: DataFrame, make: Callable[[], tuple[Best, Callable[[int, Vectors], None]]], top: int) -> DataFrame:
    """Run a search over all leaves and merge what its tasks keep: ``search, rank, found_id, score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, look = make()
        for leaf, rows in by_leaf(batches):
            look(leaf, rows)
        search, place = np.nonzero(best.scores > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(best.ids[search, place]), pa.array(best.scores[search, place])],
                                         ["search", "found_id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "found_id")
    found = leaves.mapInArrow(run, "search long, found_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def scores_of(anchors: Vectors, rows: Vectors) -> np.ndarray:
    return (anchors.values @ rows.values.T).astype(np.int64)


def mine_block(leaves: DataFrame, tree: HyperplaneTree, sample: Vectors, anchors: Vectors, positives: int, negatives: int,
               min_percent: int, folder: str) -> DataFrame:
    """``mine`` for one block of anchors."""
    context = leaves.sparkSession.sparkContext
    # An anchor's positives among the sample bound what it needs from any leaf.
    known = Best(len(anchors.ids), positives)

    def look_for_positives(best: Best, anchors: Vectors, chosen: np.ndarray, rows: Vectors) -> None:
        for k in range(0, len(chosen), ANCHORS):
            some = chosen[k:k + ANCHORS]
            own = anchors.take(some)
            fits = (own.labels[:, None] == rows.labels) & (own.ids[:, None] != rows.ids)
            best.add(some, np.where(fits, scores_of(own, rows), NONE), rows.ids)

    for k in range(0, len(sample.ids), ROWS):
        look_for_positives(known, anchors, np.arange(len(anchors.ids)), sample.take(slice(k, k + ROWS)))
    shared = context.broadcast((tree, anchors, known.scores[:, -1]))

    def search_positives():
        tree, anchors, bound = shared.value
        best, highest = Best(len(anchors.ids), positives), np.full(len(anchors.ids), np.inf)

        def look(leaf: int, rows: Vectors) -> None:
            least = np.maximum(bound, best.scores[:, -1]).astype(np.float64)
            look_for_positives(best, anchors, tree.may_hold(leaf, anchors.values, least, highest), rows)

        return best, look

    pairs = stored(best_rows(leaves, search_positives, positives), f"{folder}/positives")
    found = pairs.toArrow()
    anchor, positive, score = (found.column(c).to_numpy() for c in ("search", "found_id", "score"))
    wanted = context.broadcast((anchor, score))

    def search_negatives():
        (tree, anchors, _), (anchor, highest) = shared.value, wanted.value
        best, lowest = Best(len(anchor), negatives), -(-min_percent * highest // 100)

        def look(leaf: int, rows: Vectors) -> None:
            least = np.maximum(lowest, best.scores[:, -1])
            open_ = np.flatnonzero(least <= highest)
            chosen = open_[tree.may_hold(leaf, anchors.values[anchor[open_]], least[open_].astype(np.float64), highest[open_].astype(np.float64))]
            for k in range(0, len(chosen), ANCHORS):
                some = chosen[k:k + ANCHORS]
                own = anchors.take(anchor[some])
                scores = scores_of(own, rows)
                fits = (own.labels[:, None] != rows.labels) & (scores >= lowest[some, None]) & (scores <= highest[some, None])
                best.add(some, np.where(fits, scores, NONE), rows.ids)

        return best, look

    told = leaves.sparkSession.createDataFrame(pa.table({
        "pair": pa.array(np.arange(len(anchor))), "anchor_id": pa.array(anchors.ids[anchor]), "positive_id": positive, "positive_score": score}))
    return stored(best_rows(leaves, search_negatives, negatives).join(told, F.col("search") == F.col("pair")).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
        f"{folder}/negatives")


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, min_percent: int = 80, leaf_rows: int = 20_000,
         sample_rows: int = 20_000, block_anchors: int = 20_000) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, vector``, an array of whole numbers; other columns are ignored. A score is the
    inner product with the anchor, exact below 2**50. An anchor's positives are the ``positives`` rows of its
    label with the highest scores. For each of them the ``negatives`` highest-scoring rows of other
    labels are returned whose score is at most the positive's and at least ``min_percent`` percent of it. Equal scores
    are ranked by ``vec_id``. Fewer rows are returned where there are fewer, none where a positive's score is negative.

    Rows with a null in ``vec_id``, ``label`` or the vector take no part. Shorter vectors count as ending in zeros.
    Rows that repeat an id are rows of their own, but none is a positive of an anchor with that id. The tree is
    fitted on ``sample_rows`` rows and searched exactly; ``block_anchors`` anchors are sent to the tasks at a time.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    held = stored(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                              F.col("vector").cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(whole),
                  f"{folder}/rows")
    count, asked, width = held.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    if not (asked and width):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    missing = F.lit(width) - F.size("vector")
    held = held.withColumn("vector", F.when(missing > 0, F.concat("vector", F.array_repeat(F.lit(0).cast("long"), missing))).otherwise(F.col("vector")))
    sample = Vectors.of(held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow())
    sample = sample.take(np.argsort(sample.ids, kind="stable"))
    tree = HyperplaneTree(sample.values[np.random.default_rng(0).permutation(len(sample.ids))], leaf_rows * len(sample.ids) / count)
    leaves = with_leaves(held.drop("anchor"), tree, folder)
    fit_ranges(leaves, tree)
    blocks = math.ceil(asked / block_anchors)
    found = []
    for k in range(blocks):
        anchors = held.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k)).toArrow()
        if len(anchors):
            found.append(mine_block(leaves, tree, sample, Vectors.of(anchors), positives, negatives, min_percent, f"{folder}/{k}"))
    return reduce(DataFrame.unionByName, found)
