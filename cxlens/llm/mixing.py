"""Mix sources to target weights by systematic sampling.

Within a source every document is expected equally often in the mix. Laid end to end, sorted by
size, these expected copies form a line; a document is taken once for each whole number its
stretch covers after one random shift. Documents of similar size lie together, so a source's
words miss their target by little more than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.llm.batches import stored
from cxlens.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"

# The random shift is a multiple of 1/1024, so that adding it to whole expected copies is exact.
SHIFTS, TRIALS = 1024, 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, over the distinct sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def target_sizes(sizes: DataFrame, weights: DataFrame, most_copies: float = 3.0) -> DataFrame:
    """Share the total size among sources by weight, none getting over ``most_copies`` times its own.

    ``sizes`` has ``source, source_size`` and ``weights`` has ``source, weight`` (positive), one row
    per source; what a full source can't take goes to the others by weight. Sources fill up in the
    order of capacity per weight, so one pass over them in that order finds the common level. The
    list of sources is sorted in one task: it is the mix's recipe, not data.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy("room", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    known = weights.select(F.col("source").alias("named"), "weight")
    filled = (
        sizes.join(known, sizes["source"].eqNullSafe(known["named"]))
        .withColumn("room", F.lit(most_copies) * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) - most_copies * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(every)["level"])
    )
    return filled.select("source", "source_size", F.least(
        F.lit(most_copies) * F.col("source_size"), F.coalesce("level", "room") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: DataFrame | None = None, most_copies: float = 3.0, seed: int = 0) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies``.

    ``weights`` has ``source, weight``; without it sources weigh 1, 2, 3 in turn, and sources it leaves
    out are not taken. The mix has as many words as the sources with a weight. One row per input row; a null text has size 0, a null source is a source of
    its own, rows with a null or repeated ``doc_id`` are documents like any other. The same rows
    and seed give the same mix, however they are partitioned. Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text")
    return allot(rows, weights, most_copies, seed).drop("row")


def allot(rows: DataFrame, weights: DataFrame | None, most_copies: float, seed: int) -> DataFrame:
    """``mix`` for ``row`` (a unique number), ``doc_id, source, text``; returns ``row`` too."""
    folder = run_folder(rows.sparkSession, "mixing")
    sizes = stored(rows.select("row", F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               word_count(rows["text"]).alias("size")), f"{folder}/sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(target_sizes(totals, cycled_weights(totals) if weights is None else weights, most_copies), f"{folder}/targets")
    # A row's place: number of its range in the upper bits, place within the range in the lower.
    line = ["source", "size", "doc_id", "row"]
    placed = stored(sizes.repartitionByRange(*line).sortWithinPartitions(*line).withColumn("place", F.monotonically_increasing_id()),
                    f"{folder}/line").withColumn("range", F.shiftright("place", 33))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        F.col("source").alias("of"), F.col("range").alias("in"), (F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("start"))
    targets = targets.withColumnRenamed("source", "named")
    rate = F.when(F.col("source_size") == 0, F.lit(1.0)).otherwise(F.col("target") / F.nullif("source_size", F.lit(0)))
    rank = F.col("place") - F.col("start")
    rated = placed.join(starts, (placed["range"] == starts["in"]) & placed["source"].eqNullSafe(starts["of"])).join(
        targets, placed["source"].eqNullSafe(targets["named"]), "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", rank.alias("rank"), rate.alias("rate"))

    def copies(shift: Column) -> Column:
        return F.floor((F.col("rank") + 1) * F.col("rate") + shift) - F.floor(F.col("rank") * F.col("rate") + shift)

    # Of a few random shifts each source gets the one whose words come nearest to its target.
    first = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(SHIFTS // TRIALS))
    trials = [(first + k * (SHIFTS // TRIALS)) / SHIFTS for k in range(TRIALS)]
    misses = [F.struct(F.abs(F.sum(copies(t) * F.col("size")) - F.first("target")).alias("miss"), F.first(t).alias("shift")) for t in trials]
    shifts = rated.groupBy("source").agg(F.array_min(F.array(*misses))["shift"].alias("shift")).withColumnRenamed("source", "of")
    return rated.join(shifts, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "doc_id", "source", "size", "source_size", "target", F.coalesce(copies(F.col("shift")), F.lit(0)).alias("copies"))


def draw(docs: DataFrame, weights: DataFrame | None = None, most_copies: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: each row as many times as ``mix`` takes it, whatever its id."""
    # Written out with their numbers, which could be others if the rows were read again.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")),
                      f"{run_folder(docs.sparkSession, 'mixed')}/rows")
    rows = numbered.select("row", "doc.doc_id", "doc.source", "doc.text")
    taken = allot(rows, weights, most_copies, seed).where("copies > 0").select("row", F.sequence(F.lit(1), F.col("copies").cast("int")).alias("each"))
    return numbered.join(taken, "row").select("doc", F.explode("each")).select("doc.*")
