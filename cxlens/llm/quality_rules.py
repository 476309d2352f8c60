"""Quality rules: measures of each text, and lines that many documents of a host share.

A line found in a large part of a host's documents is boilerplate. It is removed, and a document
that was little else is rejected. Copies of one document must not make all of its lines
boilerplate, so rows of a host with the same text count as one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cxlens.llm.batches import stored, utf8
from cxlens.session import run_folder

SYMBOLS = b"#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated windows of three."""
    words = text.split()
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 3:
        a = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = a[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ a[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ a[2:]
        windows = windows * np.uint64(0x165667B19E3779F9)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            found, inside = np.isin(windows, twice), np.zeros(len(words), bool)
            for k in range(3):
                inside[k:len(words) - 2 + k] |= found
            repeated = int(inside.sum())
    return len(words), len(b"".join(words).decode()), symbols, len(lines) - len(set(lines)), repeated


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_measures(t) for t in texts], columns=MEASURES, dtype="int64")


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hash(line: Column) -> Column:
    """Hash of a line without outer white space and case; null for an empty one."""
    bare = F.trim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(F.lower(bare)))


def common_lines(docs: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """Each host's lines found in over ``max_share`` of its different texts and over ``min_documents`` of them.

    Returns ``host, common`` (line hashes), one row per host with any; ``docs`` has ``source``, the host.
    A host has at most its mean line count divided by ``max_share`` of them.
    """
    folder = run_folder(docs.sparkSession, "common-lines")
    hashes = F.array_distinct(F.array_compact(F.transform(lines_of(docs["text"]), line_hash)))
    held = stored(docs.select(F.col("source").cast("string").alias("host"), F.xxhash64(docs["text"]).alias("text_hash"), hashes.alias("lines")),
                  f"{folder}/lines")
    texts = stored(held.distinct(), f"{folder}/texts")
    limits = texts.groupBy("host").agg(F.greatest(F.count(F.lit(1)) * max_share, F.lit(min_documents)).alias("most")).select(
        F.col("host").alias("of"), "most")
    lines = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    return lines.join(limits, F.col("host").eqNullSafe(F.col("of"))).where("documents > most").groupBy("host").agg(
        F.collect_list("line").alias("common"))


def apply_rules(docs: DataFrame, max_share: float = 0.2, min_documents: int = 20, min_left: float = 0.3,
                min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Judge every document and remove boilerplate lines from its text.

    Returns a frame with one row per input row: ``doc`` (the row with its columns), ``clean_text``,
    ``measures`` (see ``text_measures``), ``base_failed`` (under ``min_words`` words, or over
    ``max_repeated`` of them in repeated windows) and ``kept``. A document also fails if common lines
    leave less than ``min_left`` of its characters. A host with ``min_documents`` different texts or fewer is too small
    to tell what is boilerplate, so its lines all stay. A null text has no words and fails; a null source
    is a host of its own. ``docs`` needs ``text`` and ``source``; other columns are carried.
    """
    common = stored(common_lines(docs, max_share, min_documents), f"{run_folder(docs.sparkSession, 'quality')}/common")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    rows = rows.join(common, F.col("doc.source").cast("string").eqNullSafe(F.col("host")), "left")
    lines = lines_of(F.col("doc.text"))
    stays = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("common", line_hash(line)), F.lit(False)))
    clean = F.when(F.col("common").isNull(), F.col("doc.text")).otherwise(F.array_join(stays, "\n"))
    rows = rows.select("doc", clean.alias("clean_text"), measures_of(utf8(F.col("doc.text"))).alias("measures"))
    few = F.col("measures.n_words") < min_words
    repetitive = F.col("measures.n_repeat_words") > max_repeated * F.col("measures.n_words")
    depleted = F.length("clean_text") < min_left * F.length("doc.text")
    return rows.withColumn("base_failed", few | repetitive).withColumn(
        "kept", ~(F.col("base_failed") | F.coalesce(depleted, F.lit(False))))


def keep_good(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass, with all their columns and without boilerplate lines in ``text``."""
    good = apply_rules(docs, **limits).where("kept")
    return good.select(*(F.col("clean_text").alias(c) if c.lower() == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
