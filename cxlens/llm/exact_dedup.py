"""Exact dedup against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is reduced to one row
per digest, anti-joined with the index bucket by bucket, and what is new is appended. Only
40-byte rows move between tasks, never the texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.llm.batches import stored
from cxlens.session import run_folder


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """One row per known text (``digest``, ``keep_id``), stored under ``path``.

    An index stays where it is between sessions: open it again with the path and bucket count it
    was made with. Give it more buckets the more texts it will hold; each is sorted in one task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self._spark = spark
        self._name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        self._buckets = buckets
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def rows(self) -> DataFrame:
        return self._spark.table(self._name)

    def append(self, rows: DataFrame) -> None:
        """Add texts that the index does not hold yet, one file per bucket."""
        rows.select("digest", "keep_id").repartition(self._buckets, "digest").write.insertInto(self._name)
        self._spark.catalog.refreshTable(self._name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document whether it stays, and add the new texts to the index.

    Returns ``doc_id, keep_id, group_size, kept, digest``, one row per input row. Of equal texts
    new to the index the row with the largest ``doc_id`` stays; a text the index already holds
    keeps the document it came with, so a batch that is run again gets the same answer.
    ``group_size`` counts the batch's rows with that text. A null text equals an empty one. Of rows
    that repeat a ``doc_id`` with the same text one stays at most; a null ``doc_id`` stays only where
    no row of its text has an id, and then once. Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       text_digest(docs["text"]).alias("digest"))
    return judge(rows, index).drop("row")


def judge(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """``deduplicate`` for ``row`` (a unique number), ``doc_id, digest``; returns ``row`` too."""
    folder = run_folder(rows.sparkSession, "exact-dedup")
    digests = stored(rows, f"{folder}/digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.append(groups.join(index.rows().select("digest"), "digest", "left_anti"))
    # Written out, so that both sides of the later joins are shuffled by them and a text that holds
    # a large part of the rows can be split over tasks.
    known = stored(groups.select("digest", "group_size").join(index.rows(), "digest"), f"{folder}/groups")
    named = known.select(F.col("digest").alias("of"), F.col("keep_id").alias("name"))
    one = digests.join(named, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("name"))).groupBy("digest").agg(
        F.max("row").alias("keep_row"))
    stays = stored(known.join(one, "digest", "left"), f"{folder}/stays")
    return digests.join(stays, "digest").select(
        "row", "doc_id", "keep_id", "group_size", F.col("row").eqNullSafe(F.col("keep_row")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that ``deduplicate`` keeps, with all their columns."""
    # Written out with their numbers, which could be others if the rows were read again.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")),
                      f"{run_folder(docs.sparkSession, 'numbered')}/rows")
    rows = numbered.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), text_digest(F.col("doc.text")).alias("digest"))
    gone = judge(rows, index).where("not kept").select("row")
    return numbered.join(gone, "row", "left_anti").select("doc.*")
