"""Prepare a corpus for training: filter, deduplicate, mix the sources and encode.

Each stage takes the documents the one before it kept, as reread from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cxlens.llm import bpe, exact_dedup, mixing, quality_rules, queries, simhash
from cxlens.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines their host repeats everywhere."""
    return quality_rules.keep_good(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs, queries.new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that the sources have their target shares; some come up to three times."""
    return mixing.draw(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: the training rows."""
    return bpe.encode_documents(docs, bpe.tokenizer_text())


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and reread."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = queries.documents(spark, sf_dir)
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
