"""Corpus jobs over a folder of tables: each reads its table whole and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.llm import (
    bpe,
    exact_dedup,
    hard_negatives,
    language_id,
    lexical_search,
    license_scan,
    lm_scoring,
    mixing,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
)
from cxlens.session import run_folder


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def new_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index with as many buckets as the session's shuffles have partitions."""
    return exact_dedup.DigestIndex(spark, f"{run_folder(spark, 'digest-index')}/index", int(spark.conf.get("spark.sql.shuffle.partitions")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words each document gives to a mix of the sources by weights 1, 2, 3."""
    mixed = mixing.mix(documents(spark, sf_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of each document and whether it passes the quality rules."""
    return quality_rules.apply_rules(documents(spark, sf_dir)).select("doc.doc_id", "measures.*", "base_failed", "kept")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, sf_dir), shingle_words=4, max_bits=4)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(documents(spark, sf_dir), bpe.tokenizer_text())


def text_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for each text, judged against a new digest index."""
    found = exact_dedup.deduplicate(documents(spark, sf_dir), new_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return token_counts.section_tokens(documents(spark, sf_dir), bpe.tokenizer_text())


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts of the base kinds and all spans."""
    found = secret_scan.find_secrets(documents(spark, sf_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = [F.size(F.filter(F.col("spans.kind"), lambda found: found == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(language_id.fold(F.col("doc_id"), 3) == 1, F.lit(False))
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document under a model learned from six sevenths of them."""
    held_out = F.coalesce(language_id.fold(F.col("doc_id"), 7) == 2, F.lit(False))
    return lm_scoring.score(documents(spark, sf_dir), held_out, lm_scoring.rank_text())


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to find copies of test questions."""
    return lexical_search.search(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in each document: places of the three commonest, and labels of all."""
    found = license_scan.find_licenses(documents(spark, sf_dir))
    base = F.filter("spans", lambda span: span["template"] < len(license_scan.BASE))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["start_word"]).alias("first_word"),
        F.array_max(base["start_word"]).alias("last_word"), label_list(base).alias("base_labels"), label_list(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.covered"), F.lit(0.0)).alias("score"), "spans")


def label_list(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")


def hard_negative_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for a hundredth of the embeddings, as whole numbers of 1/256.

    Every seventh row gets the next label, so that mislabelled rows, which mining is there to bring up, exist.
    """
    rows, number = spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return hard_negatives.mine(rows.select(
        "vec_id", F.when(number % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))).alias("vector")), number % 100 == 0)
