"""The corpus pipeline on small made-up documents, from the raw table to token ids."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int"


def write_documents(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    texts = {k: " ".join(rng.sample(words, 400)) for k in range(40)}
    texts[100] = texts[3]                                 # a copy: the larger id stays
    texts[101] = texts[4] + " end"                        # a near copy: the smaller id stays
    texts |= {102: "too short", 103: None, 104: "", 105: "again and again " * 100}
    write_documents(spark, str(tmp_path), [(k, t, "aa", f"s{k % 3}" if k % 5 else None, 0, 9) for k, t in texts.items()])
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept["quality rules"] == [*range(40), 100, 101]
    assert kept["exact dedup"] == [k for k in kept["quality rules"] if k != 3]
    assert kept["near-duplicate dedup"] == [k for k in kept["exact dedup"] if k != 101]
    assert set(kept["source mixing"]) <= set(kept["near-duplicate dedup"])

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in tokens) == kept["source mixing"]
    assert all(r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in tokens)


def test_no_documents(spark, tmp_path):
    write_documents(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
