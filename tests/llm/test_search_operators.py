"""Searches and scans against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cxlens.llm import hard_negatives, lexical_search, license_scan, queries
from cxlens.llm.hyperplane_tree import HyperplaneTree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# "rank" and "row" clash with names that the operators use.
DOCS = "doc_id long, text string, rank int, row string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> Counter:
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total, found = sum(sum(c.values()) for _, c in held), Counter()
    holders = Counter(t for _, c in held for t in c)
    for item_id, text in items:
        scored = []
        for doc_id, counts in held:
            long = 75 + 25 * sum(counts.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * long))
                        for t in terms(text) if counts[t])
            if score:
                scored.append((-score, doc_id is None, doc_id))
        found.update((item_id, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scored)[:top]))
    return found


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_search_equals_plain_scores(spark, part_bytes):
    rng, words = random.Random(1), ["alpha", "Beta", "GAMMA", "élan", "x1", "的", "rare", "zeta", "Éta", "k", "7"]

    def text(most):
        return "".join(rng.choice(words) + rng.choice([" ", "-", "_", "\x1c", "\n", ", "]) for _ in range(rng.randint(0, most)))

    docs = [(k, text(30)) for k in range(300)] + [(400, None), (401, ""), (402, "?!"), (None, "rare rare"), (403, "alpha " * 20_000)]
    docs += [(500 + k, docs[0][1] or "k") for k in range(30)]
    items = [(k, text(12)) for k in range(20)] + [(30, None), (31, "unseen"), (32, "rare rare 的"), (32, "k")]
    found = lexical_search.search(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(5),
                                  spark.createDataFrame(items, "item_id long, text string"), top=7, part_bytes=part_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_search(docs, items, 7)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b", 1, "x")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.withColumn("text", F.lit(None)), items).count() == 0


def test_phrases_are_found_word_for_word(spark):
    rng = random.Random(2)
    parts = ["MIT", "mit", "License", "LICENSE", "apache", "General", "public", "license", "K", "İ", "é", "the", "mit\nlicense", "a_b"]
    texts = [rng.choice(["", " "]) + "".join(rng.choice(parts) + rng.choice([" ", "-", "_", ".", ""]) for _ in range(rng.randint(0, 40))) for _ in range(500)]
    rows = [*enumerate(texts), (600, None), (600, "MIT License " * 5000), (None, "mit license")]
    found = license_scan.find_licenses(spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS), license_scan.BASE).collect()
    want = []
    for doc_id, text in rows:
        words = terms(text)
        spans = [(at, at + len(t.words), k) for at in range(len(words)) for k, t in enumerate(license_scan.BASE) if tuple(words[at:at + len(t.words)]) == t.words]
        want.append((doc_id, len(words), tuple(spans)))
    assert Counter((r.doc_id, r.n_words, tuple((s.start_word, s.end_word, s.template) for s in r.spans)) for r in found) == Counter(want)


def test_changed_license_texts_are_found(spark):
    rng = random.Random(3)
    passages = [t for t in license_scan.TEMPLATES if t.slack]
    rows, want = [], []
    for k, template in enumerate(passages):
        words = list(template.words)
        del words[12]
        words[18:18] = ["added", "words"]
        around = [rng.choice(["free", "of", "the", "software", "to", "use", "copy"]) for _ in range(200)]
        rows += [(k, " ".join([*around[:100], *words, *around[100:]])), (100 + k, " ".join(rng.sample(words, len(words))))]
        want.append((k, template.label))
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [s for s in r.spans if license_scan.TEMPLATES[s.template].slack] for r in found}
    assert sorted((k, s.label) for k, each in spans.items() for s in each) == want
    assert all(abs(spans[k][0].start_word - 100) <= 1 and abs(spans[k][0].end_word - 101 - len(t.words)) <= 1 for k, t in enumerate(passages))
    assert license_scan.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_license_columns(spark, tmp_path):
    rows = [(1, "Mit-License, then the General Public License. All rights reserved. MIT license"), (2, None), (3, "licensed")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:8] for r in queries.licenses(spark, str(tmp_path)).collect()}
    assert found == {1: (12, 3, 0, 10, "gpl,mit", "gpl,mit,reserved", 1.0), 2: (0, 0, None, None, "", "", 0.0), 3: (1, 0, None, None, "", "", 0.0)}


def plain_negatives(rows: list[tuple]) -> Counter:
    """Negatives of the rows whose id is divisible by 10, three for each of three positives."""
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and None not in v]
    found = Counter()
    for a, (anchor, label, vector) in enumerate(rows):
        if anchor % 10 == 0:
            score = [sum(x * y for x, y in zip(vector, v, strict=False)) for *_, v in rows]
            order = sorted(range(len(rows)), key=lambda k: (-score[k], rows[k][0]))
            for p in [k for k in order if rows[k][1] == label and rows[k][0] != anchor][:3]:
                close = [k for k in order if rows[k][1] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]][:3]
                found.update((anchor, rows[p][0], n + 1, rows[k][0], score[p], score[k]) for n, k in enumerate(close))
    return found


@pytest.mark.parametrize("limits", [{}, {"leaf_rows": 20, "sample_rows": 200, "block_anchors": 7}])
def test_hard_negatives_equal_plain_search(spark, limits):
    rng = np.random.default_rng(4)
    centres = rng.integers(-300, 300, (12, 6))
    rows = [(k, k % 3, (centres[k % 12] + rng.integers(-9, 9, 6)).tolist()) for k in range(500)]
    rows += [(600 + k, k % 2, centres[0].tolist()) for k in range(200)]  # equal vectors, which no split can part
    rows += [(900, None, [1] * 6), (901, 1, None), (910, 1, [1, None, 3, 4, 5, 6]), (920, 2, [250, 1]), (930, 1, []), (None, 1, [9] * 6), (940, 7, [5] * 6)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, vector array<long>, leaf int, anchor string").repartition(4)
    found = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=3, **limits)
    assert Counter(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == plain_negatives(rows)
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == hard_negatives.mine(frame, F.lit(False)).count() == 0


def test_tree_skips_leaves_but_no_row():
    rng = np.random.default_rng(5)
    rows = np.concatenate([centre + rng.integers(-20, 20, (60, 4)) for centre in rng.integers(-2000, 2000, (30, 4))]).astype(float)
    tree = HyperplaneTree(rows[::5], 20, ways=5)
    leaves, scores = tree.leaves_of(rows), rows @ rows.T
    for leaf in range(len(tree.paths)):
        if (leaves == leaf).any():
            tree.widen(leaf, rows[leaves == leaf])
    low, high = scores.max(1) * 0.95, scores.max(1)
    looked = 0
    for leaf in range(len(tree.paths)):
        inside = scores[:, leaves == leaf]
        needed = ((inside >= low[:, None]) & (inside <= high[:, None])).any(1)
        found = tree.may_hold(leaf, rows, low, high)
        looked += len(found)
        assert set(np.flatnonzero(needed)) <= set(found.tolist())
    assert looked < 0.5 * len(rows) * len(tree.paths)
