"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts the letters of a word from the letters
before it. The models share one sorted array of hashed letter sequences, with one column of
probabilities per language. A text gets the language whose model needs the fewest bits per letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.batches import map_rows

WORDS = re.compile(r"[^\W\d_]+")

UNKNOWN = "und"

# Odd factor of the rolling hash over code points, the discount of every count, and the code points
# that mark the start and end of a word.
FACTOR, DISCOUNT, EDGE = np.uint64(0x9E3779B97F4A7C15), 0.75, 1

# Chance of a letter that no model has seen, and words whose scores a process remembers.
UNSEEN, REMEMBERED = 1e-5, 400_000


def mixed(total: np.ndarray, length: int) -> np.ndarray:
    return (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(length)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length, FACTOR)]))


def sequence_hashes(codes: np.ndarray) -> np.ndarray:
    """One hash per row of code points."""
    length = codes.shape[1]
    return mixed((codes.astype(np.uint64) + np.uint64(1)) @ powers(length)[:length][::-1], length) if length else np.zeros(len(codes), np.uint64)


def rolling_hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length from 1 on, hashes of the sequences of code points that end at each place."""
    codes = codes.astype(np.uint64) + np.uint64(1)
    found, total = [], np.zeros(len(codes), np.uint64)
    for k, power in enumerate(powers(longest)[:longest]):
        total[k:] += codes[:len(codes) - k] * power
        found.append(mixed(total, k + 1))
    return found


class LanguageModels:
    """Kneser-Ney models of all languages up to ``order`` letters, fitted on word counts per language."""

    def __init__(self, words: dict[str, Counter], order: int):
        self.languages, self.order = sorted(words), order
        self.limits: dict[str, float] = {}
        chances, weights = defaultdict(dict), defaultdict(dict)
        for column, language in enumerate(self.languages):
            self._fit(words[language], column, chances, weights)
        self._tables = []
        for k in range(order):
            self._tables.append((self._sorted(chances[k], k + 1), self._sorted(weights[k], k)))

    def _fit(self, words: Counter, column: int, chances: dict, weights: dict) -> None:
        """Counts by length; below the full length a sequence counts once for each letter found before it."""
        full = Counter()
        for word, times in words.items():
            marked = chr(EDGE) * (self.order - 1) + word + chr(EDGE)
            for end in range(self.order, len(marked) + 1):
                full[marked[end - self.order:end]] += times
        counts = [full]
        for _ in range(self.order - 1):
            counts.append(Counter(sequence[1:] for sequence in counts[-1]))
        lower: dict[str, float] = {}
        for k, found in enumerate(reversed(counts)):
            totals, kinds = Counter(), Counter()
            for sequence, times in found.items():
                totals[sequence[:-1]] += times
                kinds[sequence[:-1]] += 1
            now = {}
            for sequence, times in found.items():
                before = sequence[:-1]
                below = lower[sequence[1:]] if k else UNSEEN
                now[sequence] = (times - DISCOUNT + DISCOUNT * kinds[before] * below) / totals[before]
                chances[k].setdefault(sequence, {})[column] = now[sequence]
            for before, total in totals.items():
                weights[k].setdefault(before, {})[column] = DISCOUNT * kinds[before] / total
            lower = now

    def _sorted(self, rows: dict[str, dict[int, float]], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the sequences in order, and a row of values per hash; NaN where a language has none."""
        codes = np.array([list(map(ord, s)) for s in rows], np.uint64).reshape(len(rows), length)
        keys = sequence_hashes(codes)
        values = np.full((len(rows), len(self.languages)), np.nan)
        for k, row in enumerate(rows.values()):
            values[k, list(row)] = list(row.values())
        order = np.argsort(keys)
        return keys[order], values[order].astype(np.float32)

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
        known, values = table
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where((known[at] == keys)[:, None], values[at], np.float32(np.nan))

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language's model needs for each word and its end."""
        text = "".join(chr(EDGE) * (self.order - 1) + w + chr(EDGE) for w in words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = rolling_hashes(codes, self.order)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + self.order
        starts = np.cumsum(sizes) - sizes
        read = np.ones(len(codes), bool)
        for k in range(self.order - 1):
            read[starts + k] = False
        at = np.flatnonzero(read)
        chance = np.full((len(at), len(self.languages)), UNSEEN, np.float32)
        for k, (chances, weights) in enumerate(self._tables):
            seen = self._look_up(chances, hashes[k][at])
            weight = self._look_up(weights, hashes[k - 1][at - 1] if k else np.zeros(len(at), np.uint64))
            chance = np.where(np.isnan(seen), chance * np.where(np.isnan(weight), 1, weight), seen)
        return np.add.reduceat(-np.log2(chance), np.cumsum(sizes - self.order + 1) - (sizes - self.order + 1), axis=0)


class Identifier:
    """Applies the models to texts and remembers the scores of words."""

    def __init__(self, models: LanguageModels):
        self._models, self._place = models, {}
        self._bits = np.empty((REMEMBERED, len(models.languages)), np.float32)

    def bits_per_letter(self, text: str) -> np.ndarray | None:
        """Cross-entropy of a text's words under each language; None if it has no letter."""
        words = WORDS.findall(text.lower())
        if not any(map(str.isalpha, "".join(words))):
            return None
        total, letters, place = np.zeros(len(self._models.languages)), 0, self._place
        for k in range(0, len(words), REMEMBERED // 4):
            part = words[k:k + REMEMBERED // 4]
            new = [w for w in dict.fromkeys(part) if w not in place]
            if len(place) + len(new) > REMEMBERED:
                place.clear()
                new = list(dict.fromkeys(part))
            if new:
                self._bits[len(place):len(place) + len(new)] = self._models.word_bits(new)
                place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
            total += self._bits[np.fromiter(map(place.__getitem__, part), np.int64, len(part))].sum(0, dtype=np.float64)
            letters += sum(map(len, part)) + len(part)
        return total / letters

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of the evidence (0 to 1), and whether the text is unlike that language too."""
        bits = self.bits_per_letter(text or "") if self._models.languages else None
        if bits is None:
            return UNKNOWN, 0.0, True
        best = int(bits.argmin())
        language = self._models.languages[best]
        return language, float(1 / np.exp2((bits.min() - bits) * 4).sum()), bool(bits[best] > self._models.limits[language])


def sampled(docs: DataFrame, per_language: int) -> list[tuple[str, int, str]]:
    """Up to ``per_language`` different texts of each language, as (lang, rank, text), the same in every run.

    Texts are chosen by their hash, in the share that gives somewhat more than are needed; only those are moved.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("texts"))
    share = F.least(F.lit(1.0), (1.3 * per_language + 50) / F.col("texts"))
    near = labelled.join(F.broadcast(sizes), "lang").where((F.pmod("hash", F.lit(1 << 20)) + 0.5) / (1 << 20) <= share)
    texts = near.groupBy("lang", "hash").agg(F.min("text").alias("text")).orderBy("lang", "hash").collect()
    found, place = [], Counter()
    for lang, _, text in texts:
        place[lang] += 1
        if place[lang] <= per_language:
            found.append((lang, place[lang], text))
    return found


def fit(docs: DataFrame, per_language: int = 500, order: int = 5, accepted: float = 0.99) -> LanguageModels:
    """Fit the models on at most ``per_language`` whole texts of each language.

    ``docs`` has ``text, lang``; rows without a language or a text are left out, and so are languages whose sample
    has no word. A fifth of the sample sets the limits: the bits per letter that the share ``accepted`` of a
    language's own texts stay under. Only the sample comes to the driver. Without any labelled text there are
    no languages, and every text is unknown.
    """
    sample, words = sampled(docs, per_language), defaultdict(Counter)
    for lang, rank, text in sample:
        if rank % 5:
            words[lang].update(WORDS.findall(text.lower()))
    models = LanguageModels({lang: found for lang, found in words.items() if found}, order)
    identifier, spent = Identifier(models), defaultdict(list)
    for lang, rank, text in sample:
        bits = identifier.bits_per_letter(text) if rank % 5 == 0 and lang in models.languages else None
        if bits is not None:
            spent[lang].append(bits[models.languages.index(lang)])
    models.limits = {lang: float(np.quantile(spent[lang], accepted)) if spent[lang] else np.inf for lang in models.languages}
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score, rejected``, one row per input row.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter. ``rejected`` marks texts that
    are unlike the documents the best language was learned from. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        predict = Identifier(shared.value).predict

        def row(doc_id, text):
            yield doc_id, *predict(text)

        return row

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(rows, make, "doc_id long, lang_pred string, score double, rejected boolean")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
