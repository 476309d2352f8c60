"""Find license notices and license texts in documents by diagonal voting.

Every run of a few words of a text is looked up among the runs of known templates. A hit votes for
the diagonal on which text and template lie side by side: the text word where the template would begin.
Neighbouring diagonals are merged, as a word added or lost moves the rest of the passage by one. A merged
passage counts if its hits cover enough of the template's words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Outside ASCII every character belongs to a word, inside only letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The Kelvin sign is the one character beyond A-Z whose lower case is in ASCII; the Angstrom sign takes its place.
KELVIN, ANGSTROM = "\u212a", "\u212b"


@dataclass(frozen=True)
class Template:
    """A known wording. ``run`` words are compared at a time; ``slack`` is the largest step between merged diagonals."""

    label: str
    words: tuple[str, ...]
    min_covered: float = 1.0
    run: int = 2
    slack: int = 0


def phrase(label: str, text: str) -> Template:
    """A wording that counts only word for word."""
    return Template(label, tuple(text.split()))


def passage(label: str, text: str) -> Template:
    """A longer wording of which a part may be changed or missing."""
    return Template(label, tuple(text.split()), min_covered=0.6, run=5, slack=6)


BASE = (phrase("mit", "mit license"), phrase("apache", "apache license"), phrase("gpl", "general public license"))

# Short notices, and the passages by which license texts are known, as the licenses word them.
TEMPLATES = (
    *BASE,
    phrase("bsd", "bsd license"),
    phrase("isc", "isc license"),
    phrase("mpl", "mozilla public license"),
    phrase("epl", "eclipse public license"),
    phrase("creative-commons", "creative commons"),
    phrase("cc-by", "cc by 3 0"),
    phrase("cc-by", "cc by 4 0"),
    phrase("cc-by-nc", "cc by nc"),
    phrase("cc-by-nd", "cc by nd"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc0", "cc0 1 0"),
    phrase("reserved", "all rights reserved"),
    passage("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                   "documentation files the software to deal in the software without restriction including without limitation the rights "
                   "to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    passage("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
                   "provided that the above copyright notice and this permission notice appear in all copies"),
    passage("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                   "following conditions are met redistributions of source code must retain the above copyright notice this list of "
                   "conditions and the following disclaimer"),
    passage("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www "
                      "apache org licenses license 2 0"),
    passage("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
                   "license as published by the free software foundation"),
    passage("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
                   "distributed with this file you can obtain one at"),
    passage("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
                         "compile sell or distribute this software"),
)


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    bare = F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit(KELVIN), F.lit(ANGSTROM))
    return F.array_remove(F.split(F.lower(bare), BETWEEN_WORDS), "")


def run_hash(words: Column, at: Column, length: int) -> Column:
    """Hash of ``length`` words from place ``at`` (from 0) on."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(length)))


def template_runs(docs: DataFrame, templates: tuple[Template, ...], length: int) -> DataFrame:
    """``hash, hits``: where the templates have each run of words, and its words."""
    runs = [(list(t.words[at:at + length]), number, at)
            for number, t in enumerate(templates) if t.run == length for at in range(len(t.words) - length + 1)]
    rows = docs.sparkSession.createDataFrame(runs, "words array<string>, template int, at int")
    return rows.groupBy(run_hash(F.col("words"), F.lit(0), length).alias(f"hash{length}")).agg(
        F.collect_list(F.struct("template", "at", "words")).alias(f"hits{length}"))


def votes(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Each run of words that a template has too: ``row, doc_id, n_words, word, template, at``.

    A last entry per document, at its end, has template -1, so that no document is missing. Texts are read
    once: the templates' runs, which are few, are sent to every task.
    """
    words, word = F.col("words"), F.col("word")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), words_of(docs["text"]).alias("words"))
    rows = rows.select("*", F.size("words").cast("long").alias("n_words"), F.posexplode(F.array_append("words", F.lit(""))).alias("word", "_"))
    lengths = sorted({t.run for t in templates})
    for length in lengths:
        known = F.broadcast(template_runs(docs, templates, length))
        rows = rows.join(known, run_hash(words, word, length) == known[f"hash{length}"], "left")
    at_end = word == F.col("n_words")
    met = reduce(or_, (F.col(f"hits{length}").isNotNull() for length in lengths), at_end)
    found = F.when(at_end, F.array(F.struct(F.lit(-1).alias("template"), F.lit(0).alias("at")))).otherwise(F.array())
    for length in lengths:
        # Hashes can be equal by chance: the words decide.
        equal = F.filter(F.coalesce(f"hits{length}", F.array()), lambda hit: hit["words"] == F.slice(words, word + 1, length))
        found = F.concat(found, F.transform(equal, lambda hit: F.struct(hit["template"].alias("template"), hit["at"].alias("at"))))
    return rows.where(met).select("row", "doc_id", "n_words", "word", F.explode(found).alias("hit")).select(
        "row", "doc_id", "n_words", "word", "hit.template", "hit.at")


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Where each document has the wording of a template: ``doc_id, n_words, spans``, one row per input row.

    A span has ``start_word, end_word`` (exclusive, from 0), ``template`` (its place in the list), ``label`` and
    ``covered``, the share of the template's words found there in order. Spans are sorted by place; a document
    without any has an empty list. A null text has no words; rows with a null or repeated ``doc_id``
    are documents like any other; other columns are ignored.
    """
    def of_template(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("template"))

    document = ["row", "doc_id", "n_words"]
    # All later steps group within a document, so this is the only shuffle.
    hits = votes(docs, templates).repartition("row")
    diagonals = hits.groupBy(*document, "template", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("places"), F.min("word").alias("first"), F.max("word").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > of_template([t.slack for t in templates]), F.lit(False))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order))
    run = of_template([t.run for t in templates])
    covered = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + run - 1))))
    passages = merged.groupBy(*document, "template", "passage").agg(
        F.min("first").alias("start_word"), F.max("last").alias("last"), F.flatten(F.collect_list("places")).alias("places"),
    ).withColumn("covered", F.size(covered) / of_template([len(t.words) for t in templates]))
    span = F.struct(F.col("start_word").cast("long").alias("start_word"), (F.col("last") + run).cast("long").alias("end_word"),
                    "template", of_template([t.label for t in templates]).alias("label"), "covered")
    counts = F.col("covered") >= of_template([t.min_covered for t in templates])
    return passages.groupBy(*document).agg(F.array_sort(F.collect_list(F.when(counts, span))).alias("spans")).drop("row")
