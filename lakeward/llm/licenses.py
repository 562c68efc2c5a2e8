"""License notices in a corpus: exact phrases, and passages that contain most words of a notice's template."""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A block ends with its line or sentence.
BLOCK_END = r"[\r\n]+|(?<=[.!?;])\s+"

#: Phrases that name a license wherever their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices of common licenses.
TEMPLATES = [
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def words(text: Column) -> Column:
    """Lower-cased words: digits, letters and all non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def template_index(docs: DataFrame, templates: list[tuple[str, str]], threshold: float) -> list[dict]:
    """Each template's words, rarest in the corpus first, and how many of them a block must have.

    The counts come from all documents; only those of template words, as
    many as the templates have, reach the driver.
    """
    sets = [(label, set(re.findall("[0-9a-z]+", text.lower()))) for label, text in templates]
    vocabulary = F.array(*map(F.lit, sorted(set().union(*(s for _, s in sets)))))
    used = docs.select(F.explode(F.array_intersect(words(F.col("text")), vocabulary)).alias("word"))
    counts = {r.word: r["count"] for r in used.groupBy("word").count().collect()}
    return [
        {"label": label, "words": sorted(s, key=lambda w: (counts.get(w, 0), w)), "need": math.ceil(threshold * len(s) - 1e-9),
         "span": window_words(text)}
        for (label, s), (_, text) in zip(sets, templates)
    ]


def window_words(template: str) -> int:
    """Words of the passage that a wrapped notice may take: a quarter more than its template has, and one."""
    size = len(re.findall("[0-9a-z]+", template.lower()))
    return size + size // 4 + 1


def template_matches(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8, index: list[dict] | None = None
) -> DataFrame:
    """Every text block that has at least ``threshold`` of a template's distinct words.

    An exact set-similarity join.  With words ordered by their frequency in
    the corpus, a block that misses few enough words of a template has one
    of its first ``size - need + 1``: only blocks with such a word are
    joined with the template, if they have enough words in all and enough
    of them are left from the shared one on.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id, block`` (its
    number in the text, from 0), ``text, label, containment``.  ``index`` may
    hold the templates' index, if it is known.
    """
    index = index or template_index(docs, templates, threshold)
    prefixes = [t["words"][: len(t["words"]) - t["need"] + 1] for t in index]
    first = F.array(*map(F.lit, sorted(set().union(*prefixes))))
    rows = [(w, at, i, t["label"], t["words"], t["need"]) for i, t in enumerate(index) for at, w in enumerate(prefixes[i])]
    table = docs.sparkSession.createDataFrame(
        rows, "word string, at int, template int, label string, template_words array<string>, need int"
    )
    # The expression names one word of every prefix; whole words are compared below.
    quick = "|".join(sorted({re.escape(w) for p in prefixes for w in p}))
    near = docs.filter(F.lower("text").rlike(quick))
    blocks = near.select("doc_id", F.posexplode(F.split("text", BLOCK_END)).alias("block", "text"))
    blocks = blocks.filter(F.lower("text").rlike(quick)).withColumn("words", F.array_distinct(words(F.col("text"))))
    shared = blocks.withColumn("word", F.explode(F.array_intersect("words", first)))
    pairs = shared.join(F.broadcast(table), "word").filter(
        (F.size("words") >= F.col("need")) & (F.size("template_words") - F.col("at") >= F.col("need"))
    )
    common = F.size(F.array_intersect("words", "template_words"))
    found = pairs.withColumn("common", common).filter("common >= need")
    return found.groupBy("doc_id", "block", "text", "label").agg(
        F.max(F.col("common") / F.size("template_words")).alias("containment")
    )


def wrapped_matches(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8, index: list[dict] | None = None
) -> DataFrame:
    """Every template of which a window of words has at least ``threshold`` of the distinct words.

    Windows (of ``window_words``) start at each word and run on over line and
    sentence ends, so notices that are wrapped at any width are found.  Such
    a window has one of the template's ``size - need + 1`` rarest words: only
    the surroundings of those are compared.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id, label, containment``.
    """
    index = index or template_index(docs, templates, threshold)
    array = lambda values: F.array(*map(F.lit, sorted(values)))
    enough = lambda have: reduce(or_, [F.size(F.array_intersect(have, array(t["words"]))) >= t["need"] for t in index])
    vocabulary = array({w for t in index for w in t["words"]})
    # The array of one element has the words of a text looked up once for all templates.
    near = docs.filter(F.exists(F.array(F.array_intersect(words(F.col("text")), vocabulary)), enough))
    rows = [(w, i, t["label"], t["words"], t["need"], t["span"]) for i, t in enumerate(index) for w in t["words"][: len(t["words"]) - t["need"] + 1]]
    table = docs.sparkSession.createDataFrame(
        rows, "word string, template int, label string, template_words array<string>, need int, span int"
    )
    first, reach = array({r[0] for r in rows}), max(t["span"] for t in index) - 1
    near = near.select("doc_id", words(F.col("text")).alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(first, F.get("words", i)))
    start = F.greatest(F.col("at") - reach, F.lit(0))
    around = near.select("doc_id", "words", F.explode(places).alias("at")).select(
        "doc_id", F.get("words", "at").alias("word"), F.slice("words", start + 1, F.col("at") - start + reach + 1).alias("around")
    )
    common = lambda part: F.size(F.array_intersect(part, "template_words"))
    pairs = around.join(F.broadcast(table), "word").filter(common(F.col("around")) >= F.col("need"))
    windows = F.transform(F.sequence(F.lit(1), F.size("around")), lambda i: common(F.slice("around", i, F.col("span"))))
    found = pairs.withColumn("common", F.array_max(windows)).filter("common >= need")
    return found.groupBy("doc_id", "label").agg(F.max(F.col("common") / F.size("template_words")).alias("containment"))


def _places(phrase: str) -> Column:
    """Word positions where the phrase starts."""
    parts = phrase.split(" ")
    here = lambda i: F.slice("words", i + 1, len(parts)) == F.array(*map(F.lit, parts))
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))), here)
    spelled = F.lower("text").rlike(NOT_WORD.join(parts))
    return F.when(spelled, starts).otherwise(F.array().cast("array<int>"))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licenses named in whole documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns per input row ``doc_id, n_words``, ``places`` (sorted word
    positions, from 0, where a phrase of ``PHRASES`` starts),
    ``base_labels`` (the phrases' labels), ``labels`` (those and the labels
    of matching templates) and ``score`` (1 with a phrase, else the largest
    share of a template's words in one block or window, or 0).  A null text has no
    words.  Rows that repeat a ``doc_id`` share the labels of their
    templates.  An empty table gives no rows.
    """
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    index, columns = template_index(plain, templates, threshold), ["doc_id", "label", "containment"]
    matches = template_matches(plain, templates, threshold, index).select(columns)
    matches = matches.union(wrapped_matches(plain, templates, threshold, index).select(columns)).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment")
    )
    found = plain.withColumn("words", words(F.col("text")))
    found = found.select("doc_id", F.size("words").alias("n_words"), *[_places(p).alias(label) for p, label in PHRASES.items()])
    labels = [F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label)) for label in PHRASES.values()]
    found = found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"),
        F.array_sort(F.concat(*[F.col(f"`{label}`") for label in PHRASES.values()])).alias("places"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base_labels"),
    )
    return found.join(matches, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "places", "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
