r"""Finding license notices by an exact set-similarity join of text blocks and templates.

Texts are cut into overlapping blocks of words.  A block matches a template when it holds
at least a given share of the template's distinct words (containment).  Words are ordered by
how many documents hold them, rarest first, so three filters find every match cheaply:

* prefix: a match must hold one of the template's ``n - need + 1`` rarest words;
* length: a block needs at least ``need`` template words of any kind;
* position: the words that come after the first common one must suffice for the rest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of ASCII digits, lower-case letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Blocks start every STEP words and hold twice as many, so any passage of STEP words lies whole in one.
STEP = 64


class Template(NamedTuple):
    """A notice to find. A phrase counts only where its words stand consecutively."""
    label: str
    words: str
    phrase: bool = False


#: Short statements that name a license.
PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)
#: Opening sentences of license texts and customary notices in source files.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files to deal in the software without restriction"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file "
                         "except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of "
                    "the gnu general public license as published by the free software foundation"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
)


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; null counts as empty."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def strings(values) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def rarest_first(docs: DataFrame, vocabulary: set[str], text: str) -> list[str]:
    """The templates' words by number of documents that hold them, over all documents.

    Only one count per template word reaches the Spark driver.
    """
    held = docs.select(F.explode(F.array_intersect(words_of(F.col(text)), strings(sorted(vocabulary)))).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def license_matches(docs: DataFrame, templates=PHRASES + NOTICES, containment: float = 0.8,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every match of a template in a block of a document.

    Returns ``doc_id``, ``text_key`` (a hash that tells texts with one id apart), ``label``,
    ``phrase``, ``start`` (a word position, from 0) and ``containment``.  A phrase gives one row
    for each place where it stands; a notice gives one for each block, which starts at ``start``.
    Null and empty texts match nothing; rows repeated whole give their matches once.
    """
    if any(len(t.words.split()) > STEP for t in templates):
        raise ValueError(f"templates may have {STEP} words at most")
    order = rarest_first(docs, {w for t in templates for w in t.words.split()}, text)
    rank = {w: i for i, w in enumerate(order)}
    index, prefixes = [], set()
    for t in templates:
        words = sorted(set(t.words.split()), key=rank.get)
        need = len(words) if t.phrase else math.ceil(containment * len(words))
        for position, word in enumerate(words[:len(words) - need + 1]):
            prefixes.add(word)
            index.append(F.struct(F.lit(word).alias("word"), F.lit(t.label).alias("label"),
                                  F.lit(t.phrase).alias("phrase"), F.lit(position).alias("position"),
                                  F.lit(need).alias("need"), strings(words).alias("template"),
                                  strings(t.words.split()).alias("in_order")))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        words_of(F.col(text)).alias("words"))
            .where(F.arrays_overlap("words", strings(sorted(prefixes)))))
    starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / STEP).cast("int"))
    blocks = (rows.withColumn("block", F.explode(starts))
              .select("doc_id", "text_key", (F.col("block") * STEP).alias("block"),
                      F.slice("words", F.col("block") * STEP + 1, 2 * STEP).alias("words"))
              .withColumn("known", F.array_intersect(strings(order), F.col("words"))))
    common = F.array_intersect("template", "known")
    after = F.least(F.size("template") - F.col("position"), F.size("known") - F.col("at"))
    found = (blocks.select("*", F.posexplode("known").alias("at", "word"))
             .join(F.broadcast(index), "word")
             .where((F.size("known") >= F.col("need")) & (after >= F.col("need")))
             .withColumn("common", common)
             .where((F.size("common") >= F.col("need")) & (F.col("word") == F.col("common")[0])))
    length = F.size("in_order")
    places = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)),
                      lambda i: F.slice("words", i + 1, length) == F.col("in_order"))
    start = F.explode(F.when(F.col("phrase"), places).otherwise(F.array(F.lit(0))))
    return (found.withColumn("start", start)
            .select("doc_id", "text_key", "label", "phrase", (F.col("block") + F.col("start")).alias("start"),
                    (F.size("common") / F.size("template")).alias("containment"))
            .dropDuplicates(["doc_id", "text_key", "label", "phrase", "start"]))


def scan_licenses(docs: DataFrame, templates=PHRASES + NOTICES, containment: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add to every row of ``docs`` what licenses its text names.

    * ``n_words``: words of the text.
    * ``n_phrases``, ``first_phrase``, ``last_phrase``: the number of places with a license
      phrase, and the first and last word position of one (null without any).
    * ``phrase_labels``, ``labels``: labels from phrases only, and from phrases and notices;
      distinct, sorted and joined by commas, empty without any.
    * ``score``: the highest containment found, 0 without any.

    Existing columns of these names are replaced.  Null texts count as empty.
    """
    kept = [c for c in docs.columns if c not in (
        "n_words", "n_phrases", "first_phrase", "last_phrase", "phrase_labels", "labels", "score")]
    phrase = F.col("phrase")
    per_text = (license_matches(docs, templates, containment, doc_id, text)
                .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
                .agg(F.count(F.when(phrase, 1)).alias("n_phrases"),
                     F.min(F.when(phrase, F.col("start"))).alias("first_phrase"),
                     F.max(F.when(phrase, F.col("start"))).alias("last_phrase"),
                     F.collect_set(F.when(phrase, F.col("label"))).alias("phrase_labels"),
                     F.collect_set("label").alias("labels"), F.max("containment").alias("score")))
    joined = lambda c: F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c)
    words = F.regexp_count(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD))
    rows = docs.select(*kept, words.cast("long").alias("n_words"), F.xxhash64(text).alias("_text_key"))
    return (rows.join(per_text, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
            .select(*kept, "n_words", F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
                    F.col("first_phrase").cast("long").alias("first_phrase"),
                    F.col("last_phrase").cast("long").alias("last_phrase"),
                    joined("phrase_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
