"""License statements found by an exact set-similarity join with license texts.

Texts are cut into overlapping blocks of words, so long that every passage of a
template's length lies whole in one of them. A block matches a template when it
holds at least the share `containment` of the template's distinct words.

Pairs are found without comparing all. The words of templates are ordered by how
many texts hold them, the rarest first. A block that matches must share one of a
template's first words in that order (prefix), must have enough words (length),
and must have enough of them from the shared word on (position). Only then are the
words that both hold counted.

Everything is built-in column expressions.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 64
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license; they count only where their words stand side by side.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Opening sentences of license texts and notices, as their publishers word them.
NOTICES = [
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def license_statements(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                       containment: float = 0.8) -> DataFrame:
    """Every row of `documents` (doc_id, text) as doc_id, n_words and `found`: an array of
    the matches as (label, template, phrase, block, share, places). `block` is the
    block's first word, `share` the part of the template's words that it holds,
    `places` where a phrase's words stand side by side; phrases without places are
    left out. Words are numbered from 0.

    Null and empty texts have no words and no matches. Repeated rows stay repeated,
    rows without doc_id are kept, other columns are ignored. `phrases` and
    `notices` list (label, text); their words are a constant of the query, so keep
    them to some thousands.
    """
    texts = [(label, re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower()), kind) for kind, group in
             ((True, phrases), (False, notices)) for label, text in group]
    vocabulary = sorted({w for _, found, _ in texts for w in found})
    read = documents.select("doc_id", words(F.col("text")).alias("words"))
    held = read.select(F.explode(F.array_intersect(_strings(vocabulary), "words")).alias("word")).groupBy("word").count()
    holders = {r["word"]: r["count"] for r in held.collect()}
    order = sorted(vocabulary, key=lambda w: (holders.get(w, 0), w))

    rows, firsts = [], set()
    for number, (label, found, phrase) in enumerate(texts):
        distinct = sorted(set(found), key=order.index)
        need = math.ceil(containment * len(distinct) - 1e-9)
        prefix = distinct[:len(distinct) - need + 1]
        firsts.update(prefix)
        rows += [F.struct(F.lit(word).alias("word"), F.lit(at).alias("at"), F.lit(number).alias("template"), F.lit(label).alias("label"),
                          F.lit(phrase).alias("phrase"), F.lit(need).alias("need"), _strings(prefix).alias("prefix"),
                          _strings(distinct).alias("distinct"), _strings(found).alias("text")) for at, word in enumerate(prefix)]
    templates = documents.sparkSession.range(1).select(F.inline(F.array(*rows)))
    length = BLOCK + max(len(found) for _, found, _ in texts) - 1

    # One row for the text itself and one per block and rare word that the block shares with a template.
    starts = F.when(F.arrays_overlap("words", _strings(sorted(firsts))), F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK)))
    cut = F.transform(starts, lambda start: F.struct(start.alias("start"), F.slice("words", start + 1, F.lit(length)).alias("words")))
    cut = F.filter(cut, lambda b: F.arrays_overlap(b["words"], _strings(sorted(firsts))))
    blocks = (read.withColumn("key", F.monotonically_increasing_id())
              .select("key", "doc_id", F.size("words").alias("n_words"), F.explode_outer(cut).alias("block"))
              .select("*", F.array_intersect(_strings(order), "block.words").alias("known"))
              .select("*", F.explode_outer(F.array_intersect(_strings([w for w in order if w in firsts]), "known")).alias("word")))
    left = F.least(F.size("distinct") - F.col("at"), F.size("known") - F.array_position("known", F.col("word")).cast("int") + 1)
    shared = F.size(F.array_intersect("known", "distinct"))
    first = F.array_intersect("known", "prefix")[0] == F.col("word")
    at = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)),
                  lambda p: F.slice("block.words", p + 1, F.size("text")) == F.col("text"))
    places = F.when(F.col("phrase"), F.transform(at, lambda p: p + F.col("block.start")))
    matches = (F.size("known") >= F.col("need")) & (left >= F.col("need")) & first & (shared >= F.col("need"))
    match = F.when(matches, F.struct("label", "template", "phrase", F.col("block.start").alias("block"),
                                     (shared / F.size("distinct")).alias("share"), places.alias("places")))
    real = F.when(~F.col("match.phrase") | (F.size("match.places") > 0), F.col("match"))
    return (blocks.join(templates, "word", "left").select("key", "doc_id", "n_words", match.alias("match"))
            .groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
                                F.array_sort(F.collect_list(real)).alias("found")).drop("key"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all documents, and where the phrases that name a license stand."""
    scanned = license_statements(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = F.filter("found", lambda m: m["phrase"])
    places = F.flatten(F.transform(named, lambda m: m["places"]))
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return scanned.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
                          F.array_max(places).cast("long").alias("last_word"), listed(named).alias("base_labels"),
                          listed(F.col("found")).alias("labels"),
                          F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"))
