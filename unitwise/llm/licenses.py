"""License notices in documents: fixed phrases, and passages that follow a notice word by word.

All three-word sequences of the documents are joined with those of the notices. A passage that
follows a notice gives many hits with one offset between the two (a diagonal); left-out or added
words only shift it a little. Hits are counted by diagonal, near diagonals are merged, and what
is found is compared with the notice's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitwise.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of common notices, with the label each stands for.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
GRAM = 3
# Diagonals at most so far apart are one passage, and this share of a notice's words must be in it.
NEAR, LEAST_SHARE = 2, 0.8


def _words(text: Column) -> Column:
    # No character outside ASCII becomes an ASCII letter of a phrase in lower case.
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _let(value: Column, use) -> Column:
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grams(tokens: Column) -> Column:
    """Hashes of all word sequences of the length GRAM."""
    return F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - GRAM + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, GRAM)]),
    )


def _places(tokens: Column, phrase: str, label: str) -> Column:
    """Label and first word of each place where the phrase's words follow each other."""
    first, *rest = phrase.split()
    starts = F.filter(F.transform(tokens, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
    for k, word in enumerate(rest, 1):
        starts = F.filter(starts, _followed_by(tokens, k, word))
    return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))


def _followed_by(tokens: Column, distance: int, word: str):
    return lambda i: F.get(tokens, i + distance) == word


def _phrase_places(text: Column) -> Column:
    """Struct of ``n_words`` and ``found``: label and first word of every phrase."""
    none = F.array().cast("array<struct<label:string,at:int>>")

    def places(tokens: Column) -> Column:
        def found(joined: Column) -> Column:  # only texts that hold a phrase look for its places
            return F.concat(*[
                F.when(joined.contains(f" {phrase} "), _places(tokens, phrase, label)).otherwise(none) for phrase, label in PHRASES.items()
            ])

        joined = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
        return F.struct(F.size(tokens).cast("long").alias("n_words"), _let(joined, found).alias("found"))

    return _let(_words(text), places)


def notice_spans(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Passages of ``docs(row_key, text)`` that follow a notice.

    Returns ``row_key``, ``label``, ``first_word``, ``n_words`` and ``share`` (of the notice's words that
    the passage has). Rows with equal keys count as one.
    """
    rows = [F.struct(F.lit(k).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text")) for k, (label, text) in enumerate(notices)]
    known = docs.sparkSession.range(1).select(F.inline(F.array(*rows))).select("notice", "label", _words(F.col("text")).alias("words"))
    places = known.select("notice", F.posexplode(_grams(F.col("words"))).alias("notice_at", "gram"))
    grams = docs.select("row_key", F.posexplode(_let(_words(F.col("text")), _grams)).alias("at", "gram"))
    # The notices are a short list in the code, so they fit every task.
    hits = grams.join(F.broadcast(places), "gram").select("row_key", "notice", "at", "notice_at").distinct()
    diagonals = hits.groupBy("row_key", "notice", (F.col("at") - F.col("notice_at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy("row_key", "notice").orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR, F.lit(True)).cast("int")
    passages = (
        diagonals.withColumn("starts", starts)
        .withColumn("passage", F.sum("starts").over(along))
        .groupBy("row_key", "notice", "passage")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + GRAM).alias("end"))
        .join(F.broadcast(known), "notice")
        .where(F.col("votes") >= LEAST_SHARE * (F.size("words") - GRAM + 1) / 2)
    )
    texts = docs.select("row_key", "text").join(passages.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
    passage = F.slice(F.col("tokens"), F.col("first") + 1, F.col("end") - F.col("first"))
    share = F.size(F.array_intersect(passage, "words")) / F.size(F.array_distinct("words"))
    return (
        passages.join(texts.select("row_key", _words(F.col("text")).alias("tokens")), "row_key")
        .select("row_key", "label", F.col("first").alias("first_word"), (F.col("end") - F.col("first")).alias("n_words"), share.alias("share"))
        .where(F.col("share") >= LEAST_SHARE)
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Labels of the licenses named in each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and
    ``last_word`` (smallest and largest of them, from 0; null without any), ``base_labels``, ``labels``
    (with those of notices followed; both distinct, sorted, joined by commas), ``score`` (1 with a fixed
    phrase, else the best share of a notice) and ``notices`` (the passages). A null text is empty.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("row_key")
    spans = notice_spans(docs.select(key, "text")).groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words", "label", "share"))).alias("notices")
    )
    spans = spans.select(F.col("row_key.doc_id").alias("_id"), F.col("row_key.text_hash").alias("_hash"), "notices")
    base = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _phrase_places(F.col("text")).alias("base"))
    found, notices = F.col("base.found"), F.coalesce("notices", F.array().cast(spans.schema["notices"].dataType))
    labels = F.array_distinct(found["label"])
    joined = base.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return joined.select(
        "doc_id",
        F.col("base.n_words").alias("n_words"),
        F.size(found).cast("long").alias("n_base"),
        F.array_min(found["at"]).cast("long").alias("first_word"),
        F.array_max(found["at"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(labels, notices["label"])), ",").alias("labels"),
        F.when(F.size(found) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
        notices.alias("notices"),
    )


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every row of ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
