"""License mentions and license notices in texts.

Mentions are fixed phrases.  Notices are found by an exact set-similarity join:
the tokens of every notice are ordered by how many text blocks of the corpus
hold them, rarest first.  A block that contains enough of a notice must hold
one of the first few of these tokens, so only blocks meeting a notice there,
and with enough tokens left by size and position, are counted in full.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visterm.llm.frames import saved

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening sentences of common license notices, and their labels.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}
#: Part of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), 0)


def _starts(words: str, phrase: str) -> Column:
    """Places where the words of ``phrase`` stand one after the other."""

    def starts_here(_: Column, i: Column) -> Column:
        here = F.lit(True)
        for k, part in enumerate(phrase.split()):
            here = here & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return F.when(here, i.cast("long"))

    return F.array_compact(F.transform(words, starts_here))


def matching_notices(blocks: DataFrame, notices: dict[str, str], containment: float) -> DataFrame:
    """Blocks (``row``, ``held``: their distinct words that occur in any notice) joined with the notices they contain.

    Returns ``row``, ``label`` and ``score``, the contained part of the notice.
    """
    spark = blocks.sparkSession
    tokens = {label: sorted(set(_plain_words(text))) for label, text in notices.items()}
    # One row per distinct word of the notices, so this stays small whatever the corpus.
    frequency = {r["token"]: r["n"] for r in blocks.select(F.explode("held").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted({t for own in tokens.values() for t in own}, key=lambda t: (frequency.get(t, 0), t))
    place = {t: i for i, t in enumerate(order)}
    prefixes = []
    for label, own in tokens.items():
        own, need = sorted(own, key=place.get), ceil(containment * len(own))
        prefixes += [(token, at, label, own, need) for at, token in enumerate(own[: len(own) - need + 1])]
    prefix = F.broadcast(spark.createDataFrame(prefixes, "token string, at int, label string, own array<string>, need int"))

    starting = sorted({p[0] for p in prefixes})
    ordered = blocks.where(F.arrays_overlap("held", F.lit(starting))).select("row", F.array_intersect(F.lit(order), "held").alias("held"))
    met = ordered.select("row", "held", F.posexplode("held").alias("held_at", "token")).join(prefix, "token")
    left = F.least(F.size("held") - F.col("held_at"), F.size("own") - F.col("at"))
    contained = F.size(F.array_intersect("own", "held"))
    # A pair meets once for every shared prefix word; the first of them leaves the most words.
    return (
        met.where((F.size("held") >= F.col("need")) & (left + F.col("at") >= F.col("need")))
        .where(contained >= F.col("need"))
        .groupBy("row", "label").agg(F.max(contained / F.size("own")).alias("score"))
    )


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """License mentions and notices of every text.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``starts`` (word numbers, from 0, at which a phrase of ``PHRASES`` begins),
    ``base_labels`` of these phrases, ``labels`` with those of contained
    notices too, both distinct and sorted, and ``score``: 1 with a mention,
    else the largest contained part of a notice, or 0.

    Blocks are paragraphs, separated by blank lines.  A null text counts as
    empty.  Repeated rows and null ids are returned as they come, and an empty
    table gives an empty result.
    """
    vocabulary = sorted({w for text in notices.values() for w in _plain_words(text)})
    least = min(ceil(containment * len(set(_plain_words(text)))) for text in notices.values())
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.when(text.rlike("(?i)license"), _words(text)).alias("words"))
    paragraphs = F.split(F.translate("text", _UPPER, _LOWER), r"\n\s*\n")
    held = F.transform(paragraphs, lambda p: F.array_intersect(F.lit(vocabulary), F.regexp_extract_all(p, F.lit(WORD), 0)))
    rows = saved(
        words.select(
            "doc_id",
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
            *[F.coalesce(_starts("words", phrase), F.array().cast("array<bigint>")).alias(f"_{i}") for i, phrase in enumerate(PHRASES)],
            F.filter(held, lambda h: F.size(h) >= least).alias("held"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    notice = (
        matching_notices(rows.select("row", F.explode("held").alias("held")), notices, containment)
        .groupBy("row").agg(F.collect_set("label").alias("_found"), F.max("score").alias("_score"))
    )
    phrase_labels = F.array_compact(F.array(*[F.when(F.size(f"_{i}") > 0, label) for i, label in enumerate(PHRASES.values())]))
    starts = F.concat(*[F.col(f"_{i}") for i in range(len(PHRASES))])
    return rows.join(notice, "row", "left").select(
        "doc_id", "n_words", starts.alias("starts"),
        F.array_sort(F.array_distinct(phrase_labels)).alias("base_labels"),
        F.array_sort(F.array_union(phrase_labels, F.coalesce("_found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("_score", F.lit(0.0))).alias("score"),
    )
