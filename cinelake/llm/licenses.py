"""Find licence notices in documents.

Two tests run side by side. Fixed phrases ("mit license") are counted wherever
their words stand next to each other. Passages are also compared, as word
sets, with notice templates. A passage is a line and the words after it, up to
the template's length, so that it holds every notice that begins in the line,
however it is wrapped. It matches when it contains at least ``MIN_CONTAINED``
of the template's words and what identifies the licence. That search is exact.
Words are put in one global order, rarest in the corpus first, so that a
matching passage must share one of the template's first words, must be long
enough, and must have enough words left after the first shared one; only
passages that pass are compared in full, in documents that pass as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import ascii_lower, split_words

MIN_CONTAINED = 0.8

PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# Opening or complete notices of common licences, their labels, and patterns that identify the licence among a
# passage's words (joined by single spaces). The terms of a CC licence stand in any order.
TEMPLATES = (
    ("Released under the MIT License.", "mit", r"\bmit\b"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Licensed under the Apache License, Version 2.0.", "apache", r"\bapache\b"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl", r"\b(gnu|general)\b"),
    ("Licensed under CC BY 4.0.", "cc-by", r"\bcc by\b(?! (nc|nd|sa)\b)"),
    ("Licensed under CC BY-SA 4.0.", "cc-by-sa", r"\bcc by( nc| nd)* sa\b"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc", r"\bcc by( nd| sa)* nc\b"),
    ("Licensed under CC BY-ND 4.0.", "cc-by-nd", r"\bcc by( nc| sa)* nd\b"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl", r"\bmozilla\b"),
)


def _template_words(docs: DataFrame, templates: Sequence[tuple[str, ...]]) -> list[tuple[str, str, int, list[str]]]:
    """Each template's label, pattern (empty: none), length in words and distinct words."""
    spark = docs.sparkSession
    rows = spark.range(1).select(F.explode(F.lit([[text, label, *mark, ""][:3] for text, label, *mark in templates])).alias("t"))
    words = split_words(ascii_lower(F.col("t")[0]))
    found = rows.select(F.col("t")[1], F.col("t")[2], F.size(words), F.array_distinct(words)).collect()
    return [tuple(row) for row in found if row[3]]


def word_order(docs: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` by the number of documents with the word, rarest first (ties: by name)."""
    shared = F.array_intersect(split_words(ascii_lower(F.col("text"))), F.lit(list(vocabulary)))
    counts = docs.select(F.explode(shared).alias("word")).groupBy("word").count()
    found = dict(counts.collect())  # at most one row per vocabulary word
    return sorted(vocabulary, key=lambda word: (found.get(word, 0), word))


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Positions (from 0) at which the words of ``phrase`` stand one after another."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        fits = F.lit(True)
        for k, part in enumerate(parts):
            fits = fits & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return fits

    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), here)
    return F.when(F.array_contains(words, parts[-1]), places).otherwise(F.array().cast("array<int>"))


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, ...]] = TEMPLATES,
    least: float = MIN_CONTAINED,
) -> DataFrame:
    """Licence findings for every document, one row per row of ``docs``.

    Adds nothing else to ``doc_id`` than: ``n_words``; ``n_base`` (places of
    all phrases) with ``first_word`` and ``last_word`` (smallest and largest
    start, or null); ``base_labels``; ``notices`` (for every line, the templates
    that match the passage from there on, with label and share of the template's
    words; a wrapped notice is listed again where its later lines suffice);
    ``labels`` of both tests; ``score`` (best share, 0 without a match). Label lists are sorted
    and comma-joined. A null text has no words.
    """
    sets = _template_words(docs, templates)
    order = word_order(docs, sorted({word for *_, words in sets for word in words}))
    rank = {word: i for i, word in enumerate(order)}
    index, longest = [], max((length for _, _, length, _ in sets), default=1)
    for label, mark, length, words in sets:
        ordered, need = sorted(words, key=rank.__getitem__), max(1, math.ceil(least * len(words) - 1e-9))
        fields = {"label": label, "mark": mark, "length": length, "words": ordered, "prefix": ordered[: len(ordered) - need + 1], "need": need}
        index.append(F.struct(*(F.lit(value).alias(name) for name, value in fields.items())))

    def in_order(words: Column) -> Column:
        # In global order, and without words that no template has.
        return F.array_intersect(F.lit(order), words)

    def passes(mine: Column, t: Column) -> Column:
        first = F.get(F.array_intersect(mine, t["prefix"]), F.lit(0))
        left = F.least(F.size(t["words"]) - F.array_position(t["words"], first), F.size(mine) - F.array_position(mine, first))
        enough = (F.size(mine) >= t["need"]) & first.isNotNull() & (left + 1 >= t["need"])
        return enough & (F.size(F.array_intersect(mine, t["words"])) >= t["need"])

    def fits(words: Column, t: Column) -> Column:
        return passes(in_order(words), t) & F.rlike(F.array_join(words, " "), t["mark"])

    def compare(place: Column) -> Column:
        """Templates that match a line's passage, given its words (``own``) and those after it (``ahead``)."""
        after = lambda t: F.slice(place["ahead"], F.lit(1), t["length"] - 1)
        whole = lambda t: F.concat(place["own"], after(t))
        shared = lambda words, t: F.size(F.array_intersect(t["words"], words))
        # A notice to which the line adds no word begins in a later one.
        begins = lambda t: fits(whole(t), t) & (fits(place["own"], t) | (shared(after(t), t) < shared(whole(t), t)))
        return F.transform(
            F.filter("near", begins),
            lambda t: F.struct(
                (shared(whole(t), t) / F.size(t["words"])).alias("score"),
                F.size(t["words"]).alias("size"),
                t["label"].alias("label"),
            ),
        )

    text = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("lowered")).withColumn("words", split_words(F.col("lowered")))
    words = F.col("words")
    text = text.withColumn("near", F.flatten(F.transform(F.array(in_order(words)), lambda mine: F.filter(F.array(*index), lambda t: passes(mine, t)))))
    lines = F.filter(F.transform(F.split("lowered", "\n"), split_words), lambda line: F.size(line) > 0)
    text = text.withColumn("lines", F.when(F.size("near") > 0, lines))
    # Every line left has a word, so the next ``longest`` lines hold enough of them.
    heads = F.transform("lines", lambda line: F.slice(line, 1, longest))
    text = text.withColumn("heads", heads)
    places = F.transform(
        "lines", lambda line, i: F.struct(line.alias("own"), F.slice(F.flatten(F.slice("heads", i + 2, F.lit(longest))), 1, longest).alias("ahead"))
    )
    none = F.array().cast("array<struct<score:double,size:int,label:string>>")
    found = text.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.array(*(F.struct(F.lit(label).alias("label"), _phrase_starts(words, phrase).alias("at")) for phrase, label in phrases)).alias("base"),
        F.coalesce(F.flatten(F.transform(places, compare)), none).alias("notices"),
    )
    places = F.flatten(F.transform("base", lambda b: b["at"]))
    base = F.transform(F.filter("base", lambda b: F.size(b["at"]) > 0), lambda b: b["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("notices", lambda m: m["label"]))).alias("labels"),
        F.coalesce(F.array_max("notices")["score"], F.lit(0.0)).alias("score"),
        "notices",
    )
