"""Licence notices in texts, found with a positional index of rare words.

Every text is turned into the places of the words that licence phrases are made of. Counting
the texts that hold each of these words gives its rarity. A phrase is looked up by its two
rarest words: where both stand at the right distance from each other, the phrase may begin.
Only there are its other words checked, all of which are mandatory.

Phrases belong to a licence. ``score`` says how much of one licence's phrases a text holds,
rare words counting more.

All of it is built-in column functions. No text moves between tasks, and after the first pass
only the places of licence words are read.

Defined results: letters A-Z count as lower case; a null or empty text has no words and no
labels, and its score is 0; a phrase that stands in several places counts each time.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.once import evaluate_once
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
"""Label -> name of the licence, as words."""

TEXTS = {
    "mit": {
        "mit-text": "permission is hereby granted free of charge to any person obtaining a copy",
    },
    "apache": {
        "apache-2.0": "apache license version 2 0",
        "apache-text": "unless required by applicable law or agreed to in writing software distributed under the license",
    },
    "gpl": {
        "gpl-2.0": "gnu general public license version 2",
        "gpl-3.0": "gnu general public license version 3",
        "gpl-text": "this program is free software you can redistribute it and or modify it",
    },
    "bsd": {
        "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted",
    },
    "isc": {
        "isc-text": "permission to use copy modify and or distribute this software for any purpose",
    },
    "mpl": {
        "mpl-2.0": "mozilla public license v 2 0",
    },
    "unlicense": {
        "unlicense-text": "this is free and unencumbered software released into the public domain",
    },
    "cc": {
        "cc-by-4.0": "cc by 4 0", "cc-by-nc-4.0": "cc by nc 4 0", "cc-by-sa-4.0": "cc by sa 4 0",
    },
}
"""Licence -> label -> phrase of its notice or text, as words. Label and phrase are public wording."""

LOOKED_UP = 2
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def phrases() -> dict[str, dict[str, list[str]]]:
    """Licence -> label -> words, names included."""
    named = {licence: {licence: name} for licence, name in NAMES.items()}
    return {
        licence: {label: words.split() for label, words in (named.get(licence, {}) | texts).items()}
        for licence, texts in TEXTS.items()
    }


def word_places(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words`` and ``places``: where in a text the words of licence phrases stand."""
    known = sorted({word for labels in phrases().values() for words in labels.values() for word in words})
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    words = docs.select("doc_id", F.array_remove(F.split(text, NOT_A_WORD), "").alias("words"))
    places = F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    return words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.filter(places, lambda place: place["word"].isin(known)).alias("places"),
    )


def rarities(indexed: DataFrame) -> dict[str, float]:
    """How rare each licence word is among all texts, from 1 on."""
    counts = indexed.select(F.explode(F.array_distinct(F.transform("places", lambda p: p["word"]))).alias("word"))
    found = {row["word"]: row["count"] for row in counts.groupBy("word").count().collect()}
    total = indexed.count()
    known = {word for labels in phrases().values() for words in labels.values() for word in words}
    ratio = {word: (total + 1) / (found.get(word, 0) + 1) for word in known}
    return {word: 1 + math.log(r) for word, r in ratio.items()}


def starts(words: list[str], rarity: dict[str, float]) -> Column:
    """Where in a text the phrase ``words`` begins."""

    def begins(at: int) -> Column:
        same = F.filter("places", lambda place: place["word"] == words[at])
        return F.transform(same, lambda place: place["at"] - at)

    rarest = sorted(range(len(words)), key=lambda at: (-rarity[words[at]], at))
    candidates = reduce(F.array_intersect, map(begins, rarest[:LOOKED_UP]))
    whole = reduce(F.array_intersect, map(begins, rarest[LOOKED_UP:]), candidates)
    return F.when(F.size(candidates) > 0, whole).otherwise(candidates)


def find_licences(indexed: DataFrame) -> DataFrame:
    """Licence phrases in staged :func:`word_places`.

    Columns: ``doc_id, n_words, n_base, first_word, last_word`` (number of places that name a
    licence, and the first and last of them), ``base_labels`` (names only), ``labels`` (all
    phrases) and ``score`` (0 to 1).
    """
    rarity, known = rarities(indexed), phrases()
    found = {label: starts(words, rarity) for labels in known.values() for label, words in labels.items()}
    rows = indexed.select("doc_id", "n_words", evaluate_once(F.struct(*[s.alias(label) for label, s in found.items()])))
    held = {label: F.size(F.col(f"`{label}`")) > 0 for label in found}
    join = lambda labels: F.array_join(F.array_compact(F.array(*[F.when(held[x], x) for x in sorted(labels)])), ",")
    weight = lambda words: sum(rarity[word] for word in words)
    shares = [
        sum((F.when(held[label], weight(words)).otherwise(0.0) for label, words in labels.items()), F.lit(0.0))
        / sum(map(weight, labels.values()))
        for labels in known.values()
    ]
    named = F.concat(*[F.col(f"`{label}`") for label in NAMES])
    return rows.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(named).cast("long").alias("first_word"), F.array_max(named).cast("long").alias("last_word"),
        join(NAMES).alias("base_labels"), join(found).alias("labels"),
        F.least(F.greatest(*shares), F.lit(1.0)).alias("score"),
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases in every document, see :func:`find_licences`."""
    indexed = word_places(read_table(spark, data_dir, "documents"))
    return find_licences(stage(spark, indexed, work_dir(spark, "licence-words")))
