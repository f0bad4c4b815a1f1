"""Find licence notices in texts by diagonal voting.

Every pair of neighbouring words of every text is joined to the places where the same pair stands
in a licence template. A match at word ``i`` of the text and word ``j`` of the template votes for
the diagonal ``i - j``: the words of a verbatim notice all vote for one diagonal, and an inserted
or missing word only moves the rest to a neighbouring one. Everything runs as DataFrame
expressions; only the template places, a fixed small table, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.tables import ascii_lower, corpus_table

# A word is a run of ASCII letters and digits and of any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence: counted wherever all of their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices from the licences' own texts and their usual short forms, as words: found if enough of
# them stand in order, even with a few words changed.
NOTICES = {
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license "
    "as published by the free software foundation": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license you may obtain a copy of "
    "the license at http www apache org licenses license 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution": "cc-by",
}

# The share of a notice's word pairs that must be found (all of them in a notice of fewer than
# SHORT pairs, where one word tells two licences apart), and how many words two neighbouring
# diagonals may lie apart.
MIN_SHARE = 0.8
SHORT = 10
MAX_SHIFT = 3


def template_pairs(
    spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]
) -> DataFrame:
    """Every neighbouring word pair of every template, with its place in it."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words = text.split()
            for at, (one, two) in enumerate(zip(words, words[1:], strict=False)):
                rows.append((len(rows) - at, label, exact, len(words) - 1, at, one, two))
    return spark.createDataFrame(
        rows, "template int, label string, exact boolean, pairs int, at int, one string, two string"
    ).withColumn("pair", F.xxhash64("one", "two"))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Licence labels of every document of ``docs`` (doc_id, text).

    Phrases and notices map texts of two or more lower-case words to labels. Returns a row per
    document: doc_id; n_words; n_base (places where a phrase stands), first_word and last_word
    (the smallest and largest start among them, in words from 0, or null); base_labels (of the
    phrases) and labels (of the notices too), each distinct, sorted and comma-joined, empty if
    there are none; score, the best share of a template that was found; spans, the notices found
    as (label, first_word, last_word, share). Null texts count as empty, repeated rows come out as
    often as they came in, other columns are ignored.
    """
    spark = docs.sparkSession
    words = F.regexp_extract_all(ascii_lower(F.col("text").cast("string")), F.lit(WORD), F.lit(0))
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    # Place 0 exists for every text, so that texts without a match stay.
    places = texts.select(
        "doc_id",
        "row",
        F.size("words").cast("long").alias("n_words"),
        "words",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0)))).alias("i"),
    )
    this, following = F.get("words", F.col("i")), F.get("words", F.col("i") + 1)
    templates = F.broadcast(template_pairs(spark, phrases, notices))
    same_words = (this == F.col("one")) & (following == F.col("two"))
    diagonals = (
        places.withColumn("pair", F.xxhash64(this, following))
        .join(templates, "pair", "left")
        .where("template IS NOT NULL OR i = 0")
        .withColumn("same", same_words)
        .groupBy(
            "row", "doc_id", "n_words", "template", "label", "exact", "pairs",
            (F.col("i") - F.col("at")).alias("diagonal"),
        )
        .agg(F.count_if("same").alias("votes"), F.min("i").alias("low"), F.max("i").alias("high"))
    )
    # A phrase has to fill its diagonal, so every place where it stands is a run of its own; the
    # neighbouring diagonals of a notice are merged.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(MAX_SHIFT)
    runs = (
        diagonals.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(along))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "run")
        .agg(
            F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"),
        )
        .withColumn("share", F.least(F.col("votes") / F.col("pairs"), F.lit(1.0)))
    )
    # Verified: enough of the template, and not spread over more words than it may have grown by.
    found = F.when(F.col("exact"), F.col("share") == 1).otherwise(
        (F.col("share") >= F.when(F.col("pairs") < SHORT, 1.0).otherwise(min_share))
        & (F.col("high") - F.col("low") < F.col("pairs") + MAX_SHIFT)
    )
    base = F.col("exact") & found
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        runs.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("low").cast("long"))).alias("first_word"),
            F.max(F.when(base, F.col("low").cast("long"))).alias("last_word"),
            joined(F.when(base, F.col("label"))).alias("base_labels"),
            joined(F.when(found, F.col("label"))).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
            F.array_sort(
                F.collect_list(
                    F.when(
                        found & ~F.col("exact"),
                        F.struct(
                            "label",
                            F.col("low").alias("first_word"),
                            (F.col("high") + 1).alias("last_word"),
                            "share",
                        ),
                    )
                )
            ).alias("spans"),
        )
        .drop("row")
    )


def scan_licenses_job(spark: SparkSession, path: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(corpus_table(spark, path, "documents"))
