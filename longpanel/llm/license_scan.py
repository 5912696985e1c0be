"""Finds licence notices by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the same pairs in a table of
templates.  A hit at word ``i`` of the text and word ``j`` of the template votes for the
diagonal ``i - j``.  Neighbouring diagonals are merged, since an added or missing word moves the
rest of a notice by one, and the merged span counts when enough of the template stands in it.
A short phrase counts only where all of its words stand consecutively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longpanel.llm.shared import lower_ascii
from longpanel.sources.local import literal_frame
from longpanel.sources.tables import read_table

#: Words of a text are separated by runs of these characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word: label, phrase.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Short and long forms of common licence notices, which may stand with small changes.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    (
        "apache-2.0",
        "licensed under the apache license version 2 0 the license you may not use this file "
        "except in compliance with the license",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license as published by the free software foundation",
    ),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software "
        "without restriction",
    ),
    ("mit", "released under the mit license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def template_table(spark: SparkSession, phrases=None, notices=None) -> DataFrame:
    """Templates with the columns ``label``, ``text`` and ``exact``."""
    rows = [(*row, True) for row in (PHRASES if phrases is None else phrases)]
    rows += [(*row, False) for row in (NOTICES if notices is None else notices)]
    # A local table has a known size, so its join needs no shuffle of the texts' word pairs.
    return literal_frame(spark, rows, "label string, text string, exact boolean")


def _words(text):
    return F.filter(F.split(lower_ascii(text), SEPARATORS, -1), lambda word: word != "")


def _pairs(words):
    """A hash of each word with its successor."""
    last = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, last), F.slice(words, 2, last), lambda a, b: F.xxhash64(a, b))


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    slack: int = 3,
    min_cover: float = 0.7,
) -> DataFrame:
    """One row per document with its licence notices.

    Columns: ``id_column``, ``n_words``, ``n_base`` (places of exact phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of such a place), ``base_labels`` and ``labels``
    (sorted and comma-joined; empty if there are none) and ``score`` (largest share of a template
    found).  Templates need two words at least.  Diagonals up to ``slack`` words apart are
    merged, and a notice counts if ``min_cover`` of its word pairs stand in the merged span.
    A null or empty text has no words and no notices; repeated rows are scanned each.
    """
    known = templates.select(
        F.struct("label", "text", "exact").alias("template"),
        _words(F.col("text")).alias("words"),
    )
    known = known.select(
        "template",
        (F.size("words") - 1).alias("pairs"),
        F.posexplode(_pairs(F.col("words"))).alias("place", "known_pair"),
    )

    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        _words(F.coalesce(F.col(text_column), F.lit(""))).alias("words"),
    ).select("row", "id", F.size("words").cast("long").alias("n_words"), _pairs(F.col("words")).alias("pairs_of"))
    # A leading null stands for the document itself and keeps those without a hit.
    marked = F.concat(F.array(F.lit(None).cast("long")), F.col("pairs_of"))
    rolled = texts.select("row", "id", "n_words", F.posexplode(marked).alias("at", "pair"))
    votes = (
        rolled.join(known, F.col("pair") == F.col("known_pair"), "left")
        .where(F.col("template").isNotNull() | F.col("pair").isNull())
        .withColumn("diagonal", F.col("at") - 1 - F.col("place"))
        .groupBy("row", "template", "diagonal")
        .agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.first("pairs").alias("pairs"),
            F.count("pair").alias("votes"),
            F.collect_set("place").alias("places"),
        )
    )

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    # Exact phrases keep each diagonal apart; the others join a diagonal close behind them.
    opens = F.col("template.exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    spans = (
        votes.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(along))
        .groupBy("row", "template", "span")
        .agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.min("diagonal").cast("long").alias("start"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("pairs")).alias("cover"),
        )
    )
    exact = F.col("template.exact") & (F.col("cover") == 1)
    notice = ~F.col("template.exact") & (F.col("cover") >= min_cover)
    label = F.col("template.label")
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return (
        spans.groupBy("row")
        .agg(
            F.first("id").alias(id_column),
            F.first("n_words").alias("n_words"),
            F.count(F.when(exact, 1)).alias("n_base"),
            F.min(F.when(exact, F.col("start"))).alias("first_word"),
            F.max(F.when(exact, F.col("start"))).alias("last_word"),
            joined(F.collect_set(F.when(exact, label))).alias("base_labels"),
            joined(F.collect_set(F.when(exact | notice, label))).alias("labels"),
            F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"), template_table(spark))
