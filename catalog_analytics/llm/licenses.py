"""License statements found by diagonal voting.

Every license phrase or statement is a short template of words. All rolling
two-word hashes of a document are joined to the positions of the same pairs in
the templates. A match at text word ``p`` and template word ``t`` votes for the
diagonal ``p - t``, the place where the template would have to start. Votes are
kept as a bit mask of matched template positions per diagonal:

* A *phrase* (``PHRASES``) is found where one diagonal has every position, so
  its words stand consecutively.
* A *statement* (``STATEMENTS``) may have words added or left out. Diagonals at
  most ``slack`` apart are merged, and the span counts when the merged votes
  cover at least ``min_cover`` of the template's pairs and no other statement
  fits better at the same start.

The templates are a fixed list in this module, so the pair index is small and
is joined without moving the text; only matches and one row per document are
shuffled. Hash matches are checked against the words themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import ALPHANUMERIC_WORD, let, window_hashes, words

# Phrases whose words must stand consecutively, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Usual wordings of license statements, lower-cased, with SPDX-style labels.
STATEMENTS = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
}


def _pair_index(spark) -> DataFrame:
    """One row per distinct template word pair with all places it occurs:
    ``hits`` of (template, is_phrase, label, pairs in the template, position)."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *STATEMENTS.items()]):
        tokens = text.split()
        rows += [(tokens[i], tokens[i + 1], number, number < len(PHRASES), label, len(tokens) - 1, i)
                 for i in range(len(tokens) - 1)]
    places = spark.createDataFrame(rows, "first string, second string, template int, phrase boolean, "
                                         "label string, pairs int, place int")
    return places.groupBy("first", "second").agg(
        F.xxhash64(F.col("first"), F.col("second")).alias("pair"),
        F.collect_list(F.struct("template", "phrase", "label", "pairs", "place")).alias("hits"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  slack: int = 2, min_cover: float = 0.8) -> DataFrame:
    """One row per document with the license phrases and statements in it.

    Returns ``id_col``, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (smallest and largest such place, words
    counted from 0, else NULL), ``base_labels`` and ``labels`` (distinct,
    sorted, comma-joined; the latter with the statements' labels) and ``score``
    (largest share of a template's word pairs found, 0 without a match).

    NULL and empty texts have no words. Rows equal in id and text are one
    document; rows that share only the id are separate documents. A NULL id is
    an id like any other.
    """
    tokens = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                         words(F.lower(text_col), ALPHANUMERIC_WORD).alias("tokens"))
    # A pair carries its own two words and not the text's, so the work stays in proportion to the text.
    with_words = let(F.col("tokens"), lambda t: F.transform(window_hashes(t, 2), lambda pair, at: F.struct(
        pair.alias("pair"), t[at].alias("word"), t[at + 1].alias("next_word"))))
    pairs = (tokens.select("id", "version", F.size("tokens").alias("n_words"), F.posexplode_outer(with_words).alias("at", "p"))
             .select("id", "version", "n_words", "at", "p.*"))
    # The first row of every document stays, so documents without a match do too.
    index = F.broadcast(_pair_index(docs.sparkSession))
    same_words = (F.col("word") == F.col("first")) & (F.col("next_word") == F.col("second"))
    votes = (pairs.join(index, "pair", "left")
             .where(F.col("hits").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
             .select("id", "version", "n_words", "at",
                     F.explode_outer(F.when(same_words, F.col("hits"))).alias("hit"))
             .select("id", "version", F.col("n_words").cast("long").alias("n_words"), "hit.*",
                     (F.col("at") - F.col("hit.place")).alias("diagonal")))
    document = ["id", "version", "n_words"]
    template = [*document, "template", "phrase", "label", "pairs"]
    diagonals = (votes.repartition("id", "version").groupBy(*template, "diagonal")
                 .agg(F.expr("bit_or(shiftleft(1L, place))").alias("mask")))
    along = Window.partitionBy(*template).orderBy("diagonal")
    starts_span = F.when(F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack), 1).otherwise(0)
    spans = (diagonals.withColumn("starts", starts_span)
             .withColumn("span", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*template, "span")
             .agg(F.min("diagonal").alias("start"), F.expr("bit_count(bit_or(mask))").alias("found"))
             .withColumn("cover", F.col("found") / F.col("pairs")))
    # Wordings that differ only in a version start at the same place; the best one counts.
    best = F.max(F.when(~F.col("phrase"), F.col("cover"))).over(Window.partitionBy(*document, "start"))
    spans = spans.withColumn("best", best)
    base = F.col("phrase") & (F.col("found") == F.col("pairs"))
    labelled = base | (~F.col("phrase") & (F.col("cover") >= min_cover) & (F.col("cover") == F.col("best")))

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(labelled).alias("labels"),
        F.coalesce(F.max(F.when(labelled, F.col("cover"))), F.lit(0.0)).alias("score"),
    ).select(F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
             "base_labels", "labels", "score")
