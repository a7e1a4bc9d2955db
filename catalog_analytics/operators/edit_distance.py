"""Joining texts that are a few edits apart.

A text cut into one more segment than there may be edits has a segment that no
edit touches. It then stands unchanged in the other text, moved by at most the
number of edits. So texts meet on their segments, which finds every pair, and
only those that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def close_texts(queries: DataFrame, texts: DataFrame, within: list[str], edits: int) -> DataFrame:
    """Pairs of ``queries.text`` and ``texts.other_text`` that agree in the
    columns ``within`` and are at most ``edits`` insertions, deletions and
    replacements of characters apart, with all other columns of ``texts`` and
    the ``distance``. A pair can come up several times."""
    def from_to(first, last):
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    def bound(segment):
        return F.floor(segment * F.col("length") / (edits + 1)).cast("int")

    segments = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("segment")
    start, size = bound(F.col("segment")), bound(F.col("segment") + 1) - bound(F.col("segment"))
    cut = (texts.withColumn("length", F.length("other_text")).select("*", segments)
           .withColumn("piece", F.substring("other_text", start + 1, size)))
    asked = queries.select(*within, "text").distinct().withColumn("size", F.length("text"))
    asked = (asked.select("*", F.explode(from_to(F.greatest(F.lit(0), F.col("size") - edits), F.col("size") + edits)).alias("length"))
             .select("*", segments)
             .select("*", F.explode(from_to(F.greatest(F.lit(0), start - edits), F.least(start + edits, F.col("size") - size))).alias("at"))
             .withColumn("piece", F.substring("text", F.col("at") + 1, size)).drop("size", "at"))
    return (asked.join(cut, [*within, "length", "segment", "piece"]).drop("length", "segment", "piece")
            .withColumn("distance", F.levenshtein("text", "other_text", edits)).where("distance >= 0"))
