"""Quality rules whose thresholds follow the corpus.

Each document is measured (words, symbols, repeated lines and repeated
five-word windows). Documents that fail the two base rules go. For the others,
cut-offs are not fixed: per language and source a mergeable quantile sketch of
every ratio in ``RATIOS`` gives the group's usual range, and a document goes
when a ratio lies far above it: more than ``reach`` times the spread over the
upper quartile. Groups with fewer than ``min_group`` documents use the merged
sketches of their language.

The measures are taken in one pass over the text and written once; sketches
and the joined filter read that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage
from .text import WORD, let, window_hashes, words

WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]+"

# Ratios with an adaptive upper limit, and the least spread assumed for each,
# so that groups in which nearly all documents agree still allow for variety.
RATIOS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.1,
    "chars_per_word": 1.0,
}


def _repeated_words(tokens: Column) -> Column:
    """Words inside a five-word window that occurs at least twice, counted in
    the order of the text so that overlapping windows share their words."""
    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.filter(F.transform(s, lambda x, i: F.when(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"])), lambda p: p.isNotNull()))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(F.array_sort(repeated), start, lambda acc, p: F.struct(
            (acc["total"] + p + WINDOW - F.greatest(p, acc["end"])).alias("total"), (p + WINDOW).alias("end")),
            lambda acc: acc["total"])

    return let(window_hashes(tokens, WINDOW), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The measures of every row: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words``. NULL texts measure 0 throughout."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(words(text), lambda t: F.struct(F.size(t).alias("n_words"), _repeated_words(t).alias("n_repeat_words")))
    return docs.select(
        F.col(id_col).alias("id"), F.col(group_cols[0]).alias("language"), F.col(group_cols[1]).alias("origin"),
        F.length(F.regexp_replace(text, SPACE, "")).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
        let(lines, F.size).alias("n_lines"), counts.alias("counts"),
    ).select("id", "language", "origin", *[F.col(c).cast("long").alias(c) for c in (
        "counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words", "n_lines")]) \
        .toDF("id", "language", "origin", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _limits(measured: DataFrame, reach: float, min_group: int) -> DataFrame:
    """Upper limit of every ratio per (language, origin)."""
    groups = measured.groupBy("language", "origin").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS])
    languages = groups.groupBy(F.col("language").alias("of_language")).agg(
        *[F.kll_merge_agg_double(r).alias(f"{r}_merged") for r in RATIOS])

    def limit(ratio: str) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(ratio)).otherwise(F.col(f"{ratio}_merged"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + reach * F.greatest(high - low, F.lit(RATIOS[ratio]))

    return (groups.join(languages, F.col("language").eqNullSafe(F.col("of_language")))
            .select(F.col("language").alias("for_language"), F.col("origin").alias("for_origin"),
                    *[limit(r).alias(f"{r}_limit") for r in RATIOS]))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  group_cols: tuple[str, str] = ("lang", "source"), reach: float = 3.0,
                  min_group: int = 200) -> DataFrame:
    """One row per input row: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts under ten words and for those in which
    repeated five-word windows cover over a fifth of the words. ``kept`` is
    false for these and for documents over an adaptive limit. NULL texts have
    no words and fail. A NULL language or source is a group of its own, and
    repeated rows are each judged (and counted) as given.
    """
    lines, tokens = F.greatest("n_lines", F.lit(1)), F.greatest("n_words", F.lit(1))
    measured = cut_lineage(measure(docs, id_col, text_col, group_cols).select(
        "*", (F.col("n_symbols") / tokens).alias("symbols_per_word"),
        (F.col("n_dup_lines") / lines).alias("duplicate_line_share"),
        (F.col("word_chars") / tokens).alias("chars_per_word"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed")))
    within = F.lit(True)
    for ratio in RATIOS:
        within = within & (F.col(ratio) <= F.col(f"{ratio}_limit"))
    return (measured.join(_limits(measured, reach, min_group),
                          F.col("language").eqNullSafe(F.col("for_language"))
                          & F.col("origin").eqNullSafe(F.col("for_origin")), "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & within).alias("kept"), *RATIOS))
