"""Removal of lines that repeat across a corpus, with small edits.

A line of at least ``MIN_WORDS`` words goes when an earlier line has the same
words, or differs by one word put in, left out or replaced and is as long at
least. Lines are in the order of their document's id and their place in it; the
earliest stays.

Edited lines meet through their deletion neighbourhood. Every line emits hashed
keys of all its variants with one word left out, and of itself:

* ``REPLACED``: a variant and the place of the missing word. Lines with an
  equal key differ in that word only.
* ``WHOLE`` and ``SHORTENED``: the line itself meets the variants of lines that
  are one word longer.

Equal keys are joined through the earliest line of each key, so that lines with
many neighbours give no pairs among themselves, and the edit distance of what
meets is verified on the words. Two lines one edit apart share their first or
their last half. Halves are compared first, and only lines that share one with
another line emit variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage
from .joins import counted
from .text import let, words

MIN_WORDS = 5
REPLACED, WHOLE, SHORTENED = 0, 1, 2
HALVES = ("first", "last", "shorter_first", "shorter_last")


def _halves(tokens: Column) -> list[Column]:
    """Hashes of the halves that a line shares with every line one edit away,
    taken at its own length and at one word less."""
    size = F.size(tokens)
    keys = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(shorter, F.lit("first"), F.slice(tokens, 1, half)),
                 F.xxhash64(shorter, F.lit("last"), F.slice(tokens, size - (shorter - half) + 1, shorter - half))]
    return [key.alias(name) for key, name in zip(keys, HALVES, strict=True)]


def _variants(tokens: Column) -> Column:
    """(role, key) of a line and of all its variants with one word left out.
    Sequences are hashed by joining the hashes of (word, place) with exclusive
    or, so running values give every variant's hash from two of them."""
    def running(shift: int) -> Column:
        start = F.array(F.lit(0).cast("long"))
        placed = F.transform(tokens, lambda w, i: F.xxhash64(w, i - shift))
        return F.aggregate(placed, start, lambda acc, h: F.concat(acc, F.array(F.element_at(acc, -1).bitwiseXOR(h))))

    def entries(before: Column, after: Column) -> Column:
        left_out = F.transform(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: before[i].bitwiseXOR(
            F.element_at(after, -1)).bitwiseXOR(after[i + 1]))
        size = F.size(tokens)
        return F.concat(
            F.array(F.struct(F.lit(WHOLE).alias("role"), F.xxhash64(size, F.element_at(before, -1)).alias("key"))),
            F.transform(left_out, lambda h: F.struct(F.lit(SHORTENED).alias("role"), F.xxhash64(size - 1, h).alias("key"))),
            F.transform(left_out, lambda h, i: F.struct(F.lit(REPLACED).alias("role"), F.xxhash64(size, h, i).alias("key"))))

    return let(running(0), lambda before: let(running(1), lambda after: entries(before, after)))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether equal words at the start and at the end leave one word at most."""
    def equal_from_start(x: Column, y: Column) -> Column:
        differing = F.array_position(F.zip_with(x, y, lambda v, w: ~v.eqNullSafe(w)), True)
        return F.when(differing == 0, F.least(F.size(x), F.size(y))).otherwise(differing - 1)

    return F.greatest(F.size(a), F.size(b)) - 1 <= equal_from_start(a, b) + equal_from_start(F.reverse(a), F.reverse(b))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, version, lines)``: for each document with repeats, the places of
    the lines that go. ``version`` is a hash of the text, and a line's place has
    it above its number."""
    texts = docs.select(F.col(id_col).alias("id"), _version(text_col).alias("version"), F.col(text_col).alias("text"))
    place = F.shiftleft("version", 32) + F.col("line")
    # Words are taken within the generator, as a filter on their number would otherwise take them twice.
    tokens = texts.select("id", "version", F.posexplode(F.transform(F.split("text", "\n"), lambda text: words(text))).alias("line", "tokens")).select(
        "id", place.alias("place"), "tokens")
    at = F.struct("id", "place").alias("at")
    lines = cut_lineage(tokens.where(F.size("tokens") >= MIN_WORDS).select(
        "id", "place", F.xxhash64("tokens").alias("h1"), F.xxhash64(F.lit(1), "tokens").alias("h2"), *_halves(F.col("tokens"))))
    first = cut_lineage(lines.groupBy("h1", "h2").agg(F.min(F.struct("id", "place", *HALVES)).alias("line")).select("h1", "h2", "line.*"))
    copies = (lines.select(at, "h1", "h2").join(first.select("h1", "h2", at.alias("earliest")), ["h1", "h2"])
              .where("at != earliest").select("at"))

    halves = first.select(at, "h1", F.explode(F.array(*HALVES)).alias("half"))
    shared = counted(halves.groupBy("half").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low < high").select("half"))
    wanted = counted(_by_document(halves.join(shared, "half").select("at")).toDF("of_id", "of_version", "wanted"), F.size("wanted"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    found = texts.join(wanted, same).select("id", "version", let(F.split("text", "\n"), lambda all_lines: F.transform(
        "wanted", lambda i: F.struct(i.alias("line"), all_lines[i].alias("text")))).alias("found"))
    # Only the wanted lines are moved to find rows that repeat, not whole texts.
    candidates = cut_lineage(found.dropDuplicates(["id", "version"]).select("id", "version", F.inline("found"))
                             .select(F.struct("id", place.alias("place")).alias("at"), words(F.col("text")).alias("tokens")))

    keys = candidates.select("at", F.explode(_variants(F.col("tokens"))).alias("v")).select("at", "v.role", "v.key")
    # Most keys stand alone. They are left out before the places of lines are moved.
    repeated = counted(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    keys = cut_lineage(keys.join(repeated, "key"))
    earliest = keys.groupBy("key", "role").agg(F.min("at").alias("earlier"))
    meets = F.when(F.col("role") == WHOLE, SHORTENED).when(F.col("role") == SHORTENED, WHOLE).otherwise(REPLACED)
    pairs = (keys.join(earliest.select("key", meets.alias("role"), "earlier"), ["key", "role"])
             .where("earlier < at").select("at", "earlier").distinct())
    edited = (pairs.join(candidates, "at")
              .join(candidates.select(F.col("at").alias("earlier"), F.col("tokens").alias("earlier_tokens")), "earlier")
              .where(_one_edit_apart(F.col("tokens"), F.col("earlier_tokens"))).select("at"))
    return _by_document(copies.unionByName(edited))


def _version(text_col: str) -> Column:
    """31 bits of a hash of the text, to tell apart rows that share an id."""
    return F.shiftrightunsigned(F.xxhash64(text_col), 33)


def _by_document(lines: DataFrame) -> DataFrame:
    """``(id, version, lines)`` from places of lines."""
    return lines.select("at.id", F.shiftright("at.place", 32).alias("version"),
                        F.col("at.place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("line")) \
        .groupBy("id", "version").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, n_lines, n_removed)`` for every row of ``docs``: the row as a
    struct with the repeated lines taken out of its text.

    NULL texts stay NULL and have no lines. Lines with fewer than ``MIN_WORDS``
    words always stay. Rows equal in id and text are one document and keep the
    same lines; NULL ids come first in the order.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _version(text_col).alias("version"))
    found = counted(repeated_lines(docs, id_col, text_col).toDF("of_id", "of_version", "repeated"), F.size("repeated"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    lines = F.split(F.col("row")[text_col], "\n")
    kept = let(lines, lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("repeated")), lambda i: all_lines[i]), "\n"))
    text = F.when(F.col("repeated").isNull(), F.col("row")[text_col]).otherwise(kept)
    return rows.join(found, same, "left").select(
        F.col("row").withField(text_col, text).alias("row"),
        F.coalesce(F.when(F.col("row")[text_col].isNotNull(), F.size(lines)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("repeated").isNotNull(), F.size("repeated")), F.lit(0)).cast("long").alias("n_removed"))
