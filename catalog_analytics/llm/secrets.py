"""Secrets in texts: known forms, and strings too random to be words.

Known forms (``KNOWN``) are passwords and tokens that are assigned a value, key
ids of a cloud service, and long hexadecimal strings.

All other secrets are sought among *candidates*, long runs of one character
class (``CLASSES``). A window slides over each candidate while the number of
times each character stands in it is kept up to date: one character enters, one
leaves, and the window's Shannon entropy follows from the change of these two
counts. Windows at or above the limit of the class are joined to one span. An
allow-list keeps back strings that are random but no secrets, such as digests
and identifiers that are announced as such, and runs without a digit.

Everything is worked out within a document's row, so nothing is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let


class Known(NamedTuple):
    """A form of secret: places of ``pattern`` whose ``group`` has ``least``
    characters. Texts without a match of ``hint`` are not searched."""
    pattern: str
    group: int
    least: int
    hint: str


class CharacterClass(NamedTuple):
    """Characters that a candidate consists of, and the entropy, in bits a
    character, from which a window of it counts as random."""
    characters: str
    limit: float


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"

# In the order in which spans with one start are listed.
KNOWN = {
    "assign": Known(_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8, _NAMES),
    "access": Known(r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    "hex": Known(r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
}

CLASSES = {
    "random_hex": CharacterClass("0-9A-Fa-f", 3.0),
    "random_text": CharacterClass("A-Za-z0-9+/_=-", 3.7),
}

#: Candidates that are no secrets.
ALLOWED = (
    r"^[^0-9]*$",  # words, paths and names without a digit
    r"^[0-9_/=+-]*$",  # numbers, dates and rules
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",  # universally unique identifiers
    r"(?i)example|0123456789|abcdefgh",  # placeholders
)
#: Words before a candidate that announce a public value.
ALLOWED_BEFORE = r"(?i)(?:\b(?:commit|revision|checksum|digest|md5|sha-?[0-9]+|urn:uuid)\b|;base64,|://\S*)[\s:=\"'-]*$"
CONTEXT = 60

_BLOCK = 512


def running_totals(numbers: Column) -> Column:
    """The sum of each array element and all before it. Elements are added up
    in blocks, since appending to an array copies it."""
    none = F.array().cast("array<bigint>")

    def totals(block: Column) -> Column:
        return F.aggregate(block, none, lambda sums, n: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + n)))

    def add_up(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(found), F.lit(_BLOCK))
        blocks = F.transform(starts, lambda at: totals(F.slice(found, at, _BLOCK)))
        return let(blocks, lambda b: let(
            totals(F.transform(b, lambda block: F.element_at(block, -1))),
            lambda ends: F.flatten(F.transform(b, lambda block, i: F.transform(
                block, lambda total: total + F.when(i > 0, F.get(ends, i - 1)).otherwise(0))))))

    return F.when(F.size(numbers) > 0, let(numbers, add_up)).otherwise(none)


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` from left to right, none inside another:
    structs of ``start`` and ``end`` (code points, end exclusive), ``found``,
    ``value`` (its ``group``) and ``before`` (the text just before it)."""
    # Each piece is a match with the text between it and the one before.
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))

    def place(piece: Column, end: Column) -> Column:
        return let(F.regexp_extract(piece, pattern, 0), lambda found: F.struct(
            (end - F.length(found)).alias("start"), end.alias("end"), found.alias("found"),
            F.regexp_extract(found, pattern, group).alias("value"),
            F.right(F.left(piece, F.length(piece) - F.length(found)), F.lit(CONTEXT)).alias("before")))

    return let(pieces, lambda p: F.zip_with(
        p, running_totals(F.transform(p, lambda piece: F.length(piece).cast("long"))), place))


def random_stretch(candidate: Column, window: int, limit: float) -> Column:
    """Where windows of ``window`` characters reach ``limit`` bits a character:
    struct of ``first`` and ``last``, the ends of the first and last such
    window counted from 1, NULL when there is none. ASCII characters only."""
    # The counts are a string, one character for each character code, since
    # replacing one character of a string is a single step.
    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substr(counts, code + 1, F.lit(1))) - 1

    def changed(counts: Column, code: Column, number: Column) -> Column:
        return F.overlay(counts, F.char(number + 1), code + 1, F.lit(1))

    def weight(number: Column) -> Column:
        return F.when(number > 1, number * F.log2(number)).otherwise(F.lit(0.0))

    def enter(state: Column, code: Column) -> Column:
        return let(count(state["counts"], code), lambda n: F.struct(
            changed(state["counts"], code, n + 1).alias("counts"),
            (state["weight"] + weight(n + 1) - weight(n)).alias("weight")))

    def leave(state: Column, code: Column) -> Column:
        return let(count(state["counts"], code), lambda n: F.struct(
            changed(state["counts"], code, n - 1).alias("counts"),
            (state["weight"] + weight(n - 1) - weight(n)).alias("weight")))

    # Entropy is log2(window) - weight / window.
    most = (F.log2(F.lit(window)) - limit) * window + 1e-9

    def slide(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            moved = let(F.when(at > window, leave(state, F.get(codes, at - window - 1)))
                        .otherwise(F.struct(state["counts"].alias("counts"), state["weight"].alias("weight"))),
                        lambda rest: enter(rest, F.get(codes, at - 1)))
            return let(moved, lambda m: let((at >= window) & (m["weight"] <= most), lambda random: F.struct(
                m["counts"].alias("counts"), m["weight"].alias("weight"),
                F.when(random & state["first"].isNull(), at).otherwise(state["first"]).alias("first"),
                F.when(random, at).otherwise(state["last"]).alias("last"))))

        start = F.struct(F.repeat(F.char(F.lit(1)), F.lit(128)).alias("counts"), F.lit(0.0).alias("weight"),
                         F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step)

    codes = F.transform(F.split(candidate, ""), F.ascii)
    return let(let(codes, slide), lambda end: F.when(end["first"].isNotNull(), F.struct(end["first"], end["last"])))


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), F.lit(kind).alias("kind"), end.cast("long").alias("end"))


def _known_spans(text: Column, kind: str) -> Column:
    form = KNOWN[kind]
    found = F.filter(places(text, form.pattern, form.group), lambda p: F.length(p["value"]) >= form.least)
    return F.when(text.rlike(form.hint), F.transform(found, lambda p: _span(kind, p["start"], p["end"])))


def _random_spans(text: Column, kind: str, window: int) -> Column:
    characters, limit = CLASSES[kind]
    candidate = f"[{characters}]{{{window},}}"

    def suspicious(place: Column) -> Column:
        allowed = place["before"].rlike(ALLOWED_BEFORE)
        for pattern in ALLOWED:
            allowed = allowed | place["found"].rlike(pattern)
        return ~allowed

    def stretch(place: Column) -> Column:
        return let(random_stretch(place["found"], window, limit), lambda s: F.when(
            s.isNotNull(), _span(kind, place["start"] + s["first"] - window, place["start"] + s["last"])))

    found = F.transform(F.filter(places(text, candidate), suspicious), stretch)
    return F.when(text.rlike(candidate), F.filter(found, F.isnotnull))


def find_secrets(docs: DataFrame, text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``row``, all its columns, ``known``, the
    spans of known forms, and ``spans``, these with the random stretches.

    A span is a struct of ``start`` and ``end`` (code points, end exclusive) and
    ``kind``, a name in ``KNOWN`` or ``CLASSES``; spans are in order of start
    and, for one start, of kind as listed there. Spans of different kinds may
    overlap. NULL and empty texts have none. Rows that repeat are each searched.
    """
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    none = F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")
    order = F.array(*[F.lit(kind) for kind in [*KNOWN, *CLASSES]])

    def ordered(spans: Column) -> Column:
        ranked = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["kind"], s["end"]))
        return F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["kind"], s["end"]))

    rows = docs.select(F.struct("*").alias("row"))
    found = rows.select("row", *[F.coalesce(_known_spans(text, kind), none).alias(kind) for kind in KNOWN],
                        *[F.coalesce(_random_spans(text, kind, window), none).alias(kind) for kind in CLASSES])
    return found.select("row", ordered(F.concat(*KNOWN)).alias("known"), ordered(F.concat(*KNOWN, *CLASSES)).alias("spans"))
