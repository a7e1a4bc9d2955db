"""Byte-level BPE encoding and decoding with Spark's array functions.

Texts are cut into words by the vocabulary's split pattern. A word that is a
token is encoded by its rank. Any other starts as single bytes, and a fold over
the word merges the neighbouring pair with the lowest rank, the leftmost among
equals, until no pair is a token. Decoding looks up the bytes of every id and
joins them.

The rank map is a literal in the plan. It holds every pair of tokens that makes
a token, so the fold works on ids alone. Corpora repeat their words, so frequent
ones are folded once. Their ids go to the Python workers that cut the texts,
together with the vocabulary, and only words outside that table are folded where
they stand. Which words are in it only decides how fast they are encoded, not the
result. They are therefore taken from a bounded sample of the documents.
"""

from __future__ import annotations

import base64
import json
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ..operators.checkpoint import cut_lineage
from .text import let
from .worker import keep, limit_batches

# The split pattern of the vocabularies, with white space as in Unicode.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPARK_SEED = 42  # of the xxhash64 function
PLAN_TEXT = 100_000  # characters kept of a plan's description
COUNTED_WORDS = 100_000  # different words that a worker counts before it passes them on


def fast_splitter() -> Callable[[str], list[str]]:
    """A function that cuts a text as ``SPLIT`` does.

    Python's own expressions take less than half the time of ``regex``, but have
    no Unicode properties. The characters up to U+FFFF that have them are listed
    from ``regex``; texts with higher ones are left to it."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def listed(name: str) -> str:
        codes = [ord(c) for c in regex.findall(rf"\p{{{name}}}", characters)]
        starts = [c for before, c in pairwise([-2, *codes]) if c != before + 1]
        ends = [c for c, after in pairwise([*codes, -2]) if after != c + 1]
        return "".join(f"\\u{start:04x}-\\u{end:04x}" for start, end in zip(starts, ends))

    letters, digits, space = listed("L"), listed("N"), listed("White_Space")
    split = re.compile(rf" ?[{letters}]+| ?[{digits}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letters}{digits}]+"
                       rf"|[{space}]+(?![^{space}])|[{space}]+").findall
    split_any = regex.compile(SPLIT).findall

    def cut(text: str) -> list[str]:
        return (split if len(text.encode("utf-16-le")) == 2 * len(text) else split_any)(text)

    return cut


def _literal(value: list, kind: str) -> Column:
    """A large constant, parsed once while the plan is made.
    Bind it with ``let`` where it is used more than once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _places(hashes: dict[int, int]) -> list[int | None]:
    """Keys spread over places, at most half of them taken. Every key stands at
    one of the two places that its 64-bit hash names, so that looking one up
    reads two places at most."""
    size = 1 << max(4, (2 * len(hashes)).bit_length())
    places: list[int | None] = [None] * size
    for key in hashes:
        place = hashes[key] & size - 1
        while key is not None:
            places[place], key = key, places[place]
            if key is not None:
                first, second = hashes[key] & size - 1, hashes[key] >> 32 & size - 1
                place = second if place == first else first
    return places


class _Merges:
    """The pairs of tokens that make a token, and the fold over them.

    While a word is folded, each of its tokens is one number: the rank of the
    pair that it starts (all ones for no token), its place in the word and its
    own id. The smallest number then starts the leftmost pair of the lowest rank.
    A number of all ones but for its place stands before and after the word, so
    that every token has neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bits = (max(ranks.values()) + 1).bit_length()
        self.top, self.ids = 63 - self.bits, (1 << self.bits) - 1
        self.none = self.ids << self.top
        merged = {ranks[token[:i]] << self.bits | ranks[token[i:]]: rank for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        hashes = {pair: xxhash.xxh64_intdigest(struct.pack("<Q", pair), SPARK_SEED) for pair in merged}
        places = _places(hashes)
        self.size = len(places)
        self.pairs = _literal([-1 if p is None else p << self.bits + 1 | merged[p] for p in places], "array<bigint>")
        # Single bytes by their own and the next byte's value, 256 for the word's end.
        single = [ranks[bytes([b])] for b in range(256)]
        self.bytes = _literal([merged.get(left << self.bits | right, self.ids) << self.top | left
                               for left in single for right in [*single, self.ids]], "array<bigint>")

    def bind(self, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
        """``body`` of a function that gives the ids of a binary column's word."""
        return let(self.pairs, lambda pairs: let(self.bytes, lambda table: body(
            lambda word: self._fold(word, pairs, table))))

    def _rank(self, pairs: Column, left: Column, right: Column) -> Column:
        """The rank of a pair of ids, where a token's number has it."""
        def find(pair: Column, hashed: Column) -> Column:
            first, second = (pairs[h.bitwiseAND(F.lit(self.size - 1))] for h in (hashed, F.shiftrightunsigned(hashed, 32)))
            return F.when(F.shiftright(first, self.bits + 1) == pair, first).when(
                F.shiftright(second, self.bits + 1) == pair, second).otherwise(F.lit(self.ids))

        pair = F.shiftleft(left, self.bits).bitwiseOR(right)
        return F.shiftleft(let(pair, lambda p: let(F.xxhash64(p), lambda h: find(p, h))), self.top)

    def _fold(self, word: Column, pairs: Column, table: Column) -> Column:
        own = (1 << self.top) - 1  # place and id, without the pair's rank

        def id_of(token: Column) -> Column:
            return token.bitwiseAND(F.lit(self.ids))

        def merge(tokens: Column, lowest: Column) -> Column:
            def at(place: Column) -> Column:
                before, right, after = tokens[place - 2], tokens[place], tokens[place + 1]
                new = F.shiftright(lowest, self.top)
                merged = lowest.bitwiseAND(F.lit(own - self.ids)).bitwiseOR(new).bitwiseOR(self._rank(pairs, new, id_of(after)))
                changed = before.bitwiseAND(F.lit(own)).bitwiseOR(self._rank(pairs, id_of(before), new))
                others = F.array_remove(F.array_remove(F.array_remove(tokens, before), lowest), right)
                return F.array_insert(F.array_insert(others, place - 1, merged), place - 1, changed)

            return let(F.array_position(tokens, lowest).cast("int"), at)

        # In this character set every byte is the character of the same number.
        codes = let(F.decode(word, "ISO-8859-1"), lambda chars: F.transform(
            F.sequence(F.lit(1), F.octet_length(word)), lambda i: F.ascii(F.substring(chars, i, F.lit(1)))))
        tokens = let(codes, lambda c: F.transform(c, lambda code, i: table[
            code * 257 + F.coalesce(F.get(c, i + 1), F.lit(256))].bitwiseOR(F.shiftleft((i + 1).cast("long"), self.bits))))
        edge = F.lit(self.none | self.ids)
        end = edge.bitwiseOR(F.shiftleft((F.octet_length(word) + 1).cast("long"), self.bits))
        return F.aggregate(
            F.sequence(F.lit(2), F.octet_length(word)), F.concat(F.array(edge), tokens, F.array(end)),
            lambda state, _: let(F.array_min(state), lambda lowest: F.when(lowest >= self.none, state).otherwise(merge(state, lowest))),
            lambda state: F.transform(F.slice(state, 2, F.size(state) - 2), lambda token: id_of(token).cast("int")))


def _slices(ids: pa.ListArray) -> Iterator[np.ndarray]:
    """The ids of every row."""
    values = ids.values.to_numpy()
    return (values[start:end] for start, end in pairwise(ids.offsets.to_pylist()))


def _counts(tokens: frozenset[str]):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = keep("byte_bpe_split", fast_splitter)
        found: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = [word for word in found if word not in tokens]
            return pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array([found[w] for w in words], pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                found.update(split(text.as_py() or ""))
                if len(found) >= COUNTED_WORDS:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    return counts


def _runs(known, text_col: str):
    """Cuts the rows' texts into runs of ids, each followed by a word that is not in the
    broadcast ``known``. The last run of a text has no such word."""
    def cut(texts: pa.Array) -> pa.Array:
        split, find = keep("byte_bpe_split", fast_splitter), known.value.get
        ids, unknown, ends = [], [], [0]
        for text in texts:
            words = [*split(text.as_py() or ""), None]
            found = [*map(find, words)]
            start = 0
            while start < len(words):
                end = found.index(None, start)
                ids.append(b"".join(found[start:end]))
                unknown.append(words[end])
                start = end + 1
            ends.append(len(ids))
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        packed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        pieces = pa.StructArray.from_arrays([packed, pa.array(unknown, pa.string())], ["ids", "word"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"row": (rows := batch.column("row")), "runs": cut(rows.field(text_col))})

    return runs


class ByteBpe:
    """A vocabulary of ranked byte sequences, one ``base64 rank`` per line."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._merges = _Merges(self.ranks)

    def _known(self, texts: DataFrame, remembered_words: int) -> dict[str, bytes]:
        """Packed ids of all tokens that are text, and of the most frequent other words."""
        known = {}
        for token, rank in self.ranks.items():
            try:
                known[token.decode()] = struct.pack("<i", rank)
            except UnicodeDecodeError:  # a part of a character, never a whole word
                continue
        counted = texts.mapInArrow(_counts(frozenset(known)), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
        chosen = cut_lineage(counted.where("n > 1").orderBy(F.desc("n"), "word").limit(remembered_words))
        spread = chosen.repartition(texts.sparkSession.sparkContext.defaultParallelism)
        folded = spread.select("word", self._merges.bind(lambda fold: fold(F.col("word").cast("binary"))).alias("ids")).toArrow()
        for batch in folded.to_batches():
            known.update(zip(batch.column("word").to_pylist(), (ids.tobytes() for ids in _slices(batch.column("ids")))))
        return known

    def encode(self, docs: DataFrame, text_col: str = "text", remembered_words: int = 300_000,
               sampled_rows: int = 50_000) -> DataFrame:
        """``(row, ids)`` for every row of ``docs``: the row as a struct and the
        ids of its whole text, without special tokens. NULL and empty texts
        have none, and repeated rows are each encoded.

        At most ``remembered_words`` words, frequent in about ``sampled_rows``
        of the rows, are folded beforehand; a Python worker holds them in about
        60 MB. The session's plan descriptions are cut short from here on: with
        the rank map in it, each would take megabytes of the driver's memory."""
        spark = docs.sparkSession
        spark.conf.set("spark.sql.maxPlanStringLength", PLAN_TEXT)
        limit_batches(spark)
        share = int(1_000_000 * min(1.0, sampled_rows / max(1, docs.count())))
        sample = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share)
        known = spark.sparkContext.broadcast(self._known(sample.select(F.col(text_col).alias("text")), remembered_words))

        rows = docs.select(F.struct("*").alias("row"))
        schema = StructType([rows.schema["row"]]).add("runs", DataType.fromDDL("array<struct<ids: array<int>, word: string>>"))
        ids = self._merges.bind(lambda fold: F.flatten(F.transform("runs", lambda run: F.when(
            run["word"].isNull(), run["ids"]).otherwise(F.concat(run["ids"], fold(run["word"].cast("binary")))))))
        return rows.mapInArrow(_runs(known, text_col), schema).select("row", ids.alias("ids"))

    @staticmethod
    def packed(ids: Column) -> Column:
        """Ids as little-endian unsigned 32-bit integers."""
        def pack(ids: pa.Array) -> pa.Array:
            return pa.array([row.astype("<i4").tobytes() for row in _slices(ids)], pa.binary())

        return F.arrow_udf(pack, "binary")(ids)

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for."""
        tokens = {rank: token for token, rank in self.ranks.items()}

        def join(ids: pa.Array) -> pa.Array:
            return pa.array([b"".join(map(tokens.__getitem__, row.tolist())) for row in _slices(ids)], pa.binary())

        return F.arrow_udf(join, "binary")(ids)
