"""How the tokens of two tokenizers correspond, in each text and in the corpus.

Both tokenizers cut the same bytes, so tokens are *linked* where their byte
ranges overlap, and places where tokens of both end cut a text into groups. A
link is a pair of token ids, and its count is the number of documents that have
it.

1. Texts are encoded once, and the ids are stored.
2. The distinct pairs of all documents are numbered by a minimal perfect hash.
   There are at most as many as the product of both vocabularies.
3. Every task counts its documents in a plain vector with one place per pair,
   and the vectors are added up in a tree.
4. Documents are aligned a second time and look up their links' counts.

Steps 3 and 4 send the hash and the counts to all tasks, in slices of at most
``slice_pairs`` pairs. With more pairs than that, they go over the stored ids
once for each slice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import scratch_location
from .perfect_hash import PerfectHash, build
from .worker import keep

#: Splits a text into the pieces that byte-level BPE encodes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are encoded and aligned together up to so many characters or tokens.
TOGETHER = 300_000
#: Keys in a bucket of the perfect hash, counts in a stored piece of a vector,
#: vectors that are added up at once, pairs that a task holds back.
BUCKET, PIECE, FAN_IN, HELD_PAIRS = 2 ** 16, 2 ** 16, 16, 2 ** 20

_ID = np.dtype("<u2")


class ByteLevelTokenizer:
    """Byte-level BPE from a ``tokenizers`` file: ranks are the ids, since ids
    are in the order of the merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        special = {token["id"] for token in saved["added_tokens"]}
        # Printable Latin-1 characters stand for their own byte, and characters
        # from U+0100 on for the others in ascending order.
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in own]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in saved["model"]["vocab"].items() if i not in special}
        self._encoding = tiktoken.Encoding("byte level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.bytes = dict(zip(ranks.values(), ranks))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space in front by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
        self.bytes = {i: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Vocabularies(NamedTuple):
    """Bytes of every token, by id, and the number of ids, of both tokenizers."""
    lengths_a: np.ndarray
    lengths_b: np.ndarray

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.int64) * len(self.lengths_b) + b

    def first(self, pairs: np.ndarray) -> np.ndarray:
        return pairs // len(self.lengths_b)


def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
    lengths = np.zeros(max(tokens) + 1, np.int64)
    lengths[list(tokens)] = [len(token) for token in tokens.values()]
    return lengths


def _together(sizes: list[int]) -> Iterator[slice]:
    """Neighbouring rows that stay within ``TOGETHER``, at least one each."""
    start, total = 0, 0
    for at, size in enumerate(sizes):
        if at > start and total + size > TOGETHER:
            yield slice(start, at)
            start, total = at, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def _encoder(file_a: str, file_b: str):
    def checked(text: str, ids: list[int], tokens: dict[int, bytes]) -> bool:
        return b"".join([tokens[i] for i in ids]) == (" " + text).encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = keep(f"byte-level tokenizer {file_a}", lambda: ByteLevelTokenizer(file_a))
        b = keep(f"piece tokenizer {file_b}", lambda: PieceTokenizer(file_b))
        for batch in batches:
            all_texts = batch["text"].to_pylist()
            for rows in _together([len(text or "") for text in all_texts]):
                texts = [text or "" for text in all_texts[rows]]
                encoded = [(x, y) if text and checked(text, x, a.bytes) and checked(text, y, b.bytes) else ([], [])
                           for text, x, y in zip(texts, a.encode(texts), b.encode(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][rows], *(pa.array([np.array(pair[side], _ID).tobytes() for pair in encoded], pa.binary()) for side in (0, 1)),
                     pa.array([len(x) + len(y) for x, y in encoded], pa.int64())], ["row", "a", "b", "size"])

    return run


class Aligned(NamedTuple):
    """Token ids of some documents one after another, and how they correspond."""
    a: np.ndarray
    b: np.ndarray
    counts_a: np.ndarray  # tokens of each document
    counts_b: np.ndarray
    link_a: np.ndarray  # places in a and b of each link's tokens
    link_b: np.ndarray
    link_doc: np.ndarray
    group_ends_a: np.ndarray  # places in a and b just after each group
    group_ends_b: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, sizes: Vocabularies) -> Aligned:
        (a, counts_a), (b, counts_b) = ((np.frombuffer(b"".join(ids), _ID), np.array([len(i) // _ID.itemsize for i in ids], np.int64))
                                        for ids in (batch["a"].to_pylist(), batch["b"].to_pylist()))
        ends_a, ends_b = np.cumsum(sizes.lengths_a[a]), np.cumsum(sizes.lengths_b[b])
        ends = np.zeros(ends_a[-1] + 1 if len(a) else 1, np.uint8)
        ends[ends_a] += 1
        ends[ends_b] += 2
        # Between two neighbouring ends lies one piece of one token of each.
        kinds = ends[np.flatnonzero(ends)]
        of_a, of_b = kinds & 1, kinds >> 1
        link_a, link_b = np.cumsum(of_a, dtype=np.int64) - of_a, np.cumsum(of_b, dtype=np.int64) - of_b
        both = kinds == 3
        return cls(a, b, counts_a, counts_b, link_a, link_b, np.repeat(np.arange(len(counts_a)), counts_a)[link_a], link_a[both] + 1, link_b[both] + 1)

    def pairs(self, sizes: Vocabularies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of each document: its number, the pair, and how often."""
        pair = sizes.pair(self.a[self.link_a], self.b[self.link_b])
        span = len(sizes.lengths_a) * len(sizes.lengths_b)
        found, times = np.unique(self.link_doc * span + pair, return_counts=True)
        return found // span, found % span, times

    def groups(self, names_a: list[str], names_b: list[str]) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2``. The lists hold every id
        as text, followed by ``,``, and then again as the last one of its group."""
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[self.group_ends_a - 1] = last_b[self.group_ends_b - 1] = 1
        # A token stands behind all tokens of its own kind and those groups of the other kind that come first.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.concatenate([[0], self.group_ends_b])[group_a]] = self.a + last_a * (len(names_a) // 2)
        order[np.arange(len(self.b)) + self.group_ends_a[group_b]] = self.b + last_b * (len(names_b) // 2) + len(names_a)
        names, ends = names_a + names_b, np.cumsum(self.counts_a + self.counts_b)
        order = order.tolist()
        return ["".join([names[i] for i in order[end - size:end]])[:-1] for end, size in zip(ends.tolist(), (self.counts_a + self.counts_b).tolist())]


def _aligned(batches: Iterator[pa.RecordBatch], sizes: Vocabularies) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    for batch in batches:
        for rows in _together(batch["size"].to_pylist()):
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield part, Aligned.of(part, sizes)


def _distinct_pairs(sizes: Vocabularies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.array([], np.int64)]
        for _, aligned in _aligned(batches, sizes):
            seen.append(aligned.pairs(sizes)[1])
            if sum(map(len, seen)) > 2 * HELD_PAIRS:
                seen = [np.unique(np.concatenate(seen))]
                if len(seen[0]) > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays(seen, ["key"])
                    seen = [seen[0][:0]]
        yield pa.RecordBatch.from_arrays([np.unique(np.concatenate(seen))], ["key"])

    return run


def _bucket_of(pairs, buckets: int):
    """Where pairs lie between 0 and ``buckets``, as a fraction; takes and
    returns a column or an array. Neighbouring pairs lie far apart."""
    return pairs * 663608941 % 2 ** 30 * buckets / 2 ** 30


def _count(sizes: Vocabularies, hashes, buckets: int):
    """Counts a task's documents in one vector, handed on in pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_ = PerfectHash(*hashes.value)
        counts = np.zeros(len(hash_.keys), np.int64)
        for _, aligned in _aligned(batches, sizes):
            pairs = aligned.pairs(sizes)[1]
            number = hash_.find(pairs, _bucket_of(pairs, buckets).astype(np.int64))
            np.add.at(counts, number[number >= 0], 1)
        task = TaskContext.get().partitionId()
        for piece, start in enumerate(range(0, len(counts), PIECE)):
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([task], pa.int32()),
                                              pa.array([counts[start:start + PIECE].tobytes()], pa.binary())], ["piece", "task", "counts"])

    return run


def _add(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(counts, np.int64) for counts in table["counts"].to_pylist()], axis=0)
    return pa.table([table["piece"][:1], table["task"][:1], pa.array([total.tobytes()], pa.binary())], table.schema)


def _add_in_tree(vectors: DataFrame, tasks: int) -> DataFrame:
    schema = "piece int, task int, counts binary"
    while tasks > 1:
        upper = vectors.select("piece", F.floor(F.col("task") / FAN_IN).cast("int").alias("task"), "counts")
        vectors, tasks = upper.groupBy("piece", "task").applyInArrow(_add, schema), -(-tasks // FAN_IN)
    return vectors


def _highest(sizes: Vocabularies, hashes):
    """The highest count of each first id in a piece of the summed vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, highest = PerfectHash(*hashes.value).keys, np.zeros(len(sizes.lengths_a), np.int64)
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist()):
                counts = np.frombuffer(counts, np.int64)
                np.maximum.at(highest, sizes.first(keys[piece * PIECE:piece * PIECE + len(counts)]), counts)
        used = np.flatnonzero(highest)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(highest[used])], ["a", "highest"])

    return run


def _look_up(sizes: Vocabularies, hashes, counts, highest, buckets: int):
    """``n_best`` and ``count_sum`` of each document over the links in this slice."""
    def of_batch(aligned: Aligned, hash_: PerfectHash) -> list[np.ndarray]:
        doc, pairs, times = aligned.pairs(sizes)
        number = hash_.find(pairs, _bucket_of(pairs, buckets).astype(np.int64))
        doc, pairs, times, number = (values[number >= 0] for values in (doc, pairs, times, number))
        count = counts.value[number]
        best = count == highest.value[sizes.first(pairs)]
        n_best, count_sum = np.zeros((2, len(aligned.counts_a)), np.int64)
        np.add.at(n_best, doc[best], times[best])
        np.add.at(count_sum, doc, count * times)
        return [n_best, count_sum]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_ = PerfectHash(*hashes.value)
        for batch, aligned in _aligned(batches, sizes):
            yield pa.RecordBatch.from_arrays([batch["doc"], *map(pa.array, of_batch(aligned, hash_))], ["doc", "n_best", "count_sum"])

    def run_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_ = PerfectHash(*hashes.value)
        names = [[f"{i}{end}" for end in ends for i in range(len(lengths))] for lengths, ends in ((sizes.lengths_a, ",|"), (sizes.lengths_b, ",;"))]
        for batch, aligned in _aligned(batches, sizes):
            ends = np.concatenate([[0], np.cumsum(aligned.counts_a)])
            columns = [aligned.counts_a, aligned.counts_b, np.diff(np.searchsorted(aligned.group_ends_a, ends, "right")),
                       np.bincount(aligned.link_doc, minlength=batch.num_rows), *of_batch(aligned, hash_), aligned.groups(*names)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc"], *map(pa.array, columns)],
                                             ["row", "doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return run, run_whole


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text", slice_pairs: int = 2 ** 24) -> DataFrame:
    """Align byte-level BPE (A, a ``tokenizers`` file) with a ``sentencepiece``
    model (B) on every text, each with a space in front.

    One row per row of ``docs``: ``row``, its columns but the text, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count is
    the highest that their A token has with any B token, ties included),
    ``count_sum`` (over all links) and ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2``. Texts that are NULL or empty, or that a tokenizer
    changes, have no tokens: zeros and an empty string. Repeated rows count as
    separate documents.
    """
    spark = docs.sparkSession
    folder = scratch_location(spark, "token-alignment")
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text_col]).alias("row")
    rows = docs.select(others, F.col(f"`{text_col}`").alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    (rows.mapInArrow(_encoder(byte_level_file, piece_file), f"row {row_type}, a binary, b binary, size long")
     .withColumn("doc", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/ids"))
    ids = spark.read.parquet(f"{folder}/ids")
    tokens = ids.select("doc", "a", "b", "size")
    sizes = Vocabularies(_lengths(ByteLevelTokenizer(byte_level_file).bytes), _lengths(PieceTokenizer(piece_file).bytes))

    tokens.mapInArrow(_distinct_pairs(sizes), "key long").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    n_pairs = pairs.count()
    bucket_size = min(BUCKET, slice_pairs)
    buckets = max(1, -(-n_pairs // bucket_size))
    build(pairs.withColumn("bucket", _bucket_of(F.col("key"), buckets).cast("int"))).write.parquet(f"{folder}/hash")
    built = spark.read.parquet(f"{folder}/hash")

    # Vectors should not outweigh the tokens they are counted from.
    n_tokens = ids.agg(F.sum("size")).first()[0] or 0
    enough = max(spark.sparkContext.defaultParallelism, n_tokens // max(1, 4 * min(n_pairs, slice_pairs)))
    spread = tokens.coalesce(enough)
    tasks = spread.rdd.getNumPartitions()
    slices = []
    width = slice_pairs // bucket_size
    for first in range(0, buckets, width):
        hashes = spark.sparkContext.broadcast(tuple(PerfectHash.of(built.where(F.col("bucket").between(first, first + width - 1)).toPandas())))
        path = f"{folder}/counts-{first}"
        _add_in_tree(spread.mapInArrow(_count(sizes, hashes, buckets), "piece int, task int, counts binary"), tasks).write.parquet(path)
        slices.append((hashes, spark.read.parquet(path)))

    highest = np.zeros(len(sizes.lengths_a), np.int64)
    for hashes, counts in slices:
        found = counts.mapInArrow(_highest(sizes, hashes), "a long, highest long").groupBy("a").agg(F.max("highest").alias("highest")).toPandas()
        np.maximum.at(highest, found["a"].to_numpy(np.int64), found["highest"].to_numpy(np.int64))
    highest = spark.sparkContext.broadcast(highest)

    passes = []
    for hashes, counts in slices:
        summed = np.frombuffer(b"".join(counts.orderBy("piece").toPandas()["counts"]), np.int64)
        passes.append(_look_up(sizes, hashes, spark.sparkContext.broadcast(summed), highest, buckets))
    sums = "n_best long, count_sum long"
    aligned = ids.mapInArrow(passes[0][1], f"row {row_type}, doc long, n_a long, n_b long, n_groups long, n_links long, {sums}, groups string")
    if passes[1:]:
        rest = reduce(DataFrame.unionAll, [tokens.mapInArrow(run, f"doc long, {sums}") for run, _ in passes[1:]])
        rest = rest.groupBy("doc").agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_count"))
        aligned = aligned.join(rest, "doc").withColumns({"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_count")})
    return aligned.select("row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
