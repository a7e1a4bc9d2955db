"""Near-duplicate groups with b-bit MinHash.

A document's set holds the hashes of its distinct word shingles. For each of
``BANDS * ROWS`` hash functions the smallest value over the set is taken. Two
sets agree on a minimum with a probability equal to their Jaccard similarity.

* Minima are grouped into bands; sets that agree on a whole band share a
  bucket. At a similarity of 0.8 a pair misses every bucket of ``WIDE`` bands
  with a chance of about 5 in 100 million. ``NARROW`` bands divide large groups
  of similar texts into buckets of more similar ones.
* Only the two lowest usable bits of every minimum are kept as the signature,
  packed into 64-bit words. The share of equal positions, found by counting
  bits and corrected for chance agreement, estimates the similarity. Pairs more
  than five standard errors under the threshold go.
* What is left is confirmed on the full sets, so every link is exact.

Groups need connections, not all pairs. Documents with equal sets are
represented by the one with the smallest id. In each bucket, members are first
paired with two leaders only, others in most buckets, and a member's most
similar leaders are confirmed. That joins most of what belongs together. Then
every pair that shares a bucket and is still in two groups is compared, so no
link between groups is missed. Pairs within a group are never compared. Where
many documents are edits of one text and most pairs lie just under the threshold,
this takes the number of those left alone times the number of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage
from ..operators.graph import connected_components
from .joins import counted
from .worker import limit_batches

HASHES = 256
WIDE, NARROW = (32, 4), (32, 8)  # bands and minima in each
BITS = 2
NEAREST = 8  # leaders that a document is compared with on full sets before all pairs between groups are
PAIRS_PER_TASK = 20_000  # compared on full sets
SLICE = 50  # documents of a bucket that are paired with all others in one place, about
BLOCK = 1024  # shingles hashed at once


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words, lower-cased
    in ASCII and split at ASCII white space. A text with fewer words has one
    shingle of all its words; one without words has none."""
    tokens = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(width, len(hashes))
    if not width:
        return hashes
    found = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        found = _mixed(found + hashes[i:len(hashes) - width + 1 + i])
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]


def _lists(table: np.ndarray) -> pa.ListArray:
    """Each row's bytes as a list of 64-bit numbers."""
    numbers = table.view(np.int64)
    ends = np.arange(len(numbers) + 1, dtype=np.int32) * np.int32(numbers.shape[1])
    return pa.ListArray.from_arrays(ends, numbers.ravel())


def _sketches(width: int, seed: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        factor, shift = random.integers(0, 2**32, (2, HASHES, 1), np.uint32)
        factor |= np.uint32(1)
        for batch in batches:
            sizes, keys = [], []
            least = np.full((len(batch), HASHES), 2**32 - 1, np.uint32)
            for text, minima in zip(batch.column("text"), least):
                shingles = shingle_set(text.as_py(), width)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for a in range(0, len(short), BLOCK):
                    np.minimum(minima, (short[a:a + BLOCK] * factor + shift).min(axis=1), out=minima)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            buckets = []
            for count, rows in (WIDE, NARROW):
                bucket = np.arange(count, dtype=np.uint64) + np.uint64(count * rows)
                for i in range(rows):
                    bucket = _mixed(bucket + least[:, i:count * rows:rows])
                buckets.append(bucket)
            planes = [np.packbits((least >> np.uint32(4 + b)).astype(np.uint8) & 1, axis=1) for b in range(BITS)]
            yield pa.record_batch({"id": batch.column("id"), "n_shingles": pa.array(sizes, pa.int64()),
                                   "set_key": pa.array(keys, pa.binary()), "bands": _lists(np.hstack(buckets)),
                                   "signature": _lists(np.hstack(planes))})

    return sketch


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array(found, pa.list_(pa.int64()))})

    return sets


def _links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("a_shingles", "b_shingles"):
                column = batch.column(name)
                sides.append((column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()))
            (a, a_ends), (b, b_ends) = sides
            linked = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                x, y = a[a_ends[i]:a_ends[i + 1]], b[b_ends[i]:b_ends[i + 1]]
                common = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
                linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return links


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures: the share of positions
    with equal bits, less the agreement that chance gives."""
    words = HASHES // 64
    differing = F.lit(0)
    for w in range(words):
        either = F.lit(0).cast("long")
        for plane in range(BITS):
            either = either.bitwiseOR(a[plane * words + w].bitwiseXOR(b[plane * words + w]))
        differing = differing + F.bit_count(either)
    chance = 0.5 ** BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _with(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with ``column`` of both sides as ``a_column``, ``b_column``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def _between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs (a, b) of documents that share a bucket but no group. A bucket's
    largest group is on one side only, so its own pairs are never formed. The
    other side is cut into slices that meet the bucket in different tasks, since
    the pairs of a large bucket are too many for one."""
    members = cut_lineage(shared.select("bucket", "id").join(groups.select(F.col("node").alias("id"), "label"), "id"))
    largest = (members.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
               .agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("n_groups"),
                    F.ceil((F.sum("n") - F.max("n")) / SLICE).alias("slices"))
               .where("n_groups > 1").drop("n_groups"))
    members = members.join(largest, "bucket")
    others = members.where("label != largest").select(
        "bucket", F.pmod(F.xxhash64("id"), "slices").alias("slice"), F.col("id").alias("a"), F.col("label").alias("a_label"))
    met = members.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                         F.col("id").alias("b"), "label", "largest")
    return (others.join(met, ["bucket", "slice"])
            .where("a_label != label and (label = largest or a > b)").select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, seed: int = 1) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that document).

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` per cent of their union. NULL texts and texts without
    words have empty sets and no links. Rows that repeat an id are one document
    with the smallest of their texts; rows with a NULL id are left out.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = cut_lineage(texts.mapInArrow(
        _sketches(width, seed), "id long, n_shingles long, set_key binary, bands array<long>, signature array<long>"))
    classes = cut_lineage(sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id")))
    distinct = sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")

    entries = distinct.select("id", F.explode("bands").alias("bucket"))
    # An exclusive or with the bucket's hash puts the ids in another order in every bucket.
    order = F.col("id").bitwiseXOR(F.col("bucket"))
    leaders = entries.groupBy("bucket").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first < last")
    shared = cut_lineage(entries.join(leaders, "bucket").select(
        "bucket", "id", *[F.col(c).bitwiseXOR(F.col("bucket")).alias(c) for c in ("first", "last")]))
    candidates = counted(shared.select("id").distinct())
    signatures = cut_lineage(distinct.select("id", "signature").join(candidates, "id", "left_semi"))
    sets = counted(texts.join(candidates, "id", "left_semi").mapInArrow(_sets(width), "id long, shingles array<long>"),
                   F.size("shingles"))

    error = np.sqrt(percent / 100 * (1 - percent / 100) / HASHES) / (1 - 0.5 ** BITS)

    def likely(pairs: DataFrame) -> DataFrame:
        estimate = estimated_similarity(F.col("a_signature"), F.col("b_signature"))
        return (_with(pairs, signatures, "signature").select("a", "b", estimate.alias("estimate"))
                .where(F.col("estimate") >= percent / 100 - 5 * error))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs.select("a", "b"))
        spread = pairs.repartition(pairs.count() // PAIRS_PER_TASK + 1)
        return cut_lineage(_with(spread, sets, "shingles").mapInArrow(_links(percent), "a long, b long"))

    def nearest(pairs: DataFrame) -> DataFrame:
        by_estimate = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
        return pairs.withColumn("place", F.row_number().over(by_estimate)).where(F.col("place") <= NEAREST)

    pairs = cut_lineage(likely(shared.select(F.col("id").alias("a"), F.explode(F.array("first", "last")).alias("b"))
                               .where("a != b").distinct()))
    tried = cut_lineage(nearest(pairs).select("a", "b"))
    groups = connected_components(candidates, confirmed(tried), "id", "a", "b")
    apart = _between_groups(shared, groups).join(tried, ["a", "b"], "left_anti")
    bridges = _with(confirmed(likely(apart)), groups.withColumnRenamed("node", "id"), "label").select("a_label", "b_label")
    merged = connected_components(bridges.select("a_label"), bridges, "a_label", "a_label", "b_label").toDF("label", "merged")
    final = groups.join(merged, "label", "left").select(F.col("node").alias("first_id"), F.coalesce("merged", "label").alias("component"))
    return (sketches.join(classes.join(final, "first_id", "left"), "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "first_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
