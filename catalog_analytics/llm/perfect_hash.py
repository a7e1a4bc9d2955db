"""A minimal perfect hash: distinct keys numbered from 0 without gaps.

Keys are dealt into buckets, and each bucket's function is built on its own, in
parallel. A bucket hashes its keys into a bit array of about twice their number;
keys alone at their bit are settled, and the others go to the next level with
another hash, until none is left. A key's number is the number of set bits
before its own, so a function takes about four bits a key.

The keys themselves are kept in the order of their numbers. A lookup compares
them, so keys that the function was not built for are found out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = 64
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_LEVEL_STEP = 0x9E3779B97F4A7C15


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * _LEVEL_STEP % 2 ** 64)
    for multiplier in _MULTIPLIERS:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * multiplier
    return mixed ^ (mixed >> np.uint64(29))


def _build(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each level, its bits as 64-bit words and its settled keys in order."""
    level = 0
    while len(keys):
        size = -(-2 * len(keys) // WORD) * WORD
        spots = (_hashed(keys, level) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(spots, minlength=size) == 1
        settled = alone[spots]
        yield level, np.packbits(alone, bitorder="little").view(np.uint64), keys[settled][np.argsort(spots[settled])]
        keys, level = keys[~settled], level + 1


def _build_buckets(table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy()
    rows = [(table["bucket"][0].as_py(), level, bits.tobytes(), settled.astype(np.int64).tobytes()) for level, bits, settled in _build(keys)]
    return pa.table([pa.array(column) for column in zip(*rows)],
                    pa.schema([("bucket", pa.int32()), ("level", pa.int32()), ("bits", pa.binary()), ("keys", pa.binary())]))


def build(keys: DataFrame) -> DataFrame:
    """The functions of all buckets: ``keys`` has distinct numbers ``key`` and
    the ``bucket`` of each, which holds few enough for one task."""
    return keys.select(F.col("bucket").cast("int").alias("bucket"), F.col("key").cast("long").alias("key")).groupBy("bucket").applyInArrow(
        _build_buckets, "bucket int, level int, bits binary, keys binary")


class PerfectHash(NamedTuple):
    """The functions of some buckets, joined into one."""
    keys: np.ndarray  # in the order of their numbers
    bits: np.ndarray
    before: np.ndarray  # set bits in all words before each
    first: int  # the lowest bucket
    sizes: np.ndarray  # bits of each level and bucket
    starts: np.ndarray  # where these bits start, -1 for none

    @classmethod
    def of(cls, built: pd.DataFrame) -> PerfectHash:
        """From rows of ``build``."""
        built = built.sort_values(["level", "bucket"])
        bits = np.frombuffer(b"".join(built["bits"]), np.uint64)
        ones = np.bitwise_count(bits).astype(np.int64)
        first = int(built["bucket"].min()) if len(built) else 0
        shape = (int(built["level"].max()) + 1, int(built["bucket"].max()) - first + 1) if len(built) else (0, 0)
        sizes, starts = np.ones(shape, np.int64), np.full(shape, -1)
        where = built["level"].to_numpy(int), built["bucket"].to_numpy(int) - first
        sizes[where] = length = built["bits"].map(len).to_numpy(int) * 8
        starts[where] = np.cumsum(length) - length
        return cls(np.frombuffer(b"".join(built["keys"]), np.int64), bits, np.cumsum(ones) - ones, first, sizes, starts)

    def find(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not among these."""
        found = np.full(len(keys), -1)
        buckets = buckets - self.first
        left = np.flatnonzero((buckets >= 0) & (buckets < self.sizes.shape[1]))
        for level in range(len(self.sizes)):
            start, size = self.starts[level][buckets[left]], self.sizes[level][buckets[left]]
            left, start, size = left[start >= 0], start[start >= 0], size[start >= 0]
            spots = start + (_hashed(keys[left], level) % size.astype(np.uint64)).astype(np.int64)
            word, shift = self.bits[spots // WORD], (spots % WORD).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << shift[hit]) - np.uint64(1))
            number = self.before[spots[hit] // WORD] + np.bitwise_count(below)
            found[left[hit]] = np.where(self.keys[number] == keys[left[hit]], number, -1)
            left = left[~hit]
        return found
