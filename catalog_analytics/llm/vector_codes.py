"""Compressing vectors to short codes, one codebook for each part of a vector.

Every vector is cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are learned in rounds:
assign every part to its nearest entry, then move each entry to the mean of its
parts.

Most parts keep their entry from round to round, and bounds tell which ones do
without measuring the distance to every entry. When a part is measured against
the whole codebook, the distance to its second nearest entry is kept with the
number of that round. All codebooks of earlier rounds are kept as well, so a
later round knows how far every entry has really moved since then, in a
straight line; this is never more than the steps of all rounds added up. No
other entry can be nearer than the kept distance less the longest such move. If
the part's own entry is nearer than that, it stays; else the part is measured
against all entries anew.

Each round is one pass over the vectors, which stay where they are. Only sums
of a codebook's size are shuffled and brought to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage

#: Components are multiples of 1/256, of at most this size either way, so that
#: squared distances between vectors of up to 2,048 components are exact.
STEPS, LARGEST = 256, 2 ** 25
#: Distances between bounds this close are measured, whatever rounding does.
MARGIN = 1e-5
#: Numbers in the largest array made while measuring.
BLOCK = 2 ** 21

_STATE = "row {row}, vector binary, code binary, second binary, stamp binary, error long"


class Codes(NamedTuple):
    """``vectors`` has one row per compressed vector; ``codebooks`` holds, for
    each part, the entries as rows of integers."""
    vectors: DataFrame
    codebooks: list[np.ndarray]


def _usable(vector: str):
    return F.expr(f"`{vector}` is not null and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int64)


def _measure(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, the first of equals, and distance to the
    second nearest, for each row of ``part``."""
    code, second = np.empty(len(part), np.uint8), np.full(len(part), np.inf)
    rows = max(1, BLOCK // max(1, book.size))
    for at in range(0, len(part), rows):
        squares = ((part[at:at + rows, None, :] - book) ** 2).sum(axis=2)
        code[at:at + rows] = squares.argmin(axis=1)
        if len(book) > 1:
            second[at:at + rows] = np.sqrt(np.partition(squares, 1, axis=1)[:, 1])
    return code, second


def _longest_other_moves(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each entry, how far any other entry is from where it was ``then``."""
    moves = np.sqrt(((now - then) ** 2).sum(axis=1))
    if len(moves) == 1:
        return np.zeros(1)
    farthest = moves.argmax()
    others = np.full(len(moves), moves[farthest])
    others[farthest] = np.delete(moves, farthest).max()
    return others


def _reassign(part: np.ndarray, history: list[np.ndarray], code: np.ndarray, second: np.ndarray, stamp: np.ndarray) -> np.ndarray:
    """Bring one part's ``code``, ``second`` and ``stamp`` up to date with the
    last codebook of ``history``; returns the squared distances."""
    book = history[-1]
    moves = np.array([_longest_other_moves(then, book) for then in history])
    own = ((part - book[code]) ** 2).sum(axis=1)
    open_ = np.sqrt(own) * (1 + MARGIN) >= second * (1 - MARGIN) - moves[stamp, code] * (1 + MARGIN)
    if open_.any():
        code[open_], second[open_] = _measure(part[open_], book)
        stamp[open_] = len(history) - 1
        own[open_] = ((part[open_] - book[code[open_]]) ** 2).sum(axis=1)
    return own


def _slices(size: int, parts: int) -> list[slice]:
    ends = np.cumsum([0, *(len(part) for part in np.array_split(np.arange(size), parts))])
    return [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]


def _matrix(column: pa.Array, dtype: np.dtype, width: int) -> np.ndarray:
    """The rows of a binary column, each ``width`` numbers, as a new matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width).copy()


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _assign(history: list[list[np.ndarray]], slices: list[slice]):
    """A pass that brings all codes up to date. ``history`` holds the codebooks
    of each round. Before the first round there is a float vector and no state."""
    size, parts = slices[-1].stop, len(slices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if "code" in batch.schema.names:
                vectors = _matrix(batch["vector"], np.int32, size).astype(np.int64)
                code, second, stamp = (_matrix(batch[name], kind, parts) for name, kind in
                                       (("code", np.uint8), ("second", np.float32), ("stamp", np.uint8)))
            else:
                vectors = _integers(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(n, size))
                code, stamp = np.zeros((2, n, parts), np.uint8)
                second = np.full((n, parts), -np.inf, np.float32)  # nothing is known yet
            error = np.zeros(n, np.int64)
            for p, place in enumerate(slices):
                error += _reassign(vectors[:, place], [books[p] for books in history], code[:, p], second[:, p], stamp[:, p])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], _binary(vectors.astype(np.int32)), _binary(code), _binary(second), _binary(stamp), pa.array(error)],
                ["row", "vector", "code", "second", "stamp", "error"])

    return run


def _add_up(slices: list[slice], entries: int):
    """A pass that adds up the parts of each entry: component sums at places
    from 0, the number of parts at place -1."""
    size, parts = slices[-1].stop, len(slices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((entries, size), np.int64), np.zeros((entries, parts), np.int64)
        for batch in batches:
            vectors, code = _matrix(batch["vector"], np.int32, size), _matrix(batch["code"], np.uint8, parts)
            for p, place in enumerate(slices):
                counts[:, p] += np.bincount(code[:, p], minlength=entries)
                np.add.at(sums[:, place], code[:, p], vectors[:, place])
        for p, place in enumerate(slices):
            width = place.stop - place.start
            entry = np.flatnonzero(counts[:, p])
            values = np.column_stack([counts[entry, p], sums[entry, place]]).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), p, np.int32)), pa.array(np.repeat(entry, width + 1).astype(np.int32)),
                 pa.array(np.tile(np.arange(-1, width, dtype=np.int32), len(entry))), pa.array(values)],
                ["part", "entry", "place", "total"])

    return run


def _moved(state: DataFrame, books: list[np.ndarray], slices: list[slice]) -> list[np.ndarray]:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    totals = (state.select("vector", "code").mapInArrow(_add_up(slices, len(books[0])), "part int, entry int, place int, total long")
              .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas())
    moved = [book.copy() for book in books]
    for (part, entry), of_entry in totals.groupby(["part", "entry"]):
        count, *sums = of_entry.sort_values("place")["total"].tolist()
        moved[part][entry] = [total // count for total in sums]
    return moved


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             parts: int = 16, entries: int = 64, rounds: int = 2) -> Codes:
    """Learn codebooks from all vectors in ``rounds`` rounds and encode them.

    Components are rounded down to multiples of 1/256. The codebooks start as
    the vectors with the ``entries`` smallest ids (up to 256); entries that no
    part uses stay as they are. Of equally near entries the first one counts.

    ``Codes.vectors`` has ``row``, all columns but the vector, ``code``, one byte
    for each part, and ``error``, the squared distance between the vector and
    its entries in units of 1/256. Vectors that are NULL or hold a component
    that is NULL, infinite or not a number are left out. Those with more or
    fewer components than the first one stay, with NULL as code and error. If
    the number of components is no multiple of ``parts``, earlier parts have one
    more. Components beyond 131,072 count as that. Rows that repeat an id
    are separate vectors, equal ids in order of their vectors; NULL ids are last.
    """
    others = [name for name in vectors.columns if name != vector_col]
    usable = vectors.where(_usable(vector_col)).select(
        F.struct(*[F.col(f"`{name}`") for name in others]).alias("row"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    order = [F.col(f"row.`{id_col}`").asc_nulls_last(), F.col("vector")]
    first = usable.orderBy(*order).limit(1).select(F.size("vector")).collect()
    size = first[0][0] if first else 0
    fitting = usable.where(F.size("vector") == size)
    firsts = fitting.orderBy(*order).limit(entries).select("vector").collect()
    seeds = _integers(np.array([row.vector for row in firsts]).reshape(len(firsts), size))
    slices = _slices(size, parts)
    schema = _STATE.format(row=usable.schema["row"].dataType.simpleString())
    history = [[seeds[:, place] for place in slices]]
    state = fitting
    for _ in range(rounds if first else 0):
        state = cut_lineage(state.mapInArrow(_assign(history, slices), schema))
        history.append(_moved(state, history[-1], slices))
    codes = state.mapInArrow(_assign(history, slices), schema).select("row", "code", "error")
    unfit = usable.where(F.size("vector") != size).select("row", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return Codes(codes.unionByName(unfit), history[-1])
