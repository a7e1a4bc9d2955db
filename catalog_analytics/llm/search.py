"""Exact BM25 top-k search over an inverted index in shards.

``build_index`` turns every few thousand documents into one shard: for each
term the documents that hold it and how often. ``search`` scores queries against
all shards and merges the shards' best results. Document frequencies and the
mean length come from all shards, so scores do not depend on the sharding.

Queries are scored many at a time. The few hundred terms that cause most of the
work, as many queries and documents have them, form a dense matrix, and one
matrix product scores them for all pairs; the postings of the other terms are
added. The product is in single precision and only chooses the documents that can
be among a shard's best; their scores are then computed in double precision, so
the result is exact.

Each query's k-th best result is carried from a few shards to four times as many,
and so on, and within a task from shard to shard. A shard returns only what ranks
before it, at most ``k`` documents per query, however many copies it holds.

Queries are taken in blocks of about ``BLOCK_WORDS`` words. Only these, their
terms' frequencies and the results pass through the driver or are sent to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage
from .text import ALPHANUMERIC_WORD, words

K1, B = 1.2, 0.75
SHARD_DOCS = 4096
BLOCK_WORDS = 3_000_000
COMMON_TERMS = 512
FIRST_SHARDS = 4
# Limits of what a task scores at once.
QUERIES_AT_ONCE = 128
POSTINGS_AT_ONCE = 2_000_000
PAIRS_AT_ONCE = 2048
# More than single precision can lose in a sum of COMMON_TERMS products.
ROOM = 1e-4


def _term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, terms)``: hashes of a text's lower-cased words, in order."""
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.transform(words(F.lower(text_col), ALPHANUMERIC_WORD), lambda w: F.xxhash64(w)).alias("terms")).where("id is not null")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All terms of a list column, and the length of each list."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shard with its arrays in binary. Documents without words are
    in no posting and are never found, those with a NULL id are left out, and
    rows that repeat an id are all indexed."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD_DOCS):
                part = batch.slice(first, SHARD_DOCS)
                terms, lengths = _flat(part.column("terms"))
                doc = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
                order = np.lexsort((doc, terms))
                terms, doc = terms[order], doc[order]
                starts = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1]))) if len(terms) else np.zeros(0, int)
                times = np.diff(np.append(starts, len(terms))).astype(np.uint32)
                distinct, offsets = np.unique(terms[starts], return_index=True)
                arrays = {"ids": part.column("id").to_numpy(zero_copy_only=False), "lengths": lengths.astype(np.int32),
                          "terms": distinct, "offsets": np.append(offsets, len(starts)).astype(np.int32),
                          "posting_docs": doc[starts], "posting_times": times}
                yield pa.record_batch({name: pa.array([value.tobytes()], pa.binary()) for name, value in arrays.items()})

    return cut_lineage(_term_counts(docs, id_col, text_col).mapInArrow(build, ", ".join(f"{n} binary" for n in _TYPES)))


_TYPES = {"ids": np.int64, "lengths": np.int32, "terms": np.int64, "offsets": np.int32,
          "posting_docs": np.uint16, "posting_times": np.uint32}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: np.frombuffer(batch.column(name)[i].as_py(), kind) for name, kind in _TYPES.items()}


def _found(terms: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``terms`` stands in the sorted ``among``, and whether."""
    if not len(among):
        return np.zeros(len(terms), int), np.zeros(len(terms), bool)
    places = np.minimum(np.searchsorted(among, terms), len(among) - 1)
    return places, among[places] == terms


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers in the ranges, one range after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the whole index each term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for shard in _shards(batches):
            places, known = _found(terms, shard["terms"])
            total += np.where(known, np.diff(shard["offsets"])[places] if len(shard["terms"]) else 0, 0)
        found = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(found, pa.int64()), "n": pa.array(total[found])})

    rows = index.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(len(terms), np.int64)
    frequencies[rows["term"].to_numpy(np.int64)] = rows["n"]
    return frequencies


class Queries(NamedTuple):
    """A block of queries. Query ``i`` has the terms ``terms[places[j]]`` with
    ``weights[j]`` for ``j`` from ``starts[i]`` to ``starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    terms: np.ndarray
    common: np.ndarray


def _weigh(index: DataFrame, ids: np.ndarray, texts: list[np.ndarray], n_docs: int) -> Queries:
    """The queries with their terms weighed by rarity in the whole index."""
    counted = [np.unique(np.asarray(text, np.int64), return_counts=True) for text in texts]
    starts = np.cumsum([0, *(len(terms) for terms, _ in counted)])
    terms, places = np.unique(np.concatenate([np.zeros(0, np.int64), *(t for t, _ in counted)]), return_inverse=True)
    frequency = _frequencies(index, terms)
    rarity = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))
    weights = np.concatenate([np.zeros(0), *(n for _, n in counted)]) * rarity[places]
    common = np.argsort(-frequency * np.bincount(places, minlength=len(terms)), kind="stable")[:COMMON_TERMS]
    return Queries(ids, starts, places.astype(np.int32), weights, terms, common)


def best_in_shard(shard: dict[str, np.ndarray], queries: Queries, mean_length: float, k: int,
                  last_score: np.ndarray, last_id: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, document ids and scores of each query's ``k`` best documents,
    as far as they rank before the query's ``last_score`` and ``last_id``, which
    are replaced by the k-th best result if that ranks before them."""
    ids, docs, n_docs = shard["ids"], shard["posting_docs"].astype(np.int64), len(shard["ids"])
    if not len(docs):
        return
    times = shard["posting_times"].astype(np.float64)
    norm = K1 * (1 - B + B * shard["lengths"] / mean_length)
    scores = times * (K1 + 1) / (times + norm[docs])
    found, known = _found(queries.terms, shard["terms"])
    begin, size = shard["offsets"][found].astype(np.int64), np.where(known, np.diff(shard["offsets"])[found], 0)

    common = queries.common
    column = np.full(len(queries.terms), -1)
    column[common] = np.arange(len(common))
    postings = _ranges(begin[common], begin[common] + size[common])
    dense = np.zeros((n_docs, len(common)))
    dense[docs[postings], np.repeat(column[common], size[common])] = scores[postings]
    rough = dense.T.astype(np.float32)
    size[common] = 0

    work = np.append(0, np.cumsum(size[queries.places]))[queries.starts]
    first = 0
    while first < len(queries.ids):
        last = int(np.searchsorted(work, work[first] + POSTINGS_AT_ONCE, "right")) - 1
        last = min(max(last, first + 1), first + QUERIES_AT_ONCE, len(queries.ids))
        entries = slice(queries.starts[first], queries.starts[last])
        places, weights = queries.places[entries], queries.weights[entries]
        row = np.repeat(np.arange(last - first), np.diff(queries.starts[first:last + 1]))
        is_common = column[places] >= 0
        asked = np.zeros((last - first, len(common)))
        asked[row[is_common], column[places[is_common]]] = weights[is_common]
        row, places, weights = row[~is_common], places[~is_common], weights[~is_common]
        postings = _ranges(begin[places], begin[places] + size[places])
        rest = np.bincount(docs[postings] + np.repeat(row * n_docs, size[places]),
                           scores[postings] * np.repeat(weights, size[places]), (last - first) * n_docs)
        rest = rest.astype(np.float64, copy=False).reshape(-1, n_docs)

        near = asked.astype(np.float32) @ rough
        near += rest
        bound = last_score[first:last]
        if n_docs > k:
            bound = np.maximum(bound, np.partition(near, -k, axis=1)[:, -k])
        row, doc = np.divmod(np.flatnonzero((near > 0) & (near >= (bound * (1 - ROOM) - 1e-6).astype(np.float32)[:, None])), n_docs)
        score = rest[row, doc]
        for at in range(0, len(row), PAIRS_AT_ONCE):
            pairs = slice(at, at + PAIRS_AT_ONCE)
            score[pairs] += np.einsum("ij,ij->i", asked[row[pairs]], dense[doc[pairs]])
        score = score.round(6)
        order = np.lexsort((ids[doc], -score, row))
        row, doc, score = row[order], doc[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        query = first + row
        use = (rank < k) & ((score > last_score[query]) | ((score == last_score[query]) & (ids[doc] < last_id[query])))
        kth = use & (rank == k - 1)
        last_score[query[kth]], last_id[query[kth]] = score[kth], ids[doc[kth]]
        yield queries.ids[query[use]], ids[doc[use]], score[use]
        first = last


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank``, ``doc_id``
    and ``score``. Scores are rounded to six digits, and equal ones are ranked by
    id. Queries with a NULL id or without words have no results; rows that
    repeat a query's id are searched as one text each and ranked together."""
    prepared = cut_lineage(_term_counts(queries, id_col, text_col).where("size(terms) > 0"))
    totals = index.mapInArrow(lambda batches: (pa.record_batch({
        "docs": pa.array([len(s["ids"])], pa.int64()), "length": pa.array([int(s["lengths"].clip(0).sum())], pa.int64())})
        for s in _shards(batches)), "docs long, length long").agg(F.sum("docs"), F.sum("length"), F.count("*")).first()
    n_docs, mean_length = totals[0] or 0, max(1, totals[1] or 0) / max(1, totals[0] or 0)
    n_blocks = max(1, -(-(prepared.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_WORDS))
    # Group 0 has about FIRST_SHARDS shards, and each group thrice as many as all before it.
    n_groups = 1
    while FIRST_SHARDS * 4 ** n_groups <= totals[2]:
        n_groups += 1
    place = F.pmod(F.xxhash64("ids"), F.lit(4 ** (n_groups - 1)))
    shard_group = sum(((place >= 4 ** group).cast("int") for group in range(n_groups - 1)), F.lit(0))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    results = None
    for number in range(n_blocks):
        block = prepared.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).toPandas()
        weighed = _weigh(index, block["id"].to_numpy(np.int64), list(block["terms"]), n_docs)

        best = None
        last = np.zeros(len(weighed.ids)), np.full(len(weighed.ids), np.iinfo(np.int64).max)
        for group in range(n_groups):
            def score(batches: Iterator[pa.RecordBatch], weighed: Queries = weighed, last: tuple = last) -> Iterator[pa.RecordBatch]:
                last_score, last_id = (values.copy() for values in last)
                for shard in _shards(batches):
                    for query, doc, scores in best_in_shard(shard, weighed, mean_length, k, last_score, last_id):
                        yield pa.record_batch({"query_id": pa.array(query), "doc_id": pa.array(doc), "score": pa.array(scores)})

            found = index.where(shard_group == group).mapInArrow(score, "query_id long, doc_id long, score double")
            found = found if best is None else best.drop("rank").unionByName(found)
            best = cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
            if group < n_groups - 1:
                kth = best.where(F.col("rank") == k).toPandas().set_index("query_id").reindex(weighed.ids)
                full = kth["score"].notna().to_numpy()
                last[0][full], last[1][full] = kth["score"][full], kth["doc_id"][full]
        results = best if results is None else results.unionByName(best)
    return results.select("query_id", "rank", "doc_id", "score")
