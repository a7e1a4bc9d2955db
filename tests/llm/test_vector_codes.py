"""Vector codes against a version that measures every distance in every round."""

import numpy as np
import pytest

from catalog_analytics.llm.vector_codes import _reassign, compress


def exhaustive(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors in order of their ids."""
    cuts = np.array_split(np.arange(vectors.shape[1]), parts)
    books = [vectors[:entries, cut].copy() for cut in cuts]
    for last in [False] * rounds + [True]:
        squares = [((vectors[:, None, cut] - book) ** 2).sum(2) for cut, book in zip(cuts, books)]
        codes = np.stack([s.argmin(1) for s in squares], 1)
        if last:
            return codes, sum(s.min(1) for s in squares), books
        for part, cut in enumerate(cuts):
            for entry in set(codes[:, part]):
                members = vectors[codes[:, part] == entry][:, cut]
                books[part][entry] = members.sum(0) // len(members)


def frame(spark, vectors, ids=None):
    rows = [(int(i), [float(x) for x in v], "clash") for i, v in zip(ids if ids is not None else range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")


@pytest.mark.parametrize("parts,entries,rounds,width", [(4, 8, 2, 8), (3, 5, 4, 8), (1, 1, 2, 3), (2, 64, 3, 4)])
def test_codes_equal_an_exhaustive_search(spark, parts, entries, rounds, width):
    rng = np.random.default_rng(parts)
    vectors = np.concatenate([rng.normal(0, 0.1, (300, width)), np.repeat(rng.normal(0, 0.1, (1, width)), 200, 0),
                              np.zeros((5, width))]).astype(np.float32)
    found = compress(frame(spark, vectors).repartition(5), parts=parts, entries=entries, rounds=rounds)
    codes, errors, books = exhaustive(np.floor(vectors.astype(float) * 256).astype(int), parts, entries, rounds)
    assert all((mine == theirs).all() for mine, theirs in zip(found.codebooks, books))
    rows = sorted(found.vectors.collect(), key=lambda row: row.row.vec_id)
    assert [list(row.code) for row in rows] == codes.tolist()
    assert [row.error for row in rows] == errors.tolist()


def test_bounds_spare_most_distances():
    """Parts near their entry are not measured again when entries move little."""
    rng = np.random.default_rng(1)
    book = rng.integers(-1000, 1000, (16, 4))
    part = book[rng.integers(0, 16, 500)] + rng.integers(-9, 9, (500, 4))
    code, second, stamp = np.zeros(500, np.uint8), np.full(500, -np.inf, np.float32), np.zeros(500, np.uint8)
    _reassign(part, [book], code, second, stamp)
    _reassign(part, [book, book + 5], code, second, stamp)
    assert (stamp == 0).mean() > 0.9


def test_odd_vectors(spark):
    rows = [(5, [1.0, 2.0], "a"), (5, [1.0, 2.0], "a"), (None, [0.5, 0.5], None), (1, None, None), (2, [1.0, None], None),
            (3, [float("nan"), 1.0], None), (4, [float("-inf"), 1.0], None), (6, [], None), (7, [1.0, 2.0, 3.0], None), (8, [3e38, -3e38], None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    found = {row.row.vec_id: row for row in compress(docs, parts=2).vectors.collect()}
    assert set(found) == {5, None, 6, 7, 8}
    assert [found[i].code is None for i in (5, None, 6, 7, 8)] == [False, False, True, True, False]
    assert compress(docs, parts=2).vectors.count() == 6
    assert compress(docs.where("vec_id = 6")).vectors.count() == 1
    assert compress(docs.limit(0)).vectors.count() == 0
