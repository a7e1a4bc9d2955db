"""Statistics and streams that go on from stored state, part bundles and
recommendations. All reviews, responses and ratings are made up."""

import datetime as dt
import itertools
import random
from catalog_analytics.plans.parts import part_bundles
from catalog_analytics.plans.rating_statistics import RatingStatistics

STAGED = "set_num string, rating_converted double"
NOON = dt.datetime(2024, 5, 2, 12)


def test_statistics_grow_by_batches(spark, scratch):
    chance = random.Random(2)
    batches = [[("hot", float(chance.randrange(10_001)) / 100) for _ in range(900)] + [(f"s{i}", 50.0 + b) for i in range(b)] for b in range(7)]
    batches[0] += [("unrated", None), ("unrated", None), ("hot", None)]
    statistics = RatingStatistics(spark, f"{scratch}/statistics", fold_after=3)
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, STAGED)
        assert statistics.add(f"b{number}", frame)
        assert not statistics.add(f"b{number}", frame.limit(5))
    found = {row.set_num: tuple(row)[1:] for row in RatingStatistics(spark, f"{scratch}/statistics").read().collect()}
    every = [row for rows in batches for row in rows]
    for name in {name for name, _ in every}:
        ratings = sorted(r for n, r in every if n == name and r is not None)
        count, mean, low, high, median, in_batches = found[name]
        assert count == sum(n == name for n, _ in every)
        assert in_batches == sum(any(n == name for n, _ in rows) for rows in batches)
        if not ratings:
            assert (mean, low, high, median) == (None,) * 4
            continue
        assert abs(mean - sum(ratings) / len(ratings)) <= 0.005001 and (low, high) == (ratings[0], ratings[-1])
        middle, slack = -(-len(ratings) // 2) - 1, len(ratings) // 100
        assert ratings[middle - slack] <= median <= ratings[middle + slack]


def test_a_batch_reads_no_earlier_reviews(spark, scratch):
    """The plan of the current statistics scans stored statistics only."""
    statistics = RatingStatistics(spark, f"{scratch}/statistics")
    spark.createDataFrame([("a", 1.0)], STAGED).write.parquet(f"{scratch}/reviews")
    statistics.add("first", spark.read.parquet(f"{scratch}/reviews"))
    statistics.add("second", spark.createDataFrame([("a", 2.0)], STAGED))
    assert all("/statistics/added/" in name for name in statistics.read().inputFiles())
    assert tuple(statistics.read().first()) == ("a", 2, 1.5, 1.0, 2.0, 1.0, 2)


def brute_bundles(baskets, share):
    items = sorted({part for basket in baskets for part in basket})
    for size in range(2, len(items) + 1):
        for parts in itertools.combinations(items, size):
            n = sum(set(parts) <= basket for basket in baskets)
            if n >= share * len(baskets) - 1e-9:
                yield parts, size, n


def test_bundles_equal_brute_force(spark):
    chance = random.Random(4)
    baskets = [{part for part in "abcdefgh" if chance.random() < 0.55} for _ in range(35)]
    sets = spark.createDataFrame([(f"{i}-1",) for i in range(len(baskets))], "set_num string")
    inventories = spark.createDataFrame([(i, 1, f"{i}-1") for i in range(len(baskets))] + [(99, 1, "fig-1")], "id long, version long, set_num string")
    lines = [(i, part, color, 1, "False") for i, basket in enumerate(baskets) for part in basket for color in (1, 2)]
    lines += [(0, "spare", 1, 1, "True"), (1, "none", 1, 0, "False"), (99, "a", 1, 1, "False")]
    frame = spark.createDataFrame(lines, "inventory_id long, part_num string, color_id long, quantity long, is_spare string")
    baskets = [basket for basket in baskets if basket]
    for share in (0.2, 0.5):
        found = part_bundles(sets, inventories, frame, share).collect()
        assert sorted((tuple(r.parts), r.n_parts, r.n_sets) for r in found) == sorted(brute_bundles(baskets, share))
        assert all(r.support == r.n_sets / len(baskets) for r in found)
    assert part_bundles(sets, inventories, frame.limit(0)).count() == 0
