"""Properties of the models on the stored tables: row counts carry through,
keys are unique, statistics are ordered, and results do not depend on how the
input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from catalog_analytics.plans.mart import set_review_price_mart
from catalog_analytics.plans.prices import dedupe_set_prices
from catalog_analytics.plans.reviews import enrich_reviews
from catalog_analytics.plans.staging import stage_prices, stage_reviews, stage_sets, stage_themes
from catalog_analytics.sources.tables import table_path

from .helpers import spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def raw(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return {n: spark.read.parquet(table_path(root, n)) for n in ["themes", "catalog_sets", "reviews", "price_records"]}


def _mart(raw):
    reviews, sets, themes = stage_reviews(raw["reviews"]), stage_sets(raw["catalog_sets"]), stage_themes(raw["themes"])
    return set_review_price_mart(reviews, sets, themes, dedupe_set_prices(stage_prices(raw["price_records"])))


def test_counts_carry_through(raw):
    reviews = stage_reviews(raw["reviews"])
    enriched = enrich_reviews(reviews, stage_sets(raw["catalog_sets"]), stage_themes(raw["themes"]))
    assert enriched.count() == raw["reviews"].count()
    mart = _mart(raw)
    assert mart.agg(F.sum("review_count")).first()[0] == raw["reviews"].count()
    assert mart.count() == mart.select("set_num").distinct().count()
    prices = dedupe_set_prices(stage_prices(raw["price_records"]))
    assert prices.count() == prices.select("set_num").distinct().count()


def test_rating_statistics_are_ordered(raw):
    bad = _mart(raw).where("min_rating > median_rating OR median_rating > max_rating OR "
                           "avg_rating < min_rating - 0.005 OR avg_rating > max_rating + 0.005")
    assert bad.count() == 0


def test_result_ignores_partitioning_and_order(spark, raw):
    first = spark_rows(_mart(raw))
    shuffled = {k: v.repartition(7).orderBy(F.rand(3)) for k, v in raw.items()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = spark_rows(_mart(shuffled))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
