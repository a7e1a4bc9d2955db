"""The per-set mart on a small hand-worked example (all rows made up here)."""

import pytest
from pyspark.sql import functions as F

from catalog_analytics.plans.mart import set_review_price_mart
from catalog_analytics.plans.prices import dedupe_set_prices
from catalog_analytics.plans.staging import stage_prices, stage_reviews, stage_sets, stage_themes
from catalog_analytics.sources.tables import PRICE_RECORD_SCHEMA, REVIEW_SCHEMA


def _price_row(setid, number, lastupdated, us, uk, ca, de, pl):
    names = [f.split()[0] for f in PRICE_RECORD_SCHEMA.split(", ")]
    row = dict.fromkeys(names)
    row.update(setid=setid, number=number, lastupdated=lastupdated, us_retailprice=us, uk_retailprice=uk,
               ca_retailprice=ca, de_retailprice=de, pl_retailprice=pl)
    return tuple(row[n] for n in names)


@pytest.fixture()
def mart(spark):
    themes = spark.createDataFrame([(1, "Castle", None), (2, "Knights", 1), (3, "Siege", 2), (4, "Stray", 99)],
                                   "id long, name string, parent_id long").withColumn("inserted_at", F.current_timestamp())
    sets = spark.createDataFrame([(s, f"Set {s}", 2020, t, 100, "") for s, t in
                                  [("100-1", 2), ("100-2", 3), ("200-1", 1), ("300-1", 4), ("400-1", 1)]],
                                 "set_num string, name string, year long, theme_id long, num_parts long, img_url string"
                                 ).withColumn("inserted_at", F.current_timestamp())
    ratings = {"100-1": ["88.00", "78.00", "72.00", "67.00", "52.00"], "100-2": ["60.00", "80.00", "None"],
               "200-1": ["None"], "300-1": ["90.00"], "999-1": ["40.00"]}
    reviews = spark.createDataFrame([(s, None, None, None, None, r, None, None) for s, rs in ratings.items() for r in rs],
                                    REVIEW_SCHEMA)
    prices = spark.createDataFrame([
        _price_row(1, "100", "2022-02-01T00:00:00Z", 19.99, 14.99, 24.99, 19.99, 89.99),
        _price_row(2, "100", "2023-05-01T00:00:00Z", 29.99, None, None, None, None),
        _price_row(3, "200", None, 0.0, None, None, None, None),
        _price_row(4, "200", "2020-01-01T00:00:00Z", 10.80, None, None, None, None),
        _price_row(5, "300", "2021-01-01T00:00:00Z", None, None, None, None, None)], PRICE_RECORD_SCHEMA)
    out = set_review_price_mart(stage_reviews(reviews), stage_sets(sets), stage_themes(themes),
                                dedupe_set_prices(stage_prices(prices)))
    return {r.set_num: r for r in out.collect()}


def test_one_row_per_reviewed_set(mart):
    assert set(mart) == {"100-1", "100-2", "200-1", "300-1", "999-1"}


def test_oldest_price_row_and_ratings(mart):
    r = mart["100-1"]
    assert (r.theme_name, r.parent_theme_name, r.review_count) == ("Knights", "Castle", 5)
    assert (r.avg_rating, r.min_rating, r.max_rating, r.median_rating) == (71.4, 52.0, 88.0, 72.0)
    assert (r.us_retail_price_eur, r.uk_retail_price_eur, r.ca_retail_price_eur, r.pl_retail_price_eur,
            r.de_retail_price_eur) == (18.51, 17.64, 17.12, 20.93, 19.99)
    assert (r.lowest_international_retail_price_eur, r.highest_international_retail_price_eur) == (17.12, 20.93)


def test_shared_price_one_hop_parent_lower_median(mart):
    r = mart["100-2"]
    assert (r.theme_name, r.parent_theme_name, r.review_count) == ("Siege", "Knights", 3)
    assert (r.avg_rating, r.median_rating) == (70.0, 60.0)
    assert r.lowest_international_retail_price_eur == 17.12


def test_null_date_wins_and_zero_price(mart):
    r = mart["200-1"]
    assert (r.theme_name, r.parent_theme_name, r.review_count, r.avg_rating) == ("Castle", None, 1, None)
    assert (r.lowest_international_retail_price_eur, r.highest_international_retail_price_eur) == (0.0, None)


def test_dangling_parent_and_unknown_set(mart):
    assert (mart["300-1"].theme_name, mart["300-1"].parent_theme_name) == ("Stray", None)
    assert mart["300-1"].lowest_international_retail_price_eur is None
    u = mart["999-1"]
    assert (u.set_name, u.theme_name, u.avg_rating, u.median_rating) == (None, None, 40.0, 40.0)
