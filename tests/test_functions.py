"""Column functions on values built here: rounding, safe casts, dates, keys,
money; plus missing-input and rejected-attempt behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalog_analytics.functions.casts import (double_to_bigint, iso_to_utc_date, parse_year_month,
                                               round_half_away, text_to_bigint, text_to_double, text_to_timestamp)
from catalog_analytics.functions.keys import base_set_number
from catalog_analytics.functions.money import highest_price, lowest_price, to_eur, to_eur_by_code
from catalog_analytics.plans.ingest import best_offers, ingest_catalog
from catalog_analytics.sources.tables import RESPONSE_SCHEMA


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


def test_cents_round_the_binary_value_half_away_from_zero(spark):
    assert _one(spark, lambda c: round_half_away(c, 2), 1.005, "double") == 1.0
    assert _one(spark, lambda c: round_half_away(c, 2), 2.5, "double") == 2.5
    assert _one(spark, lambda c: round_half_away(c, 2), 0.125, "double") == 0.13
    assert _one(spark, lambda c: round_half_away(c, 2), -0.125, "double") == -0.13


def test_safe_casts_never_fail(spark):
    assert _one(spark, double_to_bigint, 2.5, "double") == 3
    assert _one(spark, double_to_bigint, -2.5, "double") == -3
    assert _one(spark, double_to_bigint, 1e30, "double") is None
    assert _one(spark, text_to_bigint, "13.7", "string") is None
    assert _one(spark, text_to_bigint, "+42", "string") == 42
    assert _one(spark, text_to_bigint, " 42", "string") is None
    assert _one(spark, text_to_double, "8d", "string") is None
    assert _one(spark, text_to_double, "88,00", "string") is None
    assert _one(spark, text_to_double, "1e2", "string") == 100.0
    assert _one(spark, text_to_double, "None", "string") is None
    assert _one(spark, text_to_timestamp, "2024-02-30 10:00:00", "string") is None
    assert _one(spark, text_to_timestamp, "2024-01-05 10:00:00.5", "string") == dt.datetime(2024, 1, 5, 10, 0, 0, 500000)


def test_iso_instants_cut_to_utc_dates_and_months_parse(spark):
    assert _one(spark, iso_to_utc_date, "2024-01-31T23:30:00-02:00", "string") == dt.date(2024, 2, 1)
    assert _one(spark, iso_to_utc_date, "2024-01-31T00:30:00+01:00", "string") == dt.date(2024, 1, 30)
    assert _one(spark, iso_to_utc_date, "not a time", "string") is None
    assert _one(spark, parse_year_month, "2023-6", "string") == dt.date(2023, 6, 1)
    assert _one(spark, parse_year_month, "2023-06", "string") == dt.date(2023, 6, 1)
    assert _one(spark, parse_year_month, "2023-13", "string") is None


def test_base_set_number_cuts_at_first_hyphen(spark):
    assert _one(spark, base_set_number, "10312-1", "string") == "10312"
    assert _one(spark, base_set_number, "fig-000001-2", "string") == "fig"
    assert _one(spark, base_set_number, "010312", "string") == "010312"


def test_currency_conversion_and_price_range(spark):
    assert _one(spark, lambda c: to_eur(c, "USD"), 19.99, "double") == 18.51
    assert _one(spark, lambda c: to_eur(c, "XYZ"), 19.999, "double") == 19.999
    assert _one(spark, lambda c: to_eur_by_code(c, F.lit("usd")), 19.99, "double") is None
    df = spark.createDataFrame([(0.0, None), (None, None), (3.0, 5.0)], "a double, b double")
    got = [(r.hi, r.lo) for r in df.select(highest_price("a", "b").alias("hi"), lowest_price("a", "b").alias("lo")).collect()]
    assert got == [(None, 0.0), (None, None), (5.0, 3.0)]


def test_missing_export_fails_the_load(spark, scratch):
    with pytest.raises(Exception):
        ingest_catalog(spark, f"{scratch}/none", f"{scratch}/lake", ["themes"]).collect()


def test_incomplete_and_failed_attempts_are_rejected(spark):
    page = ('<meta property="product:price:amount" content="1"><meta property="product:price:currency" content="EUR">'
            '<script>{"rating":4}</script>')
    rows = [("k", 1, 200, None, "<html></html>", None), ("k", 2, None, "timeout", None, None),
            ("k", 3, 200, None, page, None), ("k", 5, 200, None, page, None)]
    best, rejected = best_offers(spark.createDataFrame(rows, RESPONSE_SCHEMA))
    assert [(r.key, r.attempt) for r in best.collect()] == [("k", 3)]
    assert sorted(r.attempt for r in rejected.collect()) == [1, 2]
