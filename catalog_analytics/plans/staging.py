"""Staging models: rename and type the raw tables, keeping every row.

The catalog tables are renamed only; nothing is filtered, trimmed or cast,
so dangling references and dirty values stay visible to the data checks.
Reviews and price records are typed with safe casts that never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import (double_to_bigint, iso_to_utc_date, nonzero_flag, parse_year_month,
                               text_to_bigint, text_to_double, text_to_timestamp)

# Staged column name -> raw column name, in staged order, for the catalog tables.
CATALOG_RENAMES = {
    "themes": [("theme_id", "id"), ("theme_name", "name"), ("parent_id", "parent_id"),
               ("inserted_at", "inserted_at")],
    "colors": [("color_id", "id"), ("color_name", "name"), ("rgb_code", "rgb"),
               ("is_trans", "is_trans"), ("inserted_at", "inserted_at")],
    "catalog_sets": [("set_num", "set_num"), ("set_name", "name"), ("release_year", "year"),
                     ("theme_id", "theme_id"), ("num_parts", "num_parts"), ("img_url", "img_url"),
                     ("inserted_at", "inserted_at")],
    "parts": [("part_num", "part_num"), ("part_name", "name"), ("part_cat_id", "part_cat_id"),
              ("part_material", "part_material"), ("inserted_at", "inserted_at")],
    "part_relationships": [("rel_type", "rel_type"), ("child_part_num", "child_part_num"),
                           ("parent_part_num", "parent_part_num"), ("inserted_at", "inserted_at")],
    "inventories": [("inventory_id", "id"), ("inventory_version", "version"),
                    ("set_num", "set_num"), ("inserted_at", "inserted_at")],
    "inventory_parts": [("inventory_id", "inventory_id"), ("part_num", "part_num"),
                        ("color_id", "color_id"), ("quantity", "quantity"), ("is_spare", "is_spare"),
                        ("img_url", "img_url"), ("inserted_at", "inserted_at")],
    "inventory_sets": [("inventory_id", "inventory_id"), ("set_num", "set_num"),
                       ("quantity", "quantity"), ("inserted_at", "inserted_at")],
}


def stage_catalog_table(raw: DataFrame, table: str) -> DataFrame:
    """Rename one catalog table's columns; every row and value is kept."""
    return raw.select(*[F.col(src).alias(dst) for dst, src in CATALOG_RENAMES[table]])


def stage_themes(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "themes")


def stage_colors(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "colors")


def stage_sets(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "catalog_sets")


def stage_parts(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "parts")


def stage_part_relationships(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "part_relationships")


def stage_inventories(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "inventories")


def stage_inventory_parts(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "inventory_parts")


def stage_inventory_sets(raw: DataFrame) -> DataFrame:
    return stage_catalog_table(raw, "inventory_sets")


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Type raw review entries. Text passes through unchanged (``'None'`` stays
    ``'None'``); review amount, converted rating and fetch time are safe-cast."""
    return raw.select(
        "set_num", "review_url", "snippet",
        text_to_bigint("review_amount").alias("review_amount"),
        "rating_original",
        text_to_double("rating_converted").alias("rating_converted"),
        "author_name",
        text_to_timestamp("fetched_at").alias("fetched_at"))


# Staged price columns: (staged name, raw name, conversion). Conversions:
# "keep" passes the value through, "count" rounds a DOUBLE to BIGINT,
# "flag" turns 1/0 into BOOLEAN, "date" cuts an ISO instant to its UTC date,
# "month" parses a year-month text to the month's first day.
PRICE_COLUMNS = [
    ("brickset_set_id", "setid", "keep"),
    ("set_num", "number", "keep"),
    ("number_variant", "numbervariant", "keep"),
    ("set_name", "name", "keep"),
    ("release_year", "year", "keep"),
    ("theme_name", "theme", "keep"),
    ("theme_group", "themegroup", "keep"),
    ("sub_theme", "subtheme", "keep"),
    ("category", "category", "keep"),
    ("rating", "rating", "keep"),
    ("review_count", "reviewcount", "keep"),
    ("packaging_type", "packagingtype", "keep"),
    ("availability", "availability", "keep"),
    ("instructions_count", "instructionscount", "keep"),
    ("tags", "tags", "keep"),
    ("retail_price_check_pln_url", "urlretailpricecheckpln", "keep"),
    ("us_retail_price_usd", "us_retailprice", "keep"),
    ("uk_retail_price_gbp", "uk_retailprice", "keep"),
    ("ca_retail_price_cad", "ca_retailprice", "keep"),
    ("de_retail_price_eur", "de_retailprice", "keep"),
    ("pl_retail_price_pln", "pl_retailprice", "keep"),
    ("price_month_pln", "pricemonthpln", "keep"),
    ("set_status", "status", "keep"),
    ("retail_price_pln_history_url", "urlretailpricehistorypln", "keep"),
    ("n_pieces", "pieces", "count"),
    ("n_minifigs", "minifigs", "count"),
    ("n_users_owned_by", "ownedby", "count"),
    ("n_users_wanted_by", "wantedby", "count"),
    ("min_recommended_age", "minage", "count"),
    ("max_recommended_age", "maxage", "count"),
    ("is_released", "released", "flag"),
    ("last_updated_date", "lastupdated", "date"),
    ("us_date_first_available", "us_datefirstavailable", "date"),
    ("us_date_last_available", "us_datelastavailable", "date"),
    ("uk_date_first_available", "uk_datefirstavailable", "date"),
    ("uk_date_last_available", "uk_datelastavailable", "date"),
    ("ca_date_first_available", "ca_datefirstavailable", "date"),
    ("ca_date_last_available", "ca_datelastavailable", "date"),
    ("de_date_first_available", "de_datefirstavailable", "date"),
    ("de_date_last_available", "de_datelastavailable", "date"),
    ("price_date", "date", "month"),
]

_CONVERSIONS = {
    "keep": lambda c: c,
    "count": double_to_bigint,
    "flag": nonzero_flag,
    "date": iso_to_utc_date,
    "month": parse_year_month,
}

STAGED_PRICE_COLUMNS = [name for name, _, _ in PRICE_COLUMNS]


def stage_prices(raw: DataFrame) -> DataFrame:
    """Stage price workbook rows into 41 typed columns; repeated rows are kept."""
    return raw.select(*[_CONVERSIONS[kind](F.col(src)).alias(dst) for dst, src, kind in PRICE_COLUMNS])
