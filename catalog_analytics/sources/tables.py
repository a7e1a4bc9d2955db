"""The raw tables of the catalog workload and how to read them.

Raw tables are stored one per Parquet file or folder, ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw catalog exports, in load order.
CATALOG_TABLES = ["themes", "colors", "catalog_sets", "parts", "part_relationships",
                  "inventories", "inventory_parts", "inventory_sets"]
# Raw tables landed from the review service, the price workbooks and the crawler.
SERVICE_TABLES = ["reviews", "price_records", "review_responses", "page_responses"]
RAW_TABLES = CATALOG_TABLES + SERVICE_TABLES

# Declared column types of the catalog exports (without the load stamp).
CATALOG_SCHEMAS = {
    "themes": "id BIGINT, name STRING, parent_id BIGINT",
    "colors": "id BIGINT, name STRING, rgb STRING, is_trans STRING",
    "catalog_sets": "set_num STRING, name STRING, year BIGINT, theme_id BIGINT, num_parts BIGINT, img_url STRING",
    "parts": "part_num STRING, name STRING, part_cat_id BIGINT, part_material STRING",
    "part_relationships": "rel_type STRING, child_part_num STRING, parent_part_num STRING",
    "inventories": "id BIGINT, version BIGINT, set_num STRING",
    "inventory_parts": "inventory_id BIGINT, part_num STRING, color_id BIGINT, quantity BIGINT, "
                       "is_spare STRING, img_url STRING",
    "inventory_sets": "inventory_id BIGINT, set_num STRING, quantity BIGINT",
}

# Raw reviews as landed from the review service: all text.
REVIEW_SCHEMA = ("set_num STRING, review_url STRING, snippet STRING, review_amount STRING, "
                 "rating_original STRING, rating_converted STRING, author_name STRING, fetched_at STRING")

# Captured calls, one row per attempt.
RESPONSE_SCHEMA = ("key STRING, attempt INT, status INT, error_kind STRING, body STRING, "
                   "fetched_at TIMESTAMP")

# The monthly price workbook's 41 columns, in workbook order.
PRICE_RECORD_SCHEMA = (
    "setid BIGINT, number STRING, numbervariant BIGINT, name STRING, year BIGINT, theme STRING, "
    "themegroup STRING, subtheme STRING, category STRING, rating DOUBLE, reviewcount BIGINT, "
    "packagingtype STRING, availability STRING, instructionscount BIGINT, tags STRING, "
    "urlretailpricecheckpln STRING, us_retailprice DOUBLE, uk_retailprice DOUBLE, "
    "ca_retailprice DOUBLE, de_retailprice DOUBLE, pl_retailprice DOUBLE, pricemonthpln DOUBLE, "
    "status STRING, urlretailpricehistorypln STRING, pieces DOUBLE, minifigs DOUBLE, "
    "ownedby DOUBLE, wantedby DOUBLE, minage DOUBLE, maxage DOUBLE, released BIGINT, "
    "lastupdated STRING, us_datefirstavailable STRING, us_datelastavailable STRING, "
    "uk_datefirstavailable STRING, uk_datelastavailable STRING, ca_datefirstavailable STRING, "
    "ca_datelastavailable STRING, de_datefirstavailable STRING, de_datelastavailable STRING, "
    "date STRING")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """Lazy access to the raw tables under one folder: ``tables.reviews`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
