"""One full refresh of the published mart from the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.snapshots import ensure_database, qualified
from .build import build_set_review_price_mart
from .ingest import ingest_catalog, ingest_prices, ingest_reviews


def refresh_mart(spark: SparkSession, exports: str, workbooks: str, responses: DataFrame, warehouse: str,
                 database: str) -> DataFrame:
    """Land the catalog's CSV exports, the price workbooks and the reviews in
    captured ``responses`` as registered tables, then build, check and publish
    the per-set ratings and prices mart. The mart is replaced last, so a source
    that cannot be landed or a failed check leaves the previous one in place."""
    ensure_database(spark, database, f"{warehouse.rstrip('/')}/{database}.db")
    lake = f"{warehouse.rstrip('/')}/landed"
    ingest_catalog(spark, exports, lake, ["themes", "catalog_sets"], database)
    raw = {name: spark.table(qualified(name, database)) for name in ["themes", "catalog_sets"]}
    raw["price_records"] = ingest_prices(spark, workbooks, lake, database)
    raw["reviews"], _ = ingest_reviews(spark, raw["catalog_sets"], responses, lake, database=database)
    return build_set_review_price_mart(spark, raw, warehouse, database)
