"""The full model build: stage, store, check, publish and document.

Order: staged themes, sets and reviews stay lazy views; staged prices are
stored partitioned by month of last update and bucketed and sorted by set
number; then set prices, enriched reviews and the mart are built from them.
After each model its data checks run, and any failure stops the build with
``DataCheckError`` before anything depending on that model is built. The mart
is written to a new folder and the table is pointed at it only after its own
checks pass, so a failed build leaves the previous mart in place.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import NOT_NULL, UNIQUE, Check
from ..sources.snapshots import (ensure_database, new_version, qualified, register_external, release_name, sql_text, table_detail,
                                 write_snapshot)
from . import mart as mart_plans
from . import prices as price_plans
from . import reviews as review_plans
from . import staging
from .quality import run_checks

MART_TABLE = "set_review_price_mart"
STAGED_PRICES_TABLE = "stage_prices"
PRICE_MONTH = "price_month"

# Descriptions stored with the published mart. The German price column has
# no description in the project's documentation, so it is stored without one.
MART_DESCRIPTION = ("One row per reviewed set: catalog and theme attributes, review count, rating "
                    "statistics and retail prices converted to euros.")
MART_COLUMN_DOCS = {
    "set_num": "Set number with its variant, such as 10312-1; the table's key.",
    "clean_set_num": "Set number without the variant suffix; joins to the price workbook.",
    "set_name": "Name of the set in the catalog.",
    "release_year": "Year the set was released.",
    "theme_id": "Catalog theme of the set.",
    "theme_name": "Name of the set's theme.",
    "parent_id": "Immediate parent of the set's theme; empty for top-level themes.",
    "parent_theme_name": "Name of the immediate parent theme.",
    "num_parts": "Number of parts the catalog lists for the set.",
    "review_count": "Review entries collected for the set, unrated entries included.",
    "avg_rating": "Mean converted rating (0-100), rounded to two decimals.",
    "min_rating": "Lowest converted rating.",
    "max_rating": "Highest converted rating.",
    "median_rating": "Approximate median converted rating; one of the ratings.",
    "us_retail_price_eur": "US retail price converted from dollars to euros.",
    "uk_retail_price_eur": "UK retail price converted from pounds to euros.",
    "ca_retail_price_eur": "Canadian retail price converted from Canadian dollars to euros.",
    "pl_retail_price_eur": "Polish retail price converted from zloty to euros.",
    "lowest_international_retail_price_eur": "Lowest of the five euro prices.",
    "highest_international_retail_price_eur": "Highest of the five euro prices.",
}


STAGED_PRICES_DESCRIPTION = ("Monthly price workbook rows, typed: one row per set variant and price month, repeated "
                             "rows kept. Stored by month of last update.")
STAGED_PRICES_COLUMN_DOCS = {
    "brickset_set_id": "Number of the set variant in the workbook.",
    "set_num": "Set number without variant suffix, as text.",
    "number_variant": "Variant of the set number.",
    "set_name": "Name of the set in the workbook.",
    "release_year": "Year the set was released.",
    "theme_name": "Theme in the workbook, which may differ from the catalog's.",
    "theme_group": "Group of related themes.",
    "sub_theme": "Theme below the theme.",
    "category": "Kind of product, such as a normal set or gear.",
    "rating": "Rating by the workbook's users.",
    "review_count": "Reviews behind the rating.",
    "packaging_type": "Kind of packaging.",
    "availability": "Where the set was sold.",
    "instructions_count": "Number of building instructions.",
    "tags": "List of tags, as text.",
    "retail_price_check_pln_url": "Page with current Polish prices.",
    "us_retail_price_usd": "US retail price in dollars.",
    "uk_retail_price_gbp": "UK retail price in pounds.",
    "ca_retail_price_cad": "Canadian retail price in Canadian dollars.",
    "de_retail_price_eur": "German retail price in euros.",
    "pl_retail_price_pln": "Polish retail price in zloty.",
    "price_month_pln": "Polish price in the price month, in zloty.",
    "set_status": "Status of the set in the workbook.",
    "retail_price_pln_history_url": "Page with past Polish prices.",
    "n_pieces": "Number of pieces.",
    "n_minifigs": "Number of figures.",
    "n_users_owned_by": "Users who own the set.",
    "n_users_wanted_by": "Users who want the set.",
    "min_recommended_age": "Lowest recommended age in years.",
    "max_recommended_age": "Highest recommended age in years.",
    "is_released": "Whether the set has been released.",
    "last_updated_date": "Day (UTC) of the row's last update.",
    "price_date": "First day of the price month.",
    **{f"{code}_date_{end}_available": f"{end.capitalize()} day (UTC) on sale in {country}."
       for code, country in [("us", "the US"), ("uk", "the UK"), ("ca", "Canada"), ("de", "Germany")]
       for end in ("first", "last")},
    PRICE_MONTH: "First day of the month of last update; the table is partitioned by it.",
}


@contextmanager
def _partitions_from_folders(spark: SparkSession):
    """Tables created meanwhile find their partitions in their folder, not in
    the catalog, so that one change of the location replaces all of them."""
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def store_staged_prices(spark: SparkSession, staged: DataFrame, location: str, database: str | None = None,
                        table: str = STAGED_PRICES_TABLE, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Store staged prices partitioned by the month of ``last_updated_date``
    (NULL dates in their own partition) and bucketed and sorted by
    ``set_num`` within each partition. The number of buckets follows the
    number of rows when the table is made and then stays. Rows are spread over
    tasks by month and bucket, so each bucket of a month is one file.

    The data is written under a name of its own. When it is complete, ``table``
    is pointed at it in one catalog update, so readers find the old rows or the
    new ones at any time, also after a failed write. The
    table and all its columns are stored with descriptions.
    Returns the stored table read back without the helper month column."""
    kept_buckets = table_detail(spark, table, "Num Buckets", database)
    buckets = int(kept_buckets or max(8, -(-staged.count() // rows_per_bucket)))
    version = new_version(location)
    complete = f"{table}_{version[-8:]}"
    by_month = staged.withColumn(PRICE_MONTH, F.trunc("last_updated_date", "month"))
    with _partitions_from_folders(spark):
        (by_month.select(*[F.col(c).alias(c, metadata={"comment": STAGED_PRICES_COLUMN_DOCS[c]}) for c in by_month.columns])
         .repartition(PRICE_MONTH, F.pmod(F.hash("set_num"), F.lit(buckets)))
         .write.partitionBy(PRICE_MONTH).bucketBy(buckets, "set_num").sortBy("set_num")
         .option("path", version).mode("errorifexists").saveAsTable(qualified(complete, database)))
    spark.sql(f"COMMENT ON TABLE {qualified(complete, database)} IS {sql_text(STAGED_PRICES_DESCRIPTION)}")
    if kept_buckets and spark.table(qualified(table, database)).dtypes == spark.table(qualified(complete, database)).dtypes:
        spark.sql(f"ALTER TABLE {qualified(table, database)} SET LOCATION {sql_text(version)}")
        release_name(spark, complete, database)
    else:
        release_name(spark, table, database)
        spark.sql(f"ALTER TABLE {qualified(complete, database)} RENAME TO {qualified(table, database)}")
    return read_staged_prices(spark, database, table)


def read_staged_prices(spark: SparkSession, database: str | None = None,
                       table: str = STAGED_PRICES_TABLE) -> DataFrame:
    """The stored staged prices as 41 columns. Filter on ``price_month`` as
    well as on ``last_updated_date`` to read only the matching partitions."""
    return spark.table(qualified(table, database)).drop(PRICE_MONTH)


def stored_partition_counts(spark: SparkSession, database: str | None = None,
                            table: str = STAGED_PRICES_TABLE) -> DataFrame:
    return (spark.table(qualified(table, database)).groupBy(PRICE_MONTH)
            .agg(F.count("*").alias("row_count")))


def persist_docs(spark: SparkSession, table: str, description: str, column_docs: dict[str, str],
                 database: str | None = None) -> DataFrame:
    """Store a table description and the descriptions of its existing
    columns; report every table column and every described name with
    ``in_table`` and the description read back from the catalog."""
    name = qualified(table, database)
    spark.sql(f"COMMENT ON TABLE {name} IS {sql_text(description)}")
    columns = [c.name for c in spark.catalog.listColumns(name.replace("`", ""))]
    for col, text in column_docs.items():
        if col in columns:
            spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{col}` COMMENT {sql_text(text)}")
    stored = {c.name: c.description for c in spark.catalog.listColumns(name.replace("`", ""))}
    rows = [(c, True, stored.get(c)) for c in columns]
    rows += [(c, False, None) for c in column_docs if c not in stored]
    return spark.createDataFrame(rows, "column_name STRING, in_table BOOLEAN, comment STRING")


def _check(models: dict[str, DataFrame], checks: list[Check], failures: str | None = None) -> None:
    run_checks(models, checks, failures, fail=True)


def build_set_review_price_mart(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str,
                                database: str) -> DataFrame:
    """Run the whole model build over raw ``themes``, ``catalog_sets``,
    ``reviews`` and ``price_records`` and return the published mart table."""
    ensure_database(spark, database, f"{warehouse.rstrip('/')}/{database}.db")
    failures = new_version(f"{warehouse.rstrip('/')}/_check_failures")
    themes = staging.stage_themes(raw["themes"])
    sets = staging.stage_sets(raw["catalog_sets"])
    reviews = staging.stage_reviews(raw["reviews"])
    _check({"stage_themes": themes, "stage_sets": sets, "stage_reviews": reviews},
           [Check("stage_themes", "theme_id", NOT_NULL), Check("stage_themes", "theme_id", UNIQUE),
            Check("stage_sets", "set_num", NOT_NULL), Check("stage_sets", "set_num", UNIQUE),
            Check("stage_reviews", "set_num", NOT_NULL)], failures)

    prices = store_staged_prices(spark, staging.stage_prices(raw["price_records"]),
                                 f"{warehouse.rstrip('/')}/{STAGED_PRICES_TABLE}", database)
    _check({"stage_prices": prices}, [Check("stage_prices", "set_num", NOT_NULL)], failures)

    set_prices = price_plans.dedupe_set_prices(prices, columns=mart_plans.MART_PRICE_COLUMNS)
    _check({"dedupe_set_prices": set_prices}, [Check("dedupe_set_prices", "set_num", NOT_NULL)], failures)

    enriched = review_plans.enrich_reviews(reviews, sets, themes)
    _check({"enrich_reviews": enriched}, [Check("enrich_reviews", "set_num", NOT_NULL)], failures)

    version = write_snapshot(mart_plans.set_review_price_mart(reviews, sets, themes, set_prices),
                             f"{warehouse.rstrip('/')}/{MART_TABLE}")
    candidate = spark.read.parquet(version)
    _check({MART_TABLE: candidate},
           [Check(MART_TABLE, "set_num", NOT_NULL), Check(MART_TABLE, "set_num", UNIQUE)], failures)
    register_external(spark, MART_TABLE, version, database)
    persist_docs(spark, MART_TABLE, MART_DESCRIPTION, MART_COLUMN_DOCS, database)
    return spark.table(qualified(MART_TABLE, database))
